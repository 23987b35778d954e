"""Column expressions and helpers shared by the text operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import unique_column_name


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate a struct once per row and add the given fields as top-level columns."""
    temp_col = unique_column_name(df, "record")
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)
