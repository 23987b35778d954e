"""General-purpose expression builders."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def quote_literal(text: str | None) -> str:
    """Escape and quote ``text`` as a SQL string literal, or return ``NULL`` for None."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(*values: str) -> str:
    """Build a predicate that is true when all values are non-null."""
    return " AND ".join(f"{value} IS NOT NULL" for value in values)


def is_finite(value: str) -> str:
    """Build a predicate that is false for NaN and infinite values, and null for null input."""
    return f"abs({value}) < double('Infinity')"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double, or null if invalid. A plain cast would accept ``12d``."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({text} AS double) END"


def total(values: Iterable[str]) -> str:
    """Sum the values row-wise, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({value}, 0D)" for value in values) + ")"


def percentage(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return f"try_divide(({numerator}) * 100D, {denominator})"


def rounded_percentage(numerator: str, denominator: str) -> str:
    """Return a percentage rounded half up to two decimal places for reporting."""
    return f"round({percentage(numerator, denominator)}, 2)"


def label_of_greatest(values: Mapping[str, str]) -> str:
    """Return the label of the greatest non-null value. Ties resolve to the first label."""
    branches = " ".join(
        f"WHEN {value} THEN {quote_literal(label)}" for label, value in values.items()
    )
    return f"CASE greatest({', '.join(values.values())}) {branches} END"
