"""Data quality rules defined as named SQL predicates. A null result counts as a failure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named, quote_literal

Rules = Mapping[str, str]


def count_rule_results(
    df: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``passed`` and ``failed`` per ``rule`` and group, in one scan of a table or stream."""
    count_structs = ", ".join(
        f"""struct(
            {quote_literal(name)} AS rule,
            count_if({predicate}) AS passed,
            count(*) - count_if({predicate}) AS failed)"""
        for name, predicate in rules.items()
    )
    grouped = df.groupBy(*by).agg(*named(tallies=f"array({count_structs})"))
    return grouped.selectExpr(*by, "inline(tallies)")


def with_failed_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of the rules a row fails, empty if none."""
    name_exprs = ", ".join(
        f"if({predicate}, NULL, {quote_literal(name)})"
        for name, predicate in rules.items()
    )
    return df.selectExpr("*", f"concat_ws(',', {name_exprs}) AS failed_rules")
