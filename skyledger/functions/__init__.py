"""Scalar and aggregate definitions, written as Spark SQL expressions.

Expressions are strings, so the same definition works in ``selectExpr``, ``where``, quality rules
and SQL queries. Function arguments are column names or other expressions.
"""
