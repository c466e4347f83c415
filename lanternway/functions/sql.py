"""Helpers for building Spark SQL expressions and applying them to DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Value = str | int | float | None

_ESCAPES = str.maketrans({char: "\\" + char for char in "\\'{"})


def literal(value: Value) -> str:
    """Render a SQL literal. Strings are escaped, including against Spark's `${var}` substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return repr(value)


def array_of(values: Iterable[Value]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Value]) -> str:
    return f"{expression} IN ({', '.join(map(literal, values))})"


def recode(
    expression: str, mapping: Mapping[Value, Value], otherwise: str | None = None
) -> str:
    """Map values using `mapping`. Unmapped values become `otherwise`, or pass through by default."""
    fallback = otherwise or expression
    if not mapping:
        return fallback
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {expression} {cases} ELSE {fallback} END"


def case_when(conditions: Mapping[str, str], otherwise: Value = None) -> str:
    """Build a CASE expression from a mapping of label to condition. The first match is used."""
    cases = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {cases} ELSE {literal(otherwise)} END"


def struct_of(**fields: str) -> str:
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select` or `agg`."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})
