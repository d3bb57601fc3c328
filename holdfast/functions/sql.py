"""General-purpose expression builders. Arguments and results are Spark SQL strings unless stated otherwise."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | bool | int | float | None

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .-]*")


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg` from `name="expression"` pairs, which may reference earlier aliases."""
    return [
        expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def column_map(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Build a column mapping for `withColumns`, which replaces existing columns in place."""
    return {name: expr(expression) for name, expression in expressions.items()}


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Convert a Python value to a SQL literal. Strings with special characters are hex-encoded to bypass parsing."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    """Build a struct with the given named fields."""
    return f"struct({', '.join(f'{value} AS {quote_identifier(name)}' for name, value in fields.items())})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum one or more expressions as a balanced binary tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap a double expression, preserving its value, so its projection compiles to many small methods.

    Whole-stage codegen puts a wide projection into one method, and the JVM never JIT-compiles methods over
    8 KB, which makes it five times slower. Adding a lambda excludes the projection from whole-stage codegen.
    """
    return f"({expression}) * transform(array(1D), one -> one)[0]"


def case_when(cases: Mapping[str, Scalar], default: Scalar = None) -> str:
    """Build a CASE expression that returns the literal for the first matching condition, or `default`."""
    if not cases:
        return literal(default)
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def lookup(key: str, mapping: Mapping[Scalar, Scalar], default: Scalar = None) -> str:
    """Look up `key` in a small Python mapping, falling back to `default` for unknown and null keys."""
    return case_when(
        {f"{key} = {literal(map_key)}": value for map_key, value in mapping.items()},
        default,
    )


def flag(condition: str) -> str:
    """Convert a condition to 1 if true, or 0 if false or null."""
    return f"if({condition}, 1, 0)"


def fraction_if(condition: str) -> str:
    """Build an aggregate for the fraction of all rows that match the condition."""
    return f"avg({flag(condition)})"


def total(value: str) -> str:
    """Build a sum aggregate that returns 0 instead of null when there are no values."""
    return f"coalesce(sum({value}), 0)"


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Cast a value to double, replacing NaN and infinities with null."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def finite_or_zero(value: str) -> str:
    """Cast a value to double, replacing null, NaN and infinities with 0."""
    return f"if({is_finite(value)}, double({value}), 0D)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"1 / (1 + exp(-({log_odds})))"


def cyclical_encoding(name: str, value: str, period: int) -> dict[str, str]:
    """Encode a periodic value as `<name>_sin` and `<name>_cos`, so that 23:00 is adjacent to 00:00."""
    angle = f"2 * pi() * {value} / {period}"
    return {f"{name}_sin": f"sin({angle})", f"{name}_cos": f"cos({angle})"}


def elapsed_days(start: str, end: str) -> str:
    """Count elapsed 24-hour periods, rounded down. `datediff` would count calendar day boundaries instead."""
    return f"bigint(floor(CAST({end} - {start} AS DECIMAL(18, 6)) / 86400))"


def seeded_hash(seed: int, salt: str, *keys: str) -> str:
    """Hash the keys to a deterministic pseudo-random long, unaffected by partitioning or task retries.

    Different salts produce independent values.
    """
    return f"xxhash64({literal(salt)}, {seed}, {', '.join(keys)})"
