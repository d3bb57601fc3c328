"""Aggregate expressions that depend on the order of a user's sessions.

Sessions are ordered by timestamp (nulls last), then by tie-break columns. Each aggregate is the min or
max of a struct that starts with that sort key. Unlike a window function, this allows partial aggregation
before the shuffle, so a skewed key, such as a shared account with billions of sessions, causes no slowdown.
"""

from collections.abc import Iterable, Sequence

from holdfast.functions.sql import flag, quote_identifier, elapsed_days

SESSION_ID_TIE_BREAK = ("session_id",)
EXPORT_LINE_TIE_BREAK = ("file_name", "line_no")

HAS_DEPOSIT = "deposit_amount > 0"
DEPOSIT_COUNT = f"count_if({HAS_DEPOSIT})"
DAYS_SPANNED = elapsed_days("min(timestamp)", "max(timestamp)")


def _sortable_row(
    columns: Iterable[str], tie_break: Sequence[str], *derived_fields: str
) -> str:
    sort_key = ["timestamp", *tie_break]
    payload = [quote_identifier(name) for name in columns if name not in sort_key]
    return f"struct({', '.join(['timestamp IS NULL AS untimed', *sort_key, *derived_fields, *payload])})"


def first_row(
    columns: Iterable[str] = (), tie_break: Sequence[str] = SESSION_ID_TIE_BREAK
) -> str:
    """Select the first session as a struct of its sort key, a `deposited` flag and `columns`, preserving nulls."""
    return (
        f"min({_sortable_row(columns, tie_break, f'{flag(HAS_DEPOSIT)} AS deposited')})"
    )


def first_non_null_row(column: str) -> str:
    """Select the earliest session where `column` is not null, as a struct that includes that column."""
    return f"min(if({column} IS NULL, NULL, {_sortable_row([column], SESSION_ID_TIE_BREAK)}))"


def last_non_null_row(column: str) -> str:
    """Select the latest session where `column` is not null, as a struct that includes that column."""
    return f"max(if({column} IS NULL, NULL, {_sortable_row([column], SESSION_ID_TIE_BREAK)}))"


def first_value(column: str) -> str:
    """Select the earliest non-null value of `column`."""
    return f"{first_non_null_row(column)}.{column}"


def last_value(column: str) -> str:
    """Select the latest non-null value of `column`."""
    return f"{last_non_null_row(column)}.{column}"


def churn(first_session: str, deposit_count: str) -> str:
    """Build the churn label: 1 if there is no deposit after `first_session` (a `first_row` struct), else 0."""
    return flag(f"{deposit_count} = {first_session}.deposited")
