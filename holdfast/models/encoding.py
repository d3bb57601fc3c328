"""Missing-value imputation and categorical encoding."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from holdfast.concurrency import run_concurrently
from holdfast.functions.sql import (
    flag,
    literal,
    aliased_columns,
    column_map,
    quote_identifier,
    struct,
)
from holdfast.operators.distributions import MEDIAN, compute_quantiles, value_counts
from holdfast.operators.features import feature_names
from holdfast.operators.skew import SkewAwareLookup, join_low_cardinality, overall
from holdfast.sources.scratch import materialize

UNKNOWN = "unknown"

_SAFE_LEVEL_PATTERN = r"\A[a-z0-9]+(_[a-z0-9]+)*\z"
_MAX_LEVEL_LENGTH = 40


@dataclass(frozen=True)
class MedianImputer:
    """Imputes numeric nulls with the exact training median. Columns with no training values keep their nulls."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MedianImputer":
        """Compute the median of each given numeric column."""
        medians = dict(compute_quantiles(value_counts(df, columns), MEDIAN).collect())
        return cls({name: medians.get(name) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast the fitted columns to double and replace their nulls with the median."""
        imputed_exprs = {
            name: f"coalesce(double({quote_identifier(name)}), {literal(median)})"
            for name, median in self.medians.items()
        }
        return df.withColumns(column_map(imputed_exprs))


def fill_unknown(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in the given string columns (all by default) with 'unknown', which becomes its own level."""
    return df.fillna(UNKNOWN, columns)


def _get_distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null `(source, level)` pairs of the categorical columns."""
    return (
        df.unpivot([], list(columns), "source", "level")
        .filter("level IS NOT NULL")
        .distinct()
    )


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes each fitted level of a categorical column as a 0/1 feature. Null and unseen levels map to all zeros.

    Levels are stored in DataFrames, so cardinality is unbounded. Only the short feature names are collected to the
    driver, for a model's feature list or a file header.
    """

    levels: dict[str, SkewAwareLookup]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool
    ) -> "OneHotEncoder":
        """Find each column's distinct levels. `drop_first` omits the first in sort order, which the others imply."""

        def build_level_lookup(column: str) -> SkewAwareLookup:
            levels_df = df.select(column).dropna().distinct()
            if drop_first:
                levels_df = levels_df.filter(
                    col(column) > overall(df, f"min({quote_identifier(column)})")
                )
            return SkewAwareLookup(
                levels_df.select(
                    "*", *aliased_columns(_feature=one_hot_name_expr(column))
                ),
                column,
            )

        return cls(
            run_concurrently(
                df.sparkSession,
                {name: partial(build_level_lookup, name) for name in columns},
            )
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with a sparse `ONE_HOT_GROUP_TYPE` struct, placed after the other columns."""
        for column, lookup in self.levels.items():
            other_columns = [
                quote_identifier(name) for name in df.columns if name != column
            ]
            sparse_expr = f"nvl2(_feature, {struct(level=quote_identifier(column), feature='_feature')}, NULL) AS {quote_identifier(column)}"
            df = lookup.join(df, "left").selectExpr(*other_columns, sparse_expr)
        return df

    def expand(self, df: DataFrame) -> DataFrame:
        """Expand the output of `encode` into one 0/1 column per feature, for use by external tools."""
        select_exprs = []
        for column in df.columns:
            comparison_prefix = f"{quote_identifier(column)}.feature <=> "
            indicator_exprs = [
                f"int({comparison_prefix}{literal(name)}) AS {quote_identifier(name)}"
                for name in self._flags(column)
            ]
            select_exprs += (
                indicator_exprs if column in self.levels else [quote_identifier(column)]
            )
        return df.selectExpr(*select_exprs)

    def feature_names(self, df: DataFrame) -> list[str]:
        """Return the feature names for the output of `encode`, in the order that `expand` produces them."""
        numeric_features = set(feature_names(df))
        return [
            name
            for column in df.columns
            for name in (
                [column] if column in numeric_features else self._flags(column)
            )
        ]

    def flag_levels(self) -> DataFrame:
        """Return one row per one-hot `feature`, with its `source` column and original `level`."""
        level_dfs = (
            lookup.table.select(
                *aliased_columns(
                    feature="_feature",
                    source=literal(column),
                    level=quote_identifier(column),
                )
            )
            for column, lookup in self.levels.items()
        )
        return reduce(DataFrame.union, level_dfs)

    def _flags(self, column: str) -> list[str]:
        return [feature for source, feature in self._names if source == column]

    @cached_property
    def _names(self) -> list[tuple[str, str]]:
        return sorted(self.flag_levels().select("source", "feature").collect())


def one_hot_name_expr(column: str) -> str:
    """Build the SQL expression for a `<column>_<level>` name that is valid in any Spark session and file format.

    Spark column names are case-insensitive, so 'mobile' and 'Mobile' would collide. Levels that are not short
    snake_case strings are therefore sanitized and suffixed with a hash of the full value to keep them distinct.
    """
    level = quote_identifier(column)
    is_safe = f"length({level}) <= {_MAX_LEVEL_LENGTH} AND {level} RLIKE r'{_SAFE_LEVEL_PATTERN}'"
    sanitized = f"left(array_join(regexp_extract_all(lower({level}), '[a-z0-9]+', 0), '_'), {_MAX_LEVEL_LENGTH})"
    return f"{literal(f'{column}_')} || if({is_safe}, {level}, {sanitized} || '__' || left(sha2({level}, 256), 12))"


def one_hot_encode_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-hot encode in long format, `(user_id, feature, flag)`, dropping each column's first level in sort order.

    Feature names are row values rather than column names, so levels need no sanitizing and cardinality is unbounded.
    """
    users_df = materialize(df.select("user_id", *columns))
    levels_df = _get_distinct_levels(users_df, columns)
    reference_levels_df = levels_df.groupBy("source").agg(
        *aliased_columns(level="min(level)")
    )
    features_df = materialize(
        levels_df.join(broadcast(reference_levels_df), ["source", "level"], "left_anti")
    )
    unpivoted_df = users_df.unpivot("user_id", list(columns), "source", "value")
    indicator_columns = aliased_columns(
        feature="source || '_' || level", flag=flag("value = level")
    )
    return join_low_cardinality(
        unpivoted_df, features_df, "source", spread_by="user_id"
    ).select("user_id", *indicator_columns)


@dataclass(frozen=True)
class MeanEncoder:
    """Target-encodes a categorical column with each level's churn rate. Null and unseen levels get the global mean.

    The means are stored in DataFrames, so cardinality is unbounded.
    """

    means: dict[str, SkewAwareLookup]
    overall: float | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MeanEncoder":
        """Compute the per-level and global churn rates, without smoothing."""

        def build_mean_lookup(name: str) -> SkewAwareLookup:
            non_null_df = df.filter(col(name).isNotNull())
            return SkewAwareLookup(
                non_null_df.groupBy(name).agg(
                    *aliased_columns(**{f"{name}_encoded": "avg(churn)"})
                ),
                name,
            )

        return cls(
            {name: build_mean_lookup(name) for name in columns},
            df.agg(avg("churn")).first()[0],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with `<column>_encoded`."""
        for name, lookup in self.means.items():
            df = lookup.join(df, "left").drop(name)
        encoded_columns = [f"{name}_encoded" for name in self.means]
        return df.withColumns(
            column_map(
                {
                    name: f"coalesce({name}, {literal(self.overall)})"
                    for name in encoded_columns
                }
            )
        )
