"""Two preprocessing pipelines that convert raw first-session features to a numeric feature table."""

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.concurrency import run_concurrently
from holdfast.functions.sql import aliased_columns
from holdfast.models.encoding import (
    MeanEncoder,
    MedianImputer,
    OneHotEncoder,
    fill_unknown,
)
from holdfast.operators.features import (
    add_cycles,
    feature_names,
    get_one_hot_group_columns,
    tier_level_expr,
)
from holdfast.operators.skew import SkewAwareLookup
from holdfast.schemas import FEATURE_PREFIX
from holdfast.sources import files

# Low-cardinality columns are one-hot encoded; high-cardinality columns are target encoded with mean churn.
ONE_HOT_COLUMNS = (
    "first_session_device",
    "first_session_game_type",
    "first_session_campaign",
)
MEAN_ENCODED_COLUMNS = ("first_session_country", "first_session_payment_method")
_TEXT_COLUMNS = [*ONE_HOT_COLUMNS, *MEAN_ENCODED_COLUMNS]

# Directory name for a fitted `Preprocessor`, saved alongside the features it produced.
PREPROCESSOR = "preprocessor"


def encode_tier(matrix: DataFrame) -> DataFrame:
    """Replace the VIP tier with its ordinal encoding."""
    encoded_tier = aliased_columns(
        first_session_vip_tier_encoded=tier_level_expr("first_session_vip_tier")
    )
    return matrix.select("*", *encoded_tier).drop("first_session_vip_tier")


@dataclass(frozen=True)
class Preprocessor:
    """Full preprocessing for `features.build_first_session_matrix`: imputation and all four encodings."""

    imputer: MedianImputer
    one_hot: OneHotEncoder
    mean_encoder: MeanEncoder

    @classmethod
    def fit(cls, matrix: DataFrame) -> "Preprocessor":
        """Fit medians, category levels and target means. Materialize `matrix` first, as it is read several times."""
        filled_df = fill_unknown(matrix, _TEXT_COLUMNS)
        fit_tasks = {
            "imputer": lambda: MedianImputer.fit(filled_df, feature_names(filled_df)),
            "one_hot": lambda: OneHotEncoder.fit(
                filled_df, ONE_HOT_COLUMNS, drop_first=True
            ),
            "mean_encoder": lambda: MeanEncoder.fit(filled_df, MEAN_ENCODED_COLUMNS),
        }
        return cls(**run_concurrently(matrix.sparkSession, fit_tasks))

    def encode(self, matrix: DataFrame) -> DataFrame:
        """Impute and encode labelled or unlabelled users, keeping the one-hot features sparse."""
        return (
            fill_unknown(matrix, _TEXT_COLUMNS)
            .transform(self.imputer.transform)
            .transform(encode_tier)
            .transform(self.one_hot.encode)
            .transform(self.mean_encoder.transform)
            .transform(add_cycles)
        )

    def transform(self, matrix: DataFrame) -> DataFrame:
        """Encode the matrix and expand it to one column per feature."""
        return self.one_hot.expand(self.encode(matrix))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted parameters to a new directory."""
        lookups = self.one_hot.levels | self.mean_encoder.means
        writes = {
            name: partial(lookup.table.write.parquet, f"{path}/{name}.parquet")
            for name, lookup in lookups.items()
        }
        run_concurrently(spark, writes)
        params = {"medians": self.imputer.medians, "churn": self.mean_encoder.overall}
        files.write_text(spark, f"{path}/fitted.json", json.dumps(params, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by `save`."""
        params = json.loads(files.read_text(spark, f"{path}/fitted.json"))
        reads = {
            name: partial(
                SkewAwareLookup, spark.read.parquet(f"{path}/{name}.parquet"), name
            )
            for name in _TEXT_COLUMNS
        }
        lookups = run_concurrently(spark, reads)
        return cls(
            MedianImputer(params["medians"]),
            OneHotEncoder({name: lookups[name] for name in ONE_HOT_COLUMNS}),
            MeanEncoder(
                {name: lookups[name] for name in MEAN_ENCODED_COLUMNS}, params["churn"]
            ),
        )


@dataclass(frozen=True)
class ServingPreprocessor:
    """Preprocessing for `features.build_serving_matrix`: impute median age, zero-fill, one-hot encode every level."""

    imputer: MedianImputer
    one_hot: OneHotEncoder

    @classmethod
    def fit(cls, matrix: DataFrame) -> "ServingPreprocessor":
        """Fit the median age and category levels. Materialize `matrix` first, as it is read several times."""
        fit_tasks = {
            "imputer": lambda: MedianImputer.fit(matrix, ["first_session_user_age"]),
            "one_hot": lambda: OneHotEncoder.fit(
                matrix, ONE_HOT_COLUMNS, drop_first=False
            ),
        }
        return cls(**run_concurrently(matrix.sparkSession, fit_tasks))

    def encode(self, matrix: DataFrame) -> DataFrame:
        """Fill missing values and encode the matrix, keeping the one-hot features sparse."""
        return (
            matrix.transform(self.imputer.transform)
            .fillna(0)
            .transform(self.one_hot.encode)
        )

    def transform(self, matrix: DataFrame) -> DataFrame:
        """Encode the matrix and expand it to one numeric column per feature."""
        return self.one_hot.expand(self.encode(matrix))


def decode_one_hot_groups(table: DataFrame) -> DataFrame:
    """Replace each sparse one-hot group with a human-readable `<name>_flag` column holding its active level."""
    group_columns = get_one_hot_group_columns(table)
    level_exprs = {
        f"{column.removeprefix(FEATURE_PREFIX)}_flag": f"{column}.level"
        for column in group_columns
    }
    other_columns = [name for name in table.columns if name not in group_columns]
    insert_index = other_columns.index("first_session_vip_tier_encoded") + 1
    return table.select(
        *other_columns[:insert_index],
        *aliased_columns(**level_exprs),
        *other_columns[insert_index:],
    )
