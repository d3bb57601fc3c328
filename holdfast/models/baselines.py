"""Stratified and majority-class baselines that any real model should outperform."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from holdfast.functions.sql import literal, aliased_columns, seeded_hash
from holdfast.models.base import Model
from holdfast.models.splits import SEED
from holdfast.sources import files


@dataclass(frozen=True)
class CoinModel(Model):
    """A random baseline that ignores the features and scores each user 1 with probability `chance`, otherwise 0."""

    chance: float
    seed: int = SEED
    features = ()

    def toss(self) -> str:
        """Return the SQL for a per-user Bernoulli draw, using the top 53 bits of a hash as a uniform double."""
        uniform = f"shiftrightunsigned({seeded_hash(self.seed, 'coin', 'user_id')}, 11) / {2**53}"
        return f"int({uniform} < {literal(self.chance)})"

    def majority(self) -> "CoinModel":
        """Return a model that always predicts the more likely class, or 0 on a tie."""
        return CoinModel(float(self.chance > 0.5), self.seed)

    def score(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            *aliased_columns(
                margin=f"double({self.toss()})", probability=f"double({self.toss()})"
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CoinModel":
        return cls(**json.loads(files.read_text(spark, path)))


@dataclass(frozen=True)
class StratifiedLearner:
    """Predict churn at random, at the rate observed in the training data."""

    seed: int = SEED

    def fit(self, train_df: DataFrame, features: Sequence[str] = ()) -> CoinModel:
        """Estimate the churn rate from the training data."""
        return CoinModel(train_df.agg(avg("churn")).first()[0] or 0.0, self.seed)


class MajorityLearner:
    """Always predict the majority class."""

    def fit(self, train_df: DataFrame, features: Sequence[str] = ()) -> CoinModel:
        """Find the majority class in the training data."""
        return StratifiedLearner().fit(train_df).majority()
