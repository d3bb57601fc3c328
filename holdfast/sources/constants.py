"""Build small DataFrames from Python literals, such as model coefficients."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import Scalar, literal


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Scalar]], **dtypes: str
) -> DataFrame:
    """Create a DataFrame from `rows` with the column names and types in `dtypes`.

    Unlike `createDataFrame`, this needs no Python worker and gives the optimizer size statistics.
    """
    tuples = [f"({', '.join(map(literal, row))})" for row in rows]
    placeholder = f"({', '.join(['NULL'] * len(dtypes))})"
    casts = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
    )
    df = spark.sql(
        f"SELECT {casts} FROM VALUES {', '.join(tuples) or placeholder} AS t({', '.join(dtypes)})"
    )
    return df if tuples else df.filter("false")
