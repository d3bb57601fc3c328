"""Corpus preparation pipeline: toxicity filtering, deduplication, benchmark decontamination and sequence packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Filtering stages return a subset of `docs` with its values and schema unchanged.
Null text is treated as empty, and every stage accepts an empty table.

    python corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from holdfast.llm import decontamination, jobs, packing, simhash, toxicity
from holdfast.llm.exact_dedup import DigestIndex
from holdfast.llm.tokenizing import Vocabulary
from holdfast.session import build_session
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in `sf_dir`. No-op without labels."""
    return toxicity.drop_toxic(
        docs, jobs.TOXICITY_TASK.train(spark, sf_dir), jobs.SCORE_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the row with the smallest id."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).drop_duplicates(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (4-word shingles, Hamming distance <= 4) and keep the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, jobs.BENCHMARK)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, their checksum and its position in a packed sequence."""
    vocabulary = Vocabulary.load(spark, jobs.PACKING_TOKENIZER)
    packed = packing.pack_documents(
        docs, vocabulary, jobs.PACKING_END_ID, jobs.SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes `<stage>.parquet` to `output_dir` or shared scratch space, and the next stage reads it back.
    """
    output = OutputFolder(spark, output_dir)
    docs = read_table(spark, sf_dir, jobs.DOCUMENTS)
    for name, apply_stage in STAGES:
        docs = output.write_table(name, apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds the input tables")
    parser.add_argument("output", help="the folder to write each stage's result to")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
