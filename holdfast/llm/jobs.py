"""Jobs that run the corpus operators with production settings. The input directory contains the tables `documents`,
`pages`, `labels` (`doc_id`, `quality`, `toxic`) and `benchmark` (`item_id`, `text`).

Each job returns a report with one row per document, page or piece. Jobs that write files use `output_dir`, which
defaults to a new directory in shared scratch space.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from holdfast.llm import decontamination, packing, simhash, templates, token_store, warc
from holdfast.llm.classifier import TextClassifier
from holdfast.llm.exact_dedup import DigestIndex
from holdfast.llm.frames import select_exact
from holdfast.llm.quality import fit_quality
from holdfast.llm.tokenizing import Vocabulary
from holdfast.llm.toxicity import fit_toxicity
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.tables import read_table

DOCUMENTS = "documents"
PAGES = "pages"
LABELS = "labels"
BENCHMARK = "benchmark"

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
SCORE_THRESHOLD = 0.3


@dataclass(frozen=True)
class LabelTask:
    """A classification task for one `labels` column. Holds out rows where `crc32(doc_id) % folds == held_out_fold`."""

    column: str
    fit: Callable[[DataFrame, DataFrame], TextClassifier]
    folds: int
    held_out_fold: int

    def is_held_out(self) -> Column:
        """Return whether a row's label is held out from training. False for rows without an id, which have no label."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def train(self, spark: SparkSession, data_dir: str) -> TextClassifier:
        """Train a classifier on the documents in `data_dir`, excluding held-out labels."""
        labels = select_exact(
            read_table(spark, data_dir, LABELS), "doc_id", self.column
        ).toDF("doc_id", "label")
        return self.fit(
            read_table(spark, data_dir, DOCUMENTS), labels.filter(~self.is_held_out())
        )

    def report(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Train the classifier and return each document's `doc_id`, `held_out`, `score` and `predicted` label."""
        scores = self.train(spark, data_dir).score(
            read_table(spark, data_dir, DOCUMENTS)
        )
        predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
        return scores.select(
            "doc_id",
            self.is_held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


QUALITY_TASK = LabelTask("quality", fit_quality, folds=5, held_out_fold=0)
TOXICITY_TASK = LabelTask("toxic", fit_toxicity, folds=4, held_out_fold=2)


def store_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to `token_store/`, then read them back and report each document's location and checksum."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    vocabulary = Vocabulary.load(spark, STORE_TOKENIZER)
    path = OutputFolder(spark, output_dir).publish(
        "token_store",
        lambda path: token_store.write_token_store(
            docs, path, vocabulary, STORE_END_ID
        ),
    )
    return (
        token_store.read_token_store(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files in `archive/`, with duplicate payloads as revisits; report the records read back."""
    pages = read_table(spark, data_dir, PAGES)
    path = OutputFolder(spark, output_dir).publish(
        "archive", lambda path: warc.write_warc(pages, path)
    )
    payload = col("payload")
    payload_columns = {
        "payload_bytes": length(payload).cast("long"),
        "payload_digest": warc.payload_digest(payload),
    }
    records = warc.read_warc(spark, path).withColumns(payload_columns)
    metadata = records.select(
        "page_id", *payload_columns, "record_type", "record_id", "refers_to_record"
    )
    return warc.resolve_revisits(metadata, *payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage, allowing for word substitutions."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    benchmark = read_table(spark, data_dir, BENCHMARK)
    return decontamination.flag_contaminated(docs, benchmark)


def plan_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few 4,096-token sequences as possible; report each piece's position and checksum."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    vocabulary = Vocabulary.load(spark, PACKING_TOKENIZER)
    pieces = packing.split_into_pieces(
        docs, vocabulary, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return packing.assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the documents to `digest_index/` and map each one to the canonical document for its text."""
    index = DigestIndex(spark, OutputFolder(spark, output_dir).path("digest_index"))
    return index.add(read_table(spark, data_dir, DOCUMENTS))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id in its near-duplicate component."""
    components = simhash.near_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    return QUALITY_TASK.report(spark, data_dir)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    return TOXICITY_TASK.report(spark, data_dir)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site template boilerplate."""
    articles = templates.extract_main_text(read_table(spark, data_dir, PAGES))
    return articles.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "recurring_subtrees",
    )
