"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints that differ in few bits."""

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from xxhash import xxh64_intdigest

from holdfast.llm.batches import MEGABYTE, Batches, map_batches, split_batches_by_bytes
from holdfast.llm.components import connected_components
from holdfast.llm.frames import first_by_id, deduplicate_by_row_key, texts_with_row_key
from holdfast.llm.hamming import MAX_DISTANCE, link_fingerprints
from holdfast.operators.skew import SkewAwareLookup, ensure_parallelism
from holdfast.sources.scratch import stage_as_parquet

SHINGLE_WORDS = 4
SHINGLE_SEED = 42

# Long texts are split into words in chunks of about 64 KiB, each ending on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
_FINGERPRINTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "row_key": pa.string(), "fingerprint": pa.int64()}
)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is identified by its
    smallest `doc_id`. Texts without words have fingerprint 0 and are linked like any other. Duplicate rows get the same
    result, and rows that share only an id are treated independently.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, choosing one with the smallest `doc_id`."""
    return deduplicate_by_row_key(
        docs, _assign_components(docs, shingle_words, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle counts as one.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    if not n_shingles:
        return xxh64_intdigest(b" ".join(words), SHINGLE_SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"A shingle must have at least one word, not {shingle_words}")

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", 4 * MEGABYTE):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            signed = np.array(fingerprints, np.uint64).view(np.int64)
            yield pa.record_batch(
                [batch["doc_id"], batch["row_key"], signed], schema=_FINGERPRINTS_SCHEMA
            )

    doc_fingerprints = stage_as_parquet(
        map_batches(
            ensure_parallelism(texts_with_row_key(docs)),
            compute_fingerprints,
            _FINGERPRINTS_SCHEMA,
        ),
        "fingerprints",
    )
    # Collapse equal fingerprints into one node, so that even a huge group of duplicates adds no search cost.
    first_doc = first_by_id("doc_id", "row_key").alias("first")
    doc_count = count("*").alias("size")
    nodes = stage_as_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc, doc_count),
        "distinct-fingerprints",
    )
    roots = connected_components(
        link_fingerprints(ensure_parallelism(nodes.select("fingerprint")), max_distance)
    )

    members = roots.union(roots.select("root", "root").distinct()).withColumnRenamed(
        "node", "fingerprint"
    )
    duplicate_nodes = nodes.join(members, "fingerprint", "left").filter(
        "root IS NOT NULL OR size > 1"
    )
    duplicate_nodes = stage_as_parquet(
        duplicate_nodes.selectExpr(
            "fingerprint", "first", "coalesce(root, fingerprint) AS root"
        ),
        "component-nodes",
    )
    canonical_docs = SkewAwareLookup(
        duplicate_nodes.groupBy("root").agg(F.min("first").alias("leader")), "root"
    ).join(duplicate_nodes)
    return (
        SkewAwareLookup(canonical_docs.select("fingerprint", "leader"), "fingerprint")
        .join(doc_fingerprints, "left")
        .selectExpr(
            "doc_id",
            "row_key",
            "fingerprint",
            "if(leader IS NULL, doc_id, leader.doc_id) AS component_id",
            "leader IS NULL OR row_key = leader.row_key AS kept",
        )
    )
