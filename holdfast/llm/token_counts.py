"""Incremental token counts, updated after edits without re-encoding whole documents.

`build_trees` encodes a corpus once and stores each document as a segment tree. `apply_edits` re-encodes only the
edited leaves and updates the sums in their ancestors. Both return a table that can be stored and edited again.
Counts always match a full encoding of the current text, without special tokens.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnull, xxhash64

from holdfast.llm.batches import (
    MEGABYTE,
    Batches,
    rows_to_batch,
    map_batches,
    sizes_to_offsets,
    rows_of,
    split_batches_by_bytes,
)
from holdfast.llm.frames import select_exact, texts, sanitize_text
from holdfast.llm.segment_tree import Leaf, SegmentTree
from holdfast.llm.tokenizing import ENCODE_BYTES, Encoder, Vocabulary
from holdfast.operators.skew import ensure_parallelism

LEAF_CHARS = 128

# Length of the tokenizer hash prefix on each serialized tree. The counts are invalid for any other tokenizer.
_TAG_CHARS = 8
_TREES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "tree": pa.binary(),
    }
)
_EDITED_TREES_SCHEMA = pa.schema(
    [
        *_TREES_SCHEMA,
        ("tokens_before", pa.int64()),
        ("n_edits", pa.int64()),
        ("reencoded_chars", pa.int64()),
    ]
)
_TEXTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


@dataclass
class _Document:
    doc_id: int | None
    tree: SegmentTree
    tokens_before: int
    n_edits: int = 0


def build_trees(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return `doc_id`, `n_chars`, `n_tokens` and a compressed `tree` containing the text for each row of `docs`.

    Leaves hold about `leaf_chars` characters. An empty text has no tokens and can still be edited.
    """

    def build_batches(batches: Batches) -> Batches:
        codec = _TreeCodec(vocabulary)
        for batch in split_batches_by_bytes(batches, "text", ENCODE_BYTES):
            leaves = _build_leaves(vocabulary.encoder(), batch["text"], leaf_chars)
            trees = map(SegmentTree.build, batch["text"].to_pylist(), leaves)
            yield rows_to_batch(
                map(codec.row, batch["doc_id"].to_pylist(), trees), _TREES_SCHEMA
            )

    return map_batches(ensure_parallelism(texts(docs)), build_batches, _TREES_SCHEMA)


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Return every row of `trees` with its edits applied, adding `tokens_before`, `n_edits` and `reencoded_chars`.

    An edit (`doc_id`, `edit_no`, `position`, `deleted`, `inserted`) replaces `deleted` code points at `position`, a
    zero-based offset into the text after earlier edits. Both are clamped to the text. A null position appends, a null
    `deleted` deletes nothing, and a null `inserted` inserts nothing. Edits are ordered by `edit_no` (nulls last), then
    by their other columns, and are not deduplicated. Each applies to every tree with a matching `doc_id`; edits with a
    null or unmatched id are ignored.

    Each document's edits are streamed in order, so they do not need to fit in memory.
    """

    def edit_batches(batches: Batches) -> Batches:
        codec = _TreeCodec(vocabulary)
        rows = chain.from_iterable(
            map(rows_of, split_batches_by_bytes(batches, "tree", MEGABYTE))
        )
        for documents in _iter_edited_batches(rows, codec):
            yield rows_to_batch(
                _recount_tokens(documents, vocabulary.encoder(), codec, leaf_chars),
                _EDITED_TREES_SCHEMA,
            )

    doc_id = col("doc_id").cast("long")
    numeric_columns = [
        col(name).cast("long") for name in ("edit_no", "position", "deleted")
    ]
    valid_edits = select_exact(
        edits, "doc_id", "edit_no", "position", "deleted", "inserted"
    ).filter("doc_id IS NOT NULL")
    valid_edits = valid_edits.select(
        doc_id, *numeric_columns, sanitize_text(col("inserted")).alias("inserted")
    )
    combined = (
        select_exact(trees, "doc_id", "tree")
        .select(doc_id, "tree")
        .unionByName(valid_edits, allowMissingColumns=True)
    )
    sort_keys = [
        "doc_id",
        isnull("tree"),
        *map(asc_nulls_last, ("edit_no", "position", "deleted", "inserted")),
    ]
    sorted_rows = combined.repartition(
        coalesce("doc_id", xxhash64("tree"))
    ).sortWithinPartitions(*sort_keys)
    return map_batches(sorted_rows.drop("edit_no"), edit_batches, _EDITED_TREES_SCHEMA)


def tree_texts(trees: DataFrame) -> DataFrame:
    """Return the `doc_id` and current `text` of each tree."""

    def extract_texts(batches: Batches) -> Batches:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in split_batches_by_bytes(batches, "tree", MEGABYTE):
            rows = (
                (doc_id, SegmentTree.from_bytes(decompress(tree[_TAG_CHARS:])))
                for doc_id, tree in rows_of(batch)
            )
            yield rows_to_batch(
                ((doc_id, tree.text) for doc_id, tree in rows), _TEXTS_SCHEMA
            )

    return map_batches(
        select_exact(trees, "doc_id", "tree"), extract_texts, _TEXTS_SCHEMA
    )


class _TreeCodec:
    """Serializes and deserializes segment trees for storage in a table."""

    def __init__(self, vocabulary: Vocabulary):
        self._tag = vocabulary.sha256[:_TAG_CHARS].encode()
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def row(self, doc_id: int | None, tree: SegmentTree) -> tuple:
        return (
            doc_id,
            tree.n_chars,
            tree.n_tokens,
            self._tag + self._compress(tree.to_bytes()),
        )

    def tree(self, tree_bytes: bytes) -> SegmentTree:
        if not tree_bytes.startswith(self._tag):
            raise ValueError("The trees were built with another tokenizer")
        return SegmentTree.from_bytes(self._decompress(tree_bytes[_TAG_CHARS:]))


def _build_leaves(
    encoder: Encoder, batch: pa.Array, leaf_chars: int
) -> list[list[Leaf]]:
    """Encode each text and group its words into leaves, bucketing their start offsets by `leaf_chars`."""
    encoded = encoder.encode(batch)
    char_offsets = sizes_to_offsets(pc.utf8_length(encoded.words).to_numpy())
    buckets = (
        char_offsets[:-1]
        - np.repeat(char_offsets[encoded.bounds[:-1]], np.diff(encoded.bounds))
    ) // leaf_chars
    leaf_bounds = np.union1d(np.flatnonzero(np.diff(buckets)) + 1, encoded.bounds)
    leaves = list(
        map(
            Leaf,
            np.diff(char_offsets[leaf_bounds]).tolist(),
            np.diff(encoded.ids.offsets.to_numpy()[leaf_bounds]).tolist(),
        )
    )
    return [
        leaves[start:end]
        for start, end in pairwise(
            np.searchsorted(leaf_bounds, encoded.bounds).tolist()
        )
    ]


def _iter_edited_batches(
    rows: Iterator[tuple], codec: _TreeCodec
) -> Iterator[list[_Document]]:
    """Apply each edit to the preceding trees with its `doc_id`. Yield document batches sized for one encoder call."""
    batch, current_docs, buffered_chars = [], [], 0
    for doc_id, tree_bytes, position, deleted, inserted in rows:
        if doc_id is None or not current_docs or current_docs[0].doc_id != doc_id:
            current_docs = []
            if buffered_chars >= ENCODE_BYTES:
                yield batch
                batch, buffered_chars = [], 0
        if tree_bytes is not None:
            tree = codec.tree(tree_bytes)
            current_docs.append(_Document(doc_id, tree, tree.n_tokens))
            batch.append(current_docs[-1])
            buffered_chars += tree.n_chars + LEAF_CHARS
        elif inserted is not None:
            for document in current_docs:
                document.tree.edit(
                    document.tree.n_chars if position is None else position,
                    deleted or 0,
                    inserted,
                )
                document.n_edits += 1
                buffered_chars += len(inserted)
    yield batch


def _recount_tokens(
    documents: Sequence[_Document], encoder: Encoder, codec: _TreeCodec, leaf_chars: int
) -> Iterator[tuple]:
    """Re-encode the stale leaves of all documents in one batch and yield rows matching `_EDITED_TREES_SCHEMA`."""
    stale_texts = [
        document.tree.leaf_text(leaf)
        for document in documents
        for leaf in sorted(document.tree.stale)
    ]
    rebuilt_leaves = iter(
        _build_leaves(encoder, pa.array(stale_texts, pa.large_string()), leaf_chars)
    )
    for document in documents:
        replacements = {
            leaf: next(rebuilt_leaves) for leaf in sorted(document.tree.stale)
        }
        document.tree.recount(replacements)
        reencoded_chars = sum(
            new_leaf.chars
            for new_leaves in replacements.values()
            for new_leaf in new_leaves
        )
        yield *codec.row(
            document.doc_id, document.tree
        ), document.tokens_before, document.n_edits, reencoded_chars
