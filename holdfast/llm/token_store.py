"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and large compressed blocks must be read in full. The dictionary,
trained on serialized id arrays, lets each document be stored as a small frame that is fetched with a single read.

    dictionary.zstd   the compression dictionary
    shards/*.ids      a header with the dictionary's SHA-256, then one frame per document, in ascending `doc_id` order
    index/            Parquet: each document's shard, byte offset, byte size and token count
    shard_starts/     Parquet: each shard's global token offset
    manifest.json     the id dtype, the end id, and the tokenizer and dictionary hashes

The manifest is written last, so a store without one is incomplete. Each task attempt writes a uniquely named shard,
and Spark commits the index of only one attempt, so orphaned shards from lost executors are never read.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from holdfast.llm.batches import (
    MEGABYTE,
    Batches,
    rows_to_batch,
    map_batches,
    sizes_to_offsets,
    rows_of,
    split_batches_by_bytes,
    resolve_file_system,
)
from holdfast.llm.dictionaries import train_dictionary
from holdfast.llm.frames import texts
from holdfast.llm.tokenizing import ENCODE_BYTES, TOKEN_ID_DTYPE, Vocabulary
from holdfast.operators.ordering import with_window_running_totals
from holdfast.operators.skew import SkewAwareLookup
from holdfast.sources import files

SHARD_MAGIC = b"HFIDS\x00\x00\x01"

_SAMPLE_CHARS = 4096
_READ_BYTES = 4 * MEGABYTE

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    dictionary_bytes: int = 110 * 1024,
    sample_docs: int = 2000,
    compression_level: int = 3,
) -> None:
    """Encode every text, append `end_id`, and write the token ids to a new directory at `path`.

    The dictionary is trained on the first 4,096 characters of at most `sample_docs` documents. An empty text is stored
    as just the end id. Rows are not deduplicated; rows with the same `doc_id` are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    path = files.qualify_path(spark, path)
    if files.exists(spark, path):
        raise FileExistsError(path)
    corpus = texts(docs)
    storage_dtype = "<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4"

    def encode_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        ids, offsets = vocabulary.encoder().encode_documents(batch["text"], end_id)
        ids = ids.astype(storage_dtype)
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]

    def train_on_sample(batches: Batches) -> Batches:
        samples = [ids.tobytes() for batch in batches for ids in encode_batch(batch)]
        yield pa.record_batch(
            {"dictionary": [train_dictionary(samples, dictionary_bytes)]}
        )

    dictionary_rows = map_batches(
        _sample_excerpts(corpus, sample_docs),
        train_on_sample,
        pa.schema({"dictionary": pa.binary()}),
    ).collect()
    dictionary = bytes(dictionary_rows[0].dictionary) if dictionary_rows else b""
    files.write_bytes(spark, f"{path}/dictionary.zstd", dictionary)

    def write_shard(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.ids"
        compressor = zstandard.ZstdCompressor(
            compression_level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        file_system, shard_dir = resolve_file_system(f"{path}/shards")
        file_system.create_dir(shard_dir)
        with file_system.open_output_stream(f"{shard_dir}/{shard}") as output:
            output.write(_shard_header(dictionary))
            tokens_written = 0
            for batch in split_batches_by_bytes(
                chain([first_batch], batches), "text", ENCODE_BYTES
            ):
                documents = encode_batch(batch)
                frames = [compressor.compress(ids) for ids in documents]
                frame_sizes, token_counts = list(map(len, frames)), list(
                    map(len, documents)
                )
                byte_offsets, token_offsets = output.tell() + sizes_to_offsets(
                    frame_sizes
                ), tokens_written + sizes_to_offsets(token_counts)
                output.write(b"".join(frames))
                tokens_written = token_offsets[-1]
                index_columns = [
                    batch["doc_id"],
                    [shard] * len(frames),
                    byte_offsets[:-1],
                    frame_sizes,
                    token_offsets[:-1],
                    token_counts,
                ]
                yield pa.record_batch(index_columns, schema=_INDEX_SCHEMA)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_corpus = corpus.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    map_batches(sorted_corpus, write_shard, _INDEX_SCHEMA).write.parquet(
        f"{path}/index"
    )

    shard_totals = (
        spark.read.parquet(f"{path}/index")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"))
    )
    running_totals = with_window_running_totals(
        shard_totals, [], ["shard"], {"ids_so_far": "ids"}
    )
    running_totals.selectExpr("shard", "ids_so_far - ids AS shard_start").write.parquet(
        f"{path}/shard_starts"
    )

    manifest = {
        "id_type": storage_dtype,
        "end_id": end_id,
        "tokenizer_sha256": vocabulary.sha256,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    files.write_text(spark, f"{path}/manifest.json", json.dumps(manifest, indent=2))


def read_token_store(
    spark: SparkSession, path: str, predicate: Column | str = "true"
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (the global token offset), `n_tokens` and binary `ids`.

    `predicate` filters on the first three columns. It is pushed down to the index, so only matching frames are decoded.
    A corrupt frame, or a dictionary or shard that does not belong to the store, raises an error.
    """
    path = files.qualify_path(spark, path)
    manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
    dictionary = files.read_bytes(spark, f"{path}/dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} is not the one that the store was written with"
        )

    def read_documents(batches: Batches) -> Batches:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for (shard, _), block_entries in groupby(
            chain.from_iterable(map(rows_of, batches)), itemgetter(0, 1)
        ):
            _, _, byte_offsets, frame_sizes, doc_ids, token_offsets = zip(
                *block_entries, strict=True
            )
            frames = _read_frames(
                f"{path}/shards/{shard}", dictionary, byte_offsets, frame_sizes
            )
            id_arrays = (
                np.frombuffer(decompressor.decompress(frame), manifest["id_type"])
                for frame in frames
            )
            rows = zip(doc_ids, token_offsets, id_arrays, strict=True)
            yield rows_to_batch(
                (
                    (*key, len(ids), ids.astype(TOKEN_ID_DTYPE).tobytes())
                    for *key, ids in rows
                ),
                _DOCUMENTS_SCHEMA,
            )

    index = SkewAwareLookup(spark.read.parquet(f"{path}/shard_starts"), "shard").join(
        spark.read.parquet(f"{path}/index")
    )
    filtered_index = index.withColumn(
        "start", expr("shard_start + start_in_shard")
    ).filter(predicate)
    block_index = filtered_index.selectExpr(
        "shard",
        f"offset DIV {_READ_BYTES} AS block",
        "offset",
        "size",
        "doc_id",
        "start",
    )
    # Index entries are much smaller than the frames they point to, so Spark must not use them to size the partitions.
    partitioned_index = block_index.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "block"
    )
    return map_batches(
        partitioned_index.sortWithinPartitions("shard", "offset"),
        read_documents,
        _DOCUMENTS_SCHEMA,
    )


def _sample_excerpts(corpus: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most `sample_size` excerpts into one partition. Prefiltering by hash avoids sorting the full corpus."""
    excerpts = corpus.selectExpr(
        "xxhash64(doc_id, text) AS draw", f"left(text, {_SAMPLE_CHARS}) AS text"
    )
    candidates = excerpts.filter(
        pmod("draw", lit(max(1, corpus.count()))) < sample_size
    )
    return candidates.orderBy("draw").limit(sample_size).select("text").repartition(1)


def _shard_header(dictionary: bytes) -> bytes:
    return SHARD_MAGIC + hashlib.sha256(dictionary).digest()


def _read_frames(
    shard_path: str, dictionary: bytes, offsets: tuple[int, ...], sizes: tuple[int, ...]
) -> Iterator[bytes]:
    """Frames that lie close together in a shard, in ascending order, fetched with one read."""
    file_system, file_path = resolve_file_system(shard_path)
    expected_header = _shard_header(dictionary)
    with file_system.open_input_file(file_path) as shard:
        if shard.read(len(expected_header)) != expected_header:
            raise ValueError(
                f"{shard_path} was not written with this store's dictionary"
            )
        content = shard.read_at(offsets[-1] + sizes[-1] - offsets[0], offsets[0])
    for offset, size in zip(offsets, sizes, strict=True):
        yield content[offset - offsets[0] : offset - offsets[0] + size]
