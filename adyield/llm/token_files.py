"""Read and write a corpus as a single stream of token ids in compact binary files.

::

    <folder>/segments/   binary segments of patched frame-of-reference blocks (see ``frames``),
                         each with the ids and lengths of the complete documents it contains
    <folder>/shards/     start offset of each shard in the stream; written last

Segments are stored in uncompressed Parquet files, so Spark's commit protocol handles task retries
on any file system, and a trainer needs only PyArrow and :func:`frames.unpack` to read them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from adyield.llm import frames
from adyield.llm.arrays import from_bytes, to_list_array, counts_to_offsets
from adyield.llm.tasks import join_lookup, map_batches, text_slices, utf8
from adyield.llm.word_tokenizer import WordTokenizer

_SEGMENTS_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks binary"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def _pack_shard(
    tokenizer_bc: Broadcast,
    end_id: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            ids, offsets = tokenizer_bc.value.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            lengths = np.diff(offsets) + 1
            list_offsets = np.array([0, len(lengths)])
            yield pa.record_batch(
                {
                    "shard": np.array([TaskContext.get().partitionId()], np.int32),
                    "offset": [tokens_written],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(batch["doc_id"][row_slice], list_offsets),
                    "lengths": to_list_array(lengths, list_offsets),
                    "blocks": [frames.pack(ids, percentile)],
                }
            )
            tokens_written += len(ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    percentile: float = 90.0,
    by_word: bool = True,
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write the token ids to a new ``folder``.

    Documents are sorted by ``doc_id`` ascending, nulls first. Rows with duplicate ids are all
    written, ordered by text hash. A null or empty text produces only ``end_id``, and other columns
    are ignored. Set ``by_word`` to false for a tokenizer that does not split on whitespace and
    punctuation, or that adds a prefix to the text.

    Requires one shuffle to range-partition by id; each partition becomes one shard.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = spark.sparkContext.broadcast(WordTokenizer(tokenizer_json, by_word))
    sort_keys = [col("doc_id"), xxhash64("text")]
    shards = (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    segments = map_batches(
        shards, partial(_pack_shard, tokenizer_bc, end_id, percentile), _SEGMENTS_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/segments")

    sizes = (
        _read_segments(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    sizes.withColumn("shard_start", shard_start).write.parquet(f"{folder}/shards")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{folder}/segments")


def _read_segments_with_start(spark: SparkSession, folder: str) -> DataFrame:
    segments = join_lookup(
        _read_segments(spark, folder),
        spark.read.parquet(f"{folder}/shards"),
        ["shard"],
        "inner",
    )
    return segments.withColumn("start", col("shard_start") + col("offset"))


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            offsets = counts_to_offsets(lengths.values.to_numpy())
            ids = frames.unpack(blocks.as_py()).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": from_bytes(ids.view(np.uint8), 4 * offsets),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values and includes the end token.
    """
    segments = _read_segments_with_start(spark, folder).select(
        "start", "doc_ids", "lengths", "blocks"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(segments, _unpack_documents, schema)


def _unpack_range(start: int, stop: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for segment_start, blocks in zip(batch["start"].to_pylist(), batch["blocks"]):
            ids = frames.unpack(
                blocks.as_py(), max(start - segment_start, 0), stop - segment_start
            )
            yield pa.record_batch(
                {
                    "start": [max(start, segment_start)],
                    "ids": [ids.astype("<u4").tobytes()],
                }
            )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per segment."""
    shards = spark.read.parquet(f"{folder}/shards").filter(
        (col("shard_start") < stop) & (col("shard_start") + col("size") > start)
    )
    segments = _read_segments_with_start(spark, folder).filter(
        col("shard").between(*shards.agg(F.min("shard"), F.max("shard")).first())
        & (col("start") < stop)
        & (col("start") + col("n_tokens") > start)
    )
    unpack = partial(_unpack_range, start, stop)
    return map_batches(
        segments.select("start", "blocks"), unpack, "start long, ids binary"
    )
