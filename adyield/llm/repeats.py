"""Byte-exact substring deduplication using suffix arrays and longest previous factors.

A suffix starts a duplicate if its longest previous factor is at least ``length`` bytes. Checking
this requires only the suffixes that could share a prefix that long, so the suffix array is built
per bucket, and only where a repeat is possible:

1. Each suffix selects an *anchor*, a third of ``length`` long, using a minimizer of its first
   ``length`` bytes. Suffixes with equal prefixes select equal anchors at the same *lead*, the
   anchor's offset from the suffix start. The anchor's hash is the bucket key. Consecutive suffixes
   that share an anchor are shuffled together as a *run*.
2. Runs are counted per bucket, and extracted from their texts only if the bucket has more than one.
3. Tasks sort each bucket's suffixes, one lead at a time, and compute the longest previous factors.
4. Skewed buckets that are too large for one task are first deduplicated. The remaining runs are
   split by lead; a narrower lead range has more bytes in common, so it hashes to more buckets.

Hashes are used only for partitioning. Every match is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from adyield.llm import arrays
from adyield.llm.suffixes import (
    common_prefix_lengths,
    longest_previous_factors,
    suffix_arrays,
)
from adyield.llm.tasks import (
    make_arrow_udf,
    join_lookup,
    map_batches,
    unique_column_name,
    text_slices,
    utf8,
)
from adyield.operators.joins import join_skewed, union_all
from adyield.session import shuffle_partitions
from adyield.sources.scratch import materialize, materialize_result

# Document sort key: the id, plus a text hash to distinguish rows that share an id.
_DOC_KEYS = ["doc", "variant"]
_BUCKETS_SCHEMA = "doc long, variant long, bucket long, runs long"
_RUNS_SCHEMA = (
    "doc long, variant long, start long, lead long, bucket long, bytes binary"
)
_SPANS_SCHEMA = "doc long, variant long, start long, end long"

_CHUNK_SIZE = 2**15
_RUN_BATCH_SIZE = 2**14
_MIN_SKEW_THRESHOLD = 512


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum repeat length in bytes, whether to keep first occurrences, and max runs per bucket."""

    length: int = 200
    keep_first: bool = True
    bucket_runs: int = 2**16

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a repeat has at least one byte")

    @property
    def anchor(self) -> int:
        return max(1, self.length // 3)

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a suffix."""
        return self.length - self.anchor + 1


class _Runs(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray  # byte offset of the first suffix within the slice
    counts: np.ndarray
    leads: np.ndarray  # anchor offset within the first suffix
    buckets: np.ndarray


def _find_runs(
    data: np.ndarray, offsets: np.ndarray, settings: RepeatSettings
) -> Iterator[_Runs]:
    """Yield the runs of all suffixes that have at least ``length`` bytes within their own text."""
    words = arrays.sliding_uint64(data)
    num_leads = settings.leads
    positions = np.arange(_CHUNK_SIZE + num_leads, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    num_suffixes = len(data) - settings.length + 1
    for base in range(0, num_suffixes, _CHUNK_SIZE):
        ngrams = words[base : min(base + _CHUNK_SIZE, num_suffixes) + num_leads - 1]
        minimizers = (
            ngrams & arrays.BYTE_MASKS[min(8, settings.anchor)]
        ) * arrays.GOLDEN_RATIO_64
        minimizers = minimizers & ~position_mask | positions[: len(ngrams)]
        window_size = 1
        while window_size < num_leads:
            step = min(window_size, num_leads - window_size)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            window_size = window_size + step

        boundaries = arrays.run_offsets(minimizers)
        anchors = base + (minimizers[boundaries[:-1]] & position_mask).astype(np.int64)
        rows = np.searchsorted(offsets, anchors, "right") - 1
        starts = np.maximum(base + boundaries[:-1], offsets[rows])
        counts = (
            np.minimum(base + boundaries[1:], offsets[rows + 1] - settings.length + 1)
            - starts
        )
        buckets = arrays.hash_spans(
            words, anchors, np.full(len(anchors), settings.anchor)
        )
        fields = (rows, starts, counts, anchors - starts, buckets.view(np.int64))
        yield _Runs(*(field[counts > 0] for field in fields))


def _runs_by_slice(batches: Iterator[pa.RecordBatch], settings: RepeatSettings):
    for batch in batches:
        for rows in text_slices(batch["text"]):
            data, offsets = arrays.to_bytes(batch["text"][rows])
            if run_chunks := list(_find_runs(data, offsets, settings)):
                yield batch[rows], data, offsets, _Runs(
                    *map(np.concatenate, zip(*run_chunks))
                )


def _list_buckets(settings: RepeatSettings, batches: Iterator[pa.RecordBatch]):
    for docs, _, _, runs in _runs_by_slice(batches, settings):
        boundaries = arrays.run_offsets(runs.rows, runs.buckets)
        doc_keys = {
            name: docs[name].take(runs.rows[boundaries[:-1]]) for name in _DOC_KEYS
        }
        yield pa.record_batch(
            {
                **doc_keys,
                "bucket": runs.buckets[boundaries[:-1]],
                "runs": np.diff(boundaries),
            }
        )


def _extract_runs(settings: RepeatSettings, batches: Iterator[pa.RecordBatch]):
    for docs, data, offsets, runs in _runs_by_slice(batches, settings):
        target_buckets = np.sort(docs["buckets"].flatten().to_numpy())
        run_indices = np.flatnonzero(arrays.isin_sorted(runs.buckets, target_buckets))
        for batch_start in range(0, len(run_indices), _RUN_BATCH_SIZE):
            batch_runs = _Runs(
                *(
                    field[run_indices[batch_start : batch_start + _RUN_BATCH_SIZE]]
                    for field in runs
                )
            )
            sizes = batch_runs.counts + settings.length - 1
            content = data[arrays.concat_ranges(batch_runs.starts, sizes)]
            yield pa.record_batch(
                {
                    **{name: docs[name].take(batch_runs.rows) for name in _DOC_KEYS},
                    "start": batch_runs.starts - offsets[batch_runs.rows],
                    "lead": batch_runs.leads,
                    "bucket": batch_runs.buckets,
                    "bytes": arrays.from_bytes(
                        content, arrays.counts_to_offsets(sizes)
                    ),
                }
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by bucket so that no bucket spans multiple batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        buckets = buffer["bucket"].to_numpy()
        if (
            last_bucket_start := int(np.searchsorted(buckets, buckets[-1]))
        ) >= _RUN_BATCH_SIZE:
            yield buffer[:last_bucket_start]
            buffer = buffer[last_bucket_start:]
    if buffer is not None:
        yield buffer


def _find_repeated_suffixes(
    runs: pa.RecordBatch, positions: np.ndarray, settings: RepeatSettings
):
    """Return each run's first and last repeated suffix index; the last is -1 if there is none."""
    length = settings.length
    num_leads = settings.leads
    data, offsets = arrays.to_bytes(runs["bytes"])
    # Align the anchors in one column so that suffixes with the same lead start in the same column.
    left_padding = num_leads - 1 - runs["lead"].to_numpy()
    width = num_leads + length - 1
    counts = np.diff(offsets) - length + 1
    aligned = sliding_window_view(np.pad(data, (num_leads, width)), width)[
        num_leads + offsets[:-1] - left_padding
    ]
    first = np.zeros(len(runs), np.int64)
    last = np.full(len(runs), -1)
    for column, order in suffix_arrays(aligned):
        if column >= num_leads:
            continue
        suffix_idx = column - left_padding
        order = order[((suffix_idx >= 0) & (suffix_idx < counts))[order]]
        if len(order) < 2:
            continue
        lcp = common_prefix_lengths(aligned[order, column : column + length])
        # Skip shorter factors and suffixes that match neither neighbour; they cannot affect the result.
        lcp[lcp < length] = 0
        has_match = (lcp | np.roll(lcp, -1)) > 0
        order, lcp = order[has_match], lcp[has_match]
        factors, sources = longest_previous_factors(
            positions[order] + suffix_idx[order], lcp
        )
        is_repeat = factors >= length
        if not settings.keep_first:
            is_repeat[sources[is_repeat]] = True
        run_idx = order[is_repeat]
        first[run_idx], last[run_idx] = suffix_idx[run_idx], np.maximum(
            last[run_idx], suffix_idx[run_idx]
        )
    return first, last


def _find_repeated_spans(settings: RepeatSettings, batches: Iterator[pa.RecordBatch]):
    """Yield one span per run with a repeat. A run's suffixes all overlap, so the span has no gaps."""
    for runs in _rebatch_by_bucket(batches):
        runs = runs.sort_by([(name, "ascending") for name in (*_DOC_KEYS, "start")])
        starts = runs["start"].to_numpy()
        doc_indices = arrays.offsets_to_row_indices(
            arrays.run_offsets(*(runs[name].to_numpy() for name in _DOC_KEYS))
        )
        # Without keep_first any ordering works, and the run index also distinguishes duplicate rows.
        positions = (
            doc_indices if settings.keep_first else np.arange(len(runs))
        ) << 32 | starts
        # Deduplicate identical runs: only the earliest needs to be in the suffix array.
        codes = runs["bytes"].dictionary_encode().indices.to_numpy()
        _, earliest, copies = np.unique(codes, return_index=True, return_counts=True)
        _, bucket_idx, bucket_sizes = np.unique(
            runs["bucket"].to_numpy()[earliest], return_inverse=True, return_counts=True
        )
        candidates = earliest[bucket_sizes[bucket_idx] > 1]
        first = np.zeros(len(runs), np.int64)
        last = np.full(len(runs), -1)
        first[candidates], last[candidates] = _find_repeated_suffixes(
            runs.take(candidates), positions[candidates], settings
        )
        is_duplicate = copies[codes] > 1
        if settings.keep_first:
            is_duplicate &= positions > positions[earliest[codes]]
        sizes = np.diff(arrays.to_bytes(runs["bytes"])[1])
        spans = {
            **{name: runs[name] for name in _DOC_KEYS},
            "start": starts + np.where(is_duplicate, 0, first),
            "end": starts + np.where(is_duplicate, sizes, last + settings.length),
        }
        yield pa.record_batch(spans).filter(is_duplicate | (last >= 0))


def _split_by_lead(runs: DataFrame, width: int, length: int) -> DataFrame:
    """Split runs where the lead crosses a multiple of ``width``, and rebucket the pieces."""
    lead, size = col("lead"), F.length("bytes")
    lead_bins = sequence(floor((lead - size + length) / width), floor(lead / width))
    # Start of the byte range covered by every suffix whose lead falls in this bin ("cell").
    common_start = lead - col("cell") * width
    first = greatest(lit(0), common_start - width + 1)
    last = least(size - length, common_start)
    common_bytes = substring("bytes", common_start + 1, lit(length - width + 1))
    return runs.withColumn("cell", explode(lead_bins)).select(
        *_DOC_KEYS,
        (col("start") + first).alias("start"),
        (lead - first).alias("lead"),
        xxhash64("cell", common_bytes).alias("bucket"),
        substring("bytes", first + 1, last - first + length).alias("bytes"),
    )


def _find_shared_buckets(df: DataFrame, run_count: Column) -> DataFrame:
    bucket_sizes = df.groupBy("bucket").agg(F.sum(run_count).alias("size"))
    return materialize(bucket_sizes.filter(col("size") > 1))


def _split_skewed_buckets(
    skewed_runs: DataFrame, skew_threshold: int, settings: RepeatSettings
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split skewed buckets into spans of duplicate runs, and runs in buckets within the threshold."""
    spans = []
    balanced_runs = []
    width = settings.leads
    position = struct(*_DOC_KEYS, "start")
    while True:
        distinct_runs = materialize(
            skewed_runs.groupBy("bucket", "lead", "bytes").agg(
                F.min(position).alias("earliest"), count("*").alias("copies")
            )
        )
        first_occurrences = materialize(
            distinct_runs.filter(col("copies") > 1).select("bytes", "earliest")
        )
        duplicates = join_skewed(
            skewed_runs, first_occurrences, ["bytes"], [*_DOC_KEYS, "start"]
        )
        if settings.keep_first:
            duplicates = duplicates.filter(position != col("earliest"))
        end = (col("start") + F.length("bytes")).alias("end")
        spans.append(duplicates.select(*_DOC_KEYS, "start", end).distinct())
        if width == 1:
            return spans, balanced_runs

        bucket_sizes = _find_shared_buckets(distinct_runs, lit(1))
        runs = distinct_runs.select("earliest.*", "lead", "bucket", "bytes")
        runs = join_skewed(runs, bucket_sizes, ["bucket"], ["bytes"])
        balanced_runs.append(runs.filter(col("size") <= skew_threshold).drop("size"))
        if bucket_sizes.filter(col("size") > skew_threshold).isEmpty():
            return spans, balanced_runs
        width = -(-width // 12)
        skewed_runs = _split_by_lead(
            runs.filter(col("size") > skew_threshold), width, settings.length
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one sorted list per document."""
    window = Window.partitionBy(*_DOC_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(prev_max_end >= col("start"), None).otherwise(col("start"))
    return (
        spans.withColumn("opens", new_span_start)
        .select(*_DOC_KEYS, F.max("opens").over(window).alias("start"), "end")
        .groupBy(*_DOC_KEYS, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*_DOC_KEYS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _buckets_by_document(
    texts: DataFrame, settings: RepeatSettings
) -> tuple[DataFrame, int]:
    """Return each document's shared buckets, and the skew threshold in runs per bucket.

    Buckets within the threshold are listed in ``fair``, and skewed ones in ``crowded``.
    """
    run_counts = materialize(
        map_batches(texts, partial(_list_buckets, settings), _BUCKETS_SCHEMA)
    )
    bucket_sizes = _find_shared_buckets(run_counts, col("runs"))
    total_runs = bucket_sizes.agg(F.sum("size")).first()[0] or 0
    # Several large buckets can hash to one task, so cap each at a fraction of an average partition.
    runs_per_partition = total_runs // shuffle_partitions(texts.sparkSession)
    skew_threshold = min(
        settings.bucket_runs, max(_MIN_SKEW_THRESHOLD, runs_per_partition // 4)
    )
    is_balanced = col("size") <= skew_threshold
    buckets = (
        join_skewed(run_counts, bucket_sizes, ["bucket"], _DOC_KEYS)
        .groupBy(*_DOC_KEYS)
        .agg(
            collect_set(when(is_balanced, col("bucket"))).alias("fair"),
            collect_set(when(~is_balanced, col("bucket"))).alias("crowded"),
        )
    )
    return materialize(buckets), skew_threshold


def _spans_by_document(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    buckets, skew_threshold = _buckets_by_document(texts, settings)

    def get_runs(bucket_col: str) -> DataFrame:
        target_buckets = buckets.select(
            *_DOC_KEYS, col(bucket_col).alias("buckets")
        ).filter(F.size("buckets") > 0)
        target_texts = join_lookup(texts, target_buckets, _DOC_KEYS, "inner")
        return map_batches(target_texts, partial(_extract_runs, settings), _RUNS_SCHEMA)

    duplicate_run_spans, rebalanced_runs = [], []
    if not buckets.filter(F.size("crowded") > 0).isEmpty():
        duplicate_run_spans, rebalanced_runs = _split_skewed_buckets(
            materialize(get_runs("crowded")), skew_threshold, settings
        )
    runs = union_all([get_runs("fair"), *rebalanced_runs]).repartition("bucket")
    spans = map_batches(
        runs.sortWithinPartitions("bucket"),
        partial(_find_repeated_spans, settings),
        _SPANS_SCHEMA,
    )
    return _merge_spans(union_all([spans, *duplicate_run_spans]))


def _remove_spans(whole_characters: bool, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text, optionally keeping characters that are only partly covered."""
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        pieces, cursor = [], 0
        for span in text_spans:
            start, end = span["start"], span["end"]
            while whole_characters and start < end and text[start] >> 6 == 0b10:
                start += 1
            while (
                whole_characters and start < end < len(text) and text[end] >> 6 == 0b10
            ):
                end -= 1
            pieces.append(text[cursor:start])
            cursor = end
        results.append(b"".join([*pieces, text[cursor:]]))
    return pa.array(results, pa.binary())


def bytes_outside_spans(
    text_col: str, spans_col: str, whole_characters: bool = False
) -> Column:
    """Return a text's UTF-8 bytes with the spans from :func:`find_repeats` removed."""
    remove_spans_udf = make_arrow_udf(
        lambda texts, spans: _remove_spans(whole_characters, texts, spans), "binary"
    )
    return remove_spans_udf(utf8(text_col), col(spans_col))


def find_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    output_col: str = "repeats",
) -> DataFrame:
    """Add or replace ``output_col`` with the maximal spans of each ``text`` covered by repeats.

    A repeat is a substring of ``length`` UTF-8 bytes that also occurs earlier, in the same text or
    another; if ``keep_first`` is false, any other occurrence counts. Spans are zero-based byte
    ranges with an inclusive ``start`` and exclusive ``end``. Null text is treated as empty and has
    no spans.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by text hash. Rows with the
    same id and text are duplicates of each other, but neither is earlier, so they get the same
    spans. All rows and columns are preserved.
    """
    key_exprs = [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        xxhash64(utf8("text")),
    ]
    texts = docs.select(*key_exprs, utf8("text")).toDF(*_DOC_KEYS, "text")
    spans = materialize_result(
        docs.sparkSession, lambda: _spans_by_document(texts, settings)
    )
    *join_keys, spans_col = (
        unique_column_name(docs, name)
        for name in (*_DOC_KEYS, f"{output_col.lower()}_found")
    )
    keyed_docs = docs.withColumns(dict(zip(join_keys, key_exprs)))
    empty_spans = array().cast(spans.schema["spans"].dataType)
    return (
        join_lookup(keyed_docs, spans.toDF(*join_keys, spans_col), join_keys, "left")
        .drop(*join_keys)
        .withColumn(output_col, coalesce(spans_col, empty_spans))
        .drop(spans_col)
    )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans from :func:`find_repeats` from each ``text``, and drop fully repeated rows.

    Only whole characters are removed, so texts remain valid UTF-8. Null and empty texts are
    unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    full_span = struct(lit(0).alias("start"), F.length(utf8("text")).alias("end"))
    deduplicated_text = bytes_outside_spans(
        "text", spans_col, whole_characters=True
    ).cast("string")
    # Filtering on the deduplicated text would run the UDF twice, in two Python workers per task.
    return (
        find_repeats(docs, settings, spans_col)
        .filter(~array_contains(spans_col, full_span))
        .withColumn(
            "text",
            when(F.size(spans_col) > 0, deduplicated_text).otherwise(col("text")),
        )
        .drop(spans_col)
    )
