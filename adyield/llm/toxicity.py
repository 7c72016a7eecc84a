"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on texts annotated with toxic spans. If only document-level labels are available,
:func:`infer_spans` first derives spans from them. At inference time, the forward-backward algorithm
gives each word's marginal probability of being toxic. Runs of high-probability words form the toxic
spans, and logistic regression over the pooled marginals gives the document score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    length,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from adyield.llm import arrays
from adyield.llm.crf import Tagger, word_feature_keys
from adyield.llm.tasks import (
    join_lookup,
    map_batches,
    map_texts,
    unique_column_name,
    text_slices,
    utf8,
)
from adyield.llm.words import Words, min_hashes, shingle, split_words
from adyield.sources.scratch import materialize, scratch_scope

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_PASSAGE_WORDS = 16
_POOLED_FEATURES = 4
_COPY_BANDS, _COPY_BAND_SIZE = 12, 4

# Insults are bursty, so count repeats of a cue, but cap them so that no single text dominates.
_OCCURRENCES_PER_TEXT = 3
# Minimum occurrences of a cue in toxic texts, and minimum precision (adjusted for the class prior).
_MIN_CUE_OCCURRENCES = 5
_MIN_CUE_PRECISION = 0.6
# A text's label is attributed to cues with at least this fraction of its strongest cue's evidence.
_MIN_CUE_STRENGTH = 0.25


@dataclass(frozen=True)
class TrainingBounds:
    """Limits on the labelled documents, candidate cues and 16-word passages used in training.

    These bound memory usage during training. Scoring always covers every word of every text.
    """

    documents: int = 20_000
    cues: int = 500_000
    passages: int = 16_000


def _character_spans(texts: pa.Array, words: Words, mask: np.ndarray) -> pa.Array:
    """Convert runs of words selected by ``mask`` to character spans within each text."""
    data, offsets = arrays.to_bytes(texts)
    indices = np.flatnonzero(mask)
    rows = np.searchsorted(words.offsets, indices, "right") - 1
    edges = arrays.run_offsets(rows, indices - np.arange(len(indices)))
    rows = rows[edges[:-1]]
    continuations = np.flatnonzero(data >> 6 == 0b10)
    byte_pos = (
        offsets[rows],
        words.starts[indices[edges[:-1]]],
        words.ends[indices[edges[1:] - 1]],
    )
    text_start, start, end = (
        pos - np.searchsorted(continuations, pos) for pos in byte_pos
    )
    spans = arrays.to_struct_array(start=start - text_start, end=end - text_start)
    return arrays.to_list_array(spans, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _pool_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pool marginals into per-text features: intercept, maximum, and log toxic mass and density."""
    rows = arrays.offsets_to_row_indices(offsets)
    lengths = np.diff(offsets)
    max_prob = np.zeros(len(lengths))
    np.maximum.at(max_prob, rows, marginals)
    # Squaring keeps many small probabilities in a long text from adding up to a false positive.
    mass = np.bincount(rows, marginals**2, len(lengths))
    density = 1000 * mass / (lengths + 200)
    return np.column_stack(
        [np.ones(len(lengths)), max_prob, np.log1p(mass), np.log1p(density)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the logistic regression weights for its pooled marginals."""

    tagger: Tagger
    pooling: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        marginals = self.tagger.marginals(words.hashes, words.heads, words.offsets)
        return arrays.to_struct_array(
            score=_sigmoid(_pool_marginals(marginals, words.offsets) @ self.pooling),
            spans=_character_spans(texts, words, marginals >= 0.5),
        )


def _extract_cues(texts: pa.Array, known: np.ndarray | None = None) -> pa.Array:
    """Return each text's cue keys, or their indices in the sorted ``known`` array if given."""
    words = split_words(texts)
    cues = word_feature_keys(words.hashes, words.heads)
    # Deduplicate prefixes: for a short word, longer prefixes repeat the previous one.
    is_distinct = np.concatenate(
        [cue != prev_cue for cue, prev_cue in zip(cues, [0, *cues])]
    )
    keys = pa.array(
        np.concatenate(cues)[is_distinct].view(np.int64)
    ).dictionary_encode()
    rows = np.tile(arrays.offsets_to_row_indices(words.offsets), len(cues))[is_distinct]
    entries = np.sort(rows << 32 | keys.indices.to_numpy())
    occurrence_idx = arrays.concat_ranges(0, np.diff(arrays.run_offsets(entries)))
    rows, codes = np.divmod(entries[occurrence_idx < _OCCURRENCES_PER_TEXT], 2**32)
    values = keys.dictionary.to_numpy()
    if known is not None:
        is_known = arrays.isin_sorted(values, known)[codes]
        rows = rows[is_known]
        codes = codes[is_known]
        values = np.searchsorted(known, values)
    return arrays.to_list_array(
        values[codes], np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _count_cues(
    examples: DataFrame, cues: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Count each cue's occurrences in texts where it is among the strongest by ``evidence``.

    ``cues`` must be sorted.
    """
    cues_bc = examples.sparkSession.sparkContext.broadcast((cues, evidence))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = cues_bc.value
        counts = np.zeros(len(known), np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                idx, offsets = arrays.from_list_array(
                    _extract_cues(batch["text"][row_slice], known)
                )
                rows = arrays.offsets_to_row_indices(offsets)
                max_weights = np.zeros(len(offsets))
                np.maximum.at(max_weights, rows, weights[idx])
                np.add.at(
                    counts,
                    idx[weights[idx] >= _MIN_CUE_STRENGTH * max_weights[rows]],
                    1,
                )
        yield pa.record_batch(
            {"cue": np.flatnonzero(counts), "sightings": counts[counts > 0]}
        )

    counts = np.zeros(len(cues), np.int64)
    if len(cues):
        texts = examples.select(utf8("text").alias("text"))
        partial_counts = map_batches(texts, count_partition, "cue long, sightings long")
        totals = (
            partial_counts.groupBy("cue")
            .agg(F.sum("sightings").alias("sightings"))
            .toArrow()
        )
        counts[totals["cue"].to_numpy()] = totals["sightings"].to_numpy()
    return counts


def _select_toxic_cues(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Return the sorted keys of the words and prefixes most predictive of the toxic label."""
    toxic_df = examples.filter("toxic")
    clean_df = examples.filter(~col("toxic"))
    text_cues = map_texts(_extract_cues, "array<long>", "text")
    frequent_cues = (
        toxic_df.select(explode_outer(text_cues).alias("cue"))
        .groupBy("cue")
        .agg(count("cue").alias("sightings"))
        .filter(col("sightings") >= _MIN_CUE_OCCURRENCES)
        .orderBy(desc("sightings"), "cue")
        .limit(max_cues)
        .toArrow()
        .sort_by("cue")
    )
    cues = frequent_cues["cue"].to_numpy()
    toxic_counts = frequent_cues["sightings"].to_numpy()
    clean_counts = _count_cues(clean_df, cues, np.ones(len(cues)))

    prior = examples.agg((count_if("toxic") + 1) / (count("*") + 2)).first()[0]
    precision = (toxic_counts + prior) / (toxic_counts + clean_counts + 1)
    evidence = toxic_counts * np.log(precision / prior)
    evidence += clean_counts * np.log((1 - precision) / (1 - prior))
    is_precise = precision >= prior + _MIN_CUE_PRECISION * (1 - prior)
    is_significant = evidence[is_precise] >= 2 * np.log(len(cues) + 1)
    is_needed = (
        _count_cues(toxic_df, cues[is_precise], evidence[is_precise])
        >= _MIN_CUE_OCCURRENCES
    )
    return cues[is_precise][is_significant | is_needed]


def infer_spans(
    examples: DataFrame, bounds: TrainingBounds = TrainingBounds()
) -> DataFrame:
    """Add inferred toxic ``spans`` to a materialized DataFrame of ``text`` and boolean ``toxic``.

    Spans cover the words in toxic texts that match a cue. A cue is a word or prefix that occurs
    mostly in toxic texts, and either is statistically significant or appears where no much
    stronger cue explains the label.
    """
    cues_bc = examples.sparkSession.sparkContext.broadcast(
        _select_toxic_cues(examples, bounds.cues)
    )

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        keys = np.array(word_feature_keys(words.hashes, words.heads)).view(np.int64)
        has_cue = arrays.isin_sorted(keys, cues_bc.value).any(axis=0)
        return _character_spans(texts, words, has_cue)

    return examples.withColumn(
        "spans",
        map_texts(find_cue_spans, _SPANS_SCHEMA, when(col("toxic"), col("text"))),
    )


def _word_tags(texts: pa.Array, words: Words, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that start inside one of their text's spans."""
    data, offsets = arrays.to_bytes(texts)
    continuations = np.flatnonzero(data >> 6 == 0b10)
    text_starts, starts = (
        i - np.searchsorted(continuations, i) for i in (offsets, words.starts)
    )
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    span_starts, span_ends = (
        np.sort(
            np.minimum(text_starts[rows] + boundary.to_numpy(), text_starts[rows + 1])
        )
        for boundary in spans.flatten().flatten()
    )
    return np.searchsorted(span_starts, starts, "right") > np.searchsorted(
        span_ends, starts, "right"
    )


def _sample_passages(
    toxic_rate: float, clean_rate: float, batches: Iterator[pa.RecordBatch]
):
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = split_words(batch["text"][row_slice])
            tags = _word_tags(
                batch["text"][row_slice], words, batch["spans"][row_slice]
            )
            offsets, _ = arrays.subdivide(words.offsets, _PASSAGE_WORDS)
            rates = np.where(
                np.logical_or.reduceat(tags, offsets[:-1]), toxic_rate, clean_rate
            )
            sample_keys = (
                arrays.mix64(np.add.reduceat(words.hashes, offsets[:-1]))
                / 2.0**64
                / rates
            )
            columns = {
                "hashes": words.hashes.view(np.int64),
                "heads": words.heads.view(np.int64),
                "tags": tags.view(np.int8),
            }
            passages = {
                name: arrays.to_list_array(flat, offsets)
                for name, flat in columns.items()
            }
            yield pa.record_batch({"draw": sample_keys, **passages}).filter(
                sample_keys < 1
            )


def _fit_tagger(examples: DataFrame, max_passages: int) -> Tagger:
    """Fit the CRF on a stratified sample of distinct passages, about 25% with a toxic word."""
    texts = examples.select(utf8("text").alias("text"), "spans")
    n_spans, n_bytes = texts.agg(F.sum(size("spans")), F.sum(length("text"))).first()
    rates = 0.25 * max_passages / (
        n_spans or 1
    ), 0.75 * max_passages * 6 * _PASSAGE_WORDS / (n_bytes or 1)
    schema = "draw double, hashes array<long>, heads array<long>, tags array<byte>"
    passages = map_batches(texts, partial(_sample_passages, *rates), schema).distinct()
    sample = passages.orderBy("draw", "hashes", "tags").limit(max_passages).toArrow()
    (hashes, offsets), (heads, _), (tags, _) = (
        arrays.from_list_array(sample[name].combine_chunks())
        for name in ("hashes", "heads", "tags")
    )
    return Tagger.fit(
        hashes.view(np.uint64), heads.view(np.uint64), offsets, tags.view(bool)
    )


def _fit_pooling(examples: DataFrame, tagger: Tagger) -> np.ndarray:
    """Fit a logistic regression on the pooled marginals using Newton's method.

    Feature weights are constrained to be non-negative so that more toxic words never lower a score.
    """
    tagger_bc = examples.sparkSession.sparkContext.broadcast(tagger)

    def pool(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        marginals = tagger_bc.value.marginals(words.hashes, words.heads, words.offsets)
        flat = _pool_marginals(marginals, words.offsets).ravel()
        return arrays.to_list_array(flat, _POOLED_FEATURES * np.arange(len(texts) + 1))

    table = examples.select(
        map_texts(pool, "array<double>", "text").alias("x"), "toxic"
    ).toArrow()
    tagger_bc.destroy()
    features = arrays.from_list_array(table["x"].combine_chunks())[0].reshape(
        -1, _POOLED_FEATURES
    )
    # Append one empty, non-toxic example so the model predicts non-toxic without training data.
    features = np.vstack([features, np.eye(1, _POOLED_FEATURES)])
    labels = np.append(table["toxic"].to_numpy(), False)
    while True:
        weights = np.zeros(_POOLED_FEATURES)
        for _ in range(25):
            probs = _sigmoid(features @ weights)
            hessian = (features.T * probs * (1 - probs)) @ features + np.eye(
                len(weights)
            )
            weights += np.linalg.solve(hessian, features.T @ (labels - probs) - weights)
        if weights[1:].min() >= 0:
            return weights
        features[:, 1 + weights[1:].argmin()] = 0


def _compute_lsh_bands(texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle(split_words(texts), 5)
    signatures = min_hashes(shingles, np.unique(offsets), _COPY_BANDS * _COPY_BAND_SIZE)
    bands = (
        arrays.mix64(signatures.T.astype(np.uint64))
        .reshape(-1, _COPY_BAND_SIZE)
        .sum(axis=1)
    )
    counts = _COPY_BANDS * (np.diff(offsets) > 0)
    return arrays.to_list_array(bands.view(np.int64), arrays.counts_to_offsets(counts))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicate examples using MinHash LSH.

    Otherwise every word of a frequently duplicated toxic text would appear toxic.
    """
    key = xxhash64("text")
    bands = map_texts(_compute_lsh_bands, "array<long>", "text")
    duplicates = (
        examples.select(key.alias("copy"), "toxic", explode_outer(bands).alias("band"))
        .withColumn("first", F.min("copy").over(Window.partitionBy("band", "toxic")))
        .filter(col("band").isNotNull() & (col("copy") != col("first")))
    )
    dup_keys = materialize(duplicates.select("copy"))
    return join_lookup(
        examples.withColumn("copy", key), dup_keys, ["copy"], "left_anti"
    ).drop("copy")


def fit_to_spans(
    examples: DataFrame, bounds: TrainingBounds = TrainingBounds()
) -> ToxicityModel:
    """Train a model on rows of ``text``, boolean ``toxic`` and annotated ``spans``.

    Each span has 0-based character offsets ``start`` (inclusive) and ``end`` (exclusive). Rows with
    a null label are dropped.
    """
    labelled_df = examples.filter(col("toxic").isNotNull())
    spans = coalesce(col("spans").cast(_SPANS_SCHEMA), array().cast(_SPANS_SCHEMA))
    valid_spans = F.filter(
        spans, lambda span: (span["start"] >= 0) & (span["start"] < span["end"])
    )
    with scratch_scope(examples.sparkSession):
        train_df = materialize(
            labelled_df.select("text", "toxic", valid_spans.alias("spans"))
        )
        tagger = _fit_tagger(train_df, bounds.passages)
        fraction = bounds.documents / max(1, train_df.count())
        sample_df = train_df.filter(
            pmod(xxhash64("text"), lit(2**32)) < fraction * 2**32
        )
        return ToxicityModel(tagger, _fit_pooling(sample_df, tagger))


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, bounds: TrainingBounds = TrainingBounds()
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs`` using document-level labels.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored. A
    document or text with conflicting labels is treated as toxic, and near-duplicates count once.
    With no labels, the model classifies everything as non-toxic.
    """
    doc_labels = (
        labels.select("doc_id", (col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(bounds.documents)
    )
    texts = docs.select("doc_id", col("text").cast("string").alias("text")).join(
        sample, "doc_id"
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
        return fit_to_spans(
            infer_spans(_deduplicate_examples(examples), bounds), bounds
        )


def _build_prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        lambda texts: model_bc.value.judge(texts),
        f"score double, spans {_SPANS_SCHEMA}",
        "text",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the toxicity ``score`` (0 to 1) and toxic ``spans`` of each row.

    The score depends only on ``text``. A null or empty text gets the model's minimum score and no
    spans. Preserves all rows and does not shuffle.
    """
    prediction_col = unique_column_name(docs, "judged")
    return (
        docs.withColumn(prediction_col, _build_prediction_column(docs, model))
        .withColumns({name: col(prediction_col)[name] for name in ("score", "spans")})
        .drop(prediction_col)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.filter(_build_prediction_column(docs, model)["score"] < threshold)
