"""Score document quality with a factorisation machine over word, structure and metadata features.

Features are extracted on the executors for both training and scoring. The model is fitted on a bounded
sample of the labelled documents and has a fixed size, so scoring takes a single pass with no shuffle.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import characters
from tillhouse.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tillhouse.llm.frames import hash_sample
from tillhouse.llm.workers import (
    lengths_to_offsets,
    distribute_library,
    batch_slices_by_size,
    iter_utf8_bytes,
)
from tillhouse.operators.joins import semi_join
from tillhouse.sources.scratch import materialize, materialized

_WORD_BUCKETS = 1 << 15
_METADATA_BUCKETS = 1 << 10
_STATISTICS = characters.NUM_CLASSES + 7
_NUM_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _STATISTICS
_METADATA_VALUE = 0.25
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with the per-feature shift and scale used to standardise its input."""

    machine: FactorisationMachine
    shift: np.ndarray
    scale: np.ndarray

    def scores(self, rows: SparseRows) -> np.ndarray:
        return self.machine.probabilities(_standardise(rows, self.shift, self.scale))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    sample_rows: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model of `labels.quality` (0 or 1) on up to `sample_rows` labelled documents, sampled by doc_id hash.

    `metadata` lists categorical columns to use as features alongside the text. Null labels and labels with
    a null or unmatched doc_id are ignored, and duplicate labels are averaged. Documents are deduplicated
    by doc_id. With no labels, the model scores every document 0.5.
    """
    distribute_library(documents.sparkSession)
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_labels = materialize(
        semi_join(valid_labels, documents.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = (
        hash_sample(matched_labels, "doc_id", sample_rows, seed)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )

    @F.arrow_udf("features array<int>, values array<float>")
    def featurize(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        rows = _extract_features(texts, buckets)
        list_arrays = [
            pa.ListArray.from_arrays(rows.bounds, entries)
            for entries in (rows.features, rows.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    inputs = documents.select(
        "doc_id",
        F.struct("text", _metadata_buckets(metadata).alias("buckets")).alias("input"),
    )
    with materialized(sampled_labels) as sample:
        labelled = (
            inputs.join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("input").alias("input"))
        )
        examples = labelled.select(
            "doc_id", "label", featurize("input.text", "input.buckets").alias("row")
        )
        table = examples.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")

    features, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        features,
        values,
        lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy()),
    )
    shift = np.zeros(_NUM_FEATURES)
    scale = np.ones(_NUM_FEATURES)
    if len(table):
        statistics = values[features >= _NUM_FEATURES - _STATISTICS].reshape(
            -1, _STATISTICS
        )
        shift[-_STATISTICS:], scale[-_STATISTICS:] = statistics.mean(axis=0), 0.25 / (
            statistics.std(axis=0) + 0.02
        )
    model = fit_factorisation_machine(
        _standardise(rows, shift, scale),
        table["label"].to_numpy(),
        _NUM_FEATURES,
        seed=seed,
    )
    return QualityModel(model, shift, scale)


def quality_score(
    documents: DataFrame, model: QualityModel, metadata: Sequence[Column | str] = ()
) -> Column:
    """Return a column with each document's probability of quality 1. `metadata` must match that used in training.

    Every text is scored in full, and identical inputs get identical scores. Null text is treated as empty, and null
    metadata as a separate category. No column is added or replaced, so column names cannot collide.
    """
    distribute_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _STATISTICS
        scores = [
            broadcast_model.value.scores(_extract_features(texts[s], buckets[s]))
            for s in batch_slices_by_size(sizes, _BYTES_PER_BATCH)
        ]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score("text", _metadata_buckets(metadata))


def _metadata_buckets(metadata: Sequence[Column | str]) -> Column:
    hashes = [
        F.pmod(F.xxhash64(F.lit(i), column), F.lit(_METADATA_BUCKETS))
        for i, column in enumerate(metadata)
    ]
    return F.array(*hashes).cast("array<int>")


def _extract_features(texts: pa.Array, metadata_buckets: pa.Array) -> SparseRows:
    """Build one sparse row per text: a unit-norm hashed bag of words, metadata buckets and structure statistics."""
    features = [np.zeros(0, np.int32)]
    values = [np.zeros(0)]
    row_lengths = []
    stat_indices = np.arange(_NUM_FEATURES - _STATISTICS, _NUM_FEATURES)
    for text, buckets in zip(
        iter_utf8_bytes(texts),
        metadata_buckets.to_numpy(zero_copy_only=False),
        strict=True,
    ):
        words = text.split()
        word_hashes = (
            np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % _WORD_BUCKETS
        )
        unique_hashes, counts = np.unique(word_hashes, return_counts=True)
        features += [unique_hashes, _WORD_BUCKETS + buckets, stat_indices]
        values += [
            np.sqrt(counts / max(1, len(words))),
            np.full(len(buckets), _METADATA_VALUE),
        ]
        values.append(_structure_features(text, word_hashes, counts))
        row_lengths.append(len(unique_hashes) + len(buckets) + _STATISTICS)
    features = np.concatenate(features).astype(np.int32)
    values = np.concatenate(values).astype(np.float32)
    return SparseRows(features, values, lengths_to_offsets(row_lengths))


def _structure_features(
    text: bytes, word_hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the square roots of the character-class ratios and four repetition ratios, plus three log lengths."""
    class_ratios = np.bincount(
        characters.classify_bytes(text), minlength=characters.NUM_CLASSES
    ) / max(1, len(text))
    lines = [line for line in text.split(b"\n") if line]
    bigrams = np.sort(word_hashes[:-1] * _WORD_BUCKETS + word_hashes[1:])
    n_words = max(1, len(word_hashes))
    n_lines = max(1, len(lines))
    repetition_ratios = [
        (word_counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(word_hashes[:-1] == word_hashes[1:]) / n_words,
        np.count_nonzero(bigrams[:-1] == bigrams[1:]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    log_lengths = [
        math.log1p(length)
        for length in (
            len(word_hashes),
            len(text) / n_words,
            len(word_hashes) / n_lines,
        )
    ]
    return np.concatenate(
        [np.sqrt(class_ratios), np.sqrt(repetition_ratios), log_lengths]
    )


def _standardise(rows: SparseRows, shift: np.ndarray, scale: np.ndarray) -> SparseRows:
    """Standardise feature values and clip them, because interaction terms grow quadratically with outliers."""
    return rows._replace(
        values=np.clip(
            (rows.values - shift[rows.features]) * scale[rows.features], -1.5, 1.5
        )
    )
