"""Identify documents that are mostly content by labelling their lines with a conditional random field (CRF).

The CRF needs no manual labels. Heuristic rules label the unambiguous lines in a sample of the corpus,
and training learns the feature weights and the transition weights between adjacent lines from them.
Viterbi decoding then labels every line of every document in one pass without a shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.chain_crf import ChainModel, fit_chain
from tillhouse.llm.frames import hash_sample
from tillhouse.llm.line_features import (
    PRIOR,
    LineFeatures,
    extract_line_features,
    seed_labels,
)
from tillhouse.llm.workers import distribute_library, batch_slices_by_size

_BYTES_PER_BATCH = 1 << 20
_MAX_CHAIN_LINES = 64
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def fit_line_model(documents: DataFrame, sample_chains: int = 4_000) -> ChainModel:
    """Fit the CRF on at most `sample_chains` chains of up to 64 lines, from about as many documents sampled by doc_id.

    If the sample has no lines, as with empty input, the result is the prior from `line_features`.
    """
    distribute_library(documents.sparkSession)

    def split_into_chains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines, doc_offsets in _iter_feature_batches(batch["text"]):
                starts = np.flatnonzero(
                    (np.arange(len(lines.owner)) - doc_offsets[lines.owner])
                    % _MAX_CHAIN_LINES
                    == 0
                )
                chain_offsets = np.append(starts, len(lines.owner)) * len(PRIOR.weights)
                yield pa.record_batch(
                    {
                        "chain": pa.ListArray.from_arrays(
                            chain_offsets, lines.features.ravel()
                        )
                    }
                )

    sample = hash_sample(documents.select("doc_id", "text"), "doc_id", sample_chains)
    chains = (
        sample.mapInArrow(split_into_chains, "chain array<double>")
        .orderBy(F.xxhash64("chain"))
        .limit(sample_chains)
    )
    features = [
        np.reshape(row.chain, (-1, len(PRIOR.weights))) for row in chains.collect()
    ]
    return fit_chain(features, [seed_labels(chain) for chain in features], PRIOR)


def assess_document_quality(
    documents: DataFrame,
    model: ChainModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add quality metrics, line labels and a `kept` flag to each document.

    n_words, word_chars  number of words, and of code points in those words
    n_symbols            number of # * $ % & | < > characters
    n_dup_lines          number of non-blank lines that duplicate an earlier line
    n_repeat_words       number of words in trigrams that occur more than once in the document
    is_content           label of each non-blank line
    content_share        fraction of words that are in content lines
    base_failed          fewer than `min_words` words, or more than `max_repeat_percent` of them repeated
    kept                 not base_failed, and content_share is at least `min_content_share`

    Null or empty text gets 0 for all counts and content_share, and is not kept. All rows are returned,
    including duplicates. Existing columns with these names are overwritten; other columns are preserved.
    """
    distribute_library(documents.sparkSession)

    @F.arrow_udf(
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        + ", is_content array<boolean>, content_share double"
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_document_metrics(lines, doc_offsets, model)
                for lines, doc_offsets in _iter_feature_batches(texts)
            ]
        )

    metrics = compute_metrics("text")
    with_metrics = documents.withColumns(
        {
            name: metrics[name]
            for name in [*_COUNT_COLUMNS, "is_content", "content_share"]
        }
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_metrics.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("content_share") >= min_content_share),
        }
    )


def _iter_feature_batches(texts: pa.Array) -> Iterator[tuple[LineFeatures, np.ndarray]]:
    """Batch texts by byte size and yield each batch's line features and per-document line offsets."""
    texts = texts.fill_null("")
    for row_slice in batch_slices_by_size(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
    ):
        lines = extract_line_features(texts[row_slice])
        yield lines, np.searchsorted(
            lines.owner, np.arange(row_slice.stop - row_slice.start + 1)
        )


def _compute_document_metrics(
    lines: LineFeatures, doc_offsets: np.ndarray, model: ChainModel
) -> pa.StructArray:
    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.owner, values, len(doc_offsets) - 1).astype(np.int64)

    is_content = np.concatenate(
        [
            model.decode(lines.features[start:end])
            for start, end in pairwise(doc_offsets)
        ]
    )
    fields = {name: sum_by_document(getattr(lines, name)) for name in _COUNT_COLUMNS}
    fields["is_content"] = pa.ListArray.from_arrays(doc_offsets, is_content)
    fields["content_share"] = sum_by_document(lines.n_words * is_content) / np.maximum(
        1, fields["n_words"]
    )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
