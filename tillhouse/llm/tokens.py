"""Batch tokenization with a word-level cache, so that each distinct word is encoded only once.

A tokenizer spends nearly all its time on repeated words. Tokenizers that never merge across a space
produce the same ids when run word by word, so texts are split into words, the words are looked up
in a size-bounded cache, and only cache misses are tokenized.
"""

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.workers import (
    lengths_to_offsets,
    concat_ranges,
    distribute_library,
    batch_slices_by_size,
)

_BATCH_BYTES = 2 << 20
_MEMO_BYTES = 44 << 20
_BYTES_PER_CALL = 1 << 16
_CHAIN_WORDS = 128
_MARKER, _CHAINABLE = " ~", r"^[\t-\r ][^~]*$"
# If tokenizing this text word by word changes its ids, the encoder falls back to tokenizing whole texts.
_PROBE_TEXT = "It's  a test,\n\n of 12 345 words \u00a0 . Über the\tİstanbul ΟΔΟΣ e\u0301 \u0301 中文 of the in a  "


class Vocabulary:
    """A `tokenizers` file, read on the driver and broadcast to the executors, plus the end-of-document token id."""

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, wide_ids: bool = False
    ):
        """Load the tokenizer. Ids are uint16, or uint32 if they do not all fit or `wide_ids` is set."""
        distribute_library(spark)
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.end_id = end_id
        self.id_type = np.dtype("<u4" if wide_ids or max_id >= 1 << 16 else "<u2")
        self._digest = hashlib.sha256(tokenizer_json.encode()).digest()
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (slice, flat token ids, token count per text) for each batch. Nulls are treated as empty text."""
        if self._digest not in _encoders:
            _encoders.clear()
            _encoders[self._digest] = _Encoder(
                Tokenizer.from_str(self._definition.value), self.id_type
            )
        for batch in batch_slices_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), _BATCH_BYTES
        ):
            ids, lengths = _encoders[self._digest].encode(
                texts[batch].cast(pa.large_string()).fill_null("")
            )
            pa.default_memory_pool().release_unused()
            yield batch, np.insert(ids, np.cumsum(lengths), self.end_id), lengths + 1


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, converting invalid UTF-8, which Spark permits, to replacement characters."""
    return documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark allocates one core to this task.
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._marker_ids = tokenizer.encode(_MARKER, add_special_tokens=False).ids
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, id_type)
        self._bounds = np.zeros(1, np.int64)
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        words, _ = _split_before_whitespace(probe)
        self._stops_at_spaces = np.array_equal(
            self._tokenize(words)[0], self._tokenize(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and the token count per text."""
        return self._by_words(texts) if self._stops_at_spaces else self._tokenize(texts)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_before_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words)
        cache_indices = self._memo_entries(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        starts = self._bounds[cache_indices][codes]
        lengths = np.diff(self._bounds)[cache_indices][codes]
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[text_offsets]
        )

    def _memo_entries(self, words: pa.Array) -> np.ndarray:
        """Add any missing words to the cache and return each word's cache index. `words` must be distinct."""
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        is_full = (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > _MEMO_BYTES
        )
        num_retained = len(self._words) // 2 if is_full else len(self._words)
        matches = (
            pc.index_in(self._words[:num_retained], words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        can_concat = pc.match_substring_regex(words.take(misses), _CHAINABLE).to_numpy(
            zero_copy_only=False
        )
        concat_tokens = self._tokenize_chained(words.take(misses[can_concat]))
        individual_tokens = self._tokenize(words.take(misses[~can_concat]))
        misses = np.concatenate([misses[can_concat], misses[~can_concat]])
        cache_indices[misses] = num_retained + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words[:num_retained], words.take(misses)])
        self._ids = np.concatenate(
            [
                self._ids[: self._bounds[num_retained]],
                concat_tokens[0],
                individual_tokens[0],
            ]
        )
        new_offsets = lengths_to_offsets(
            np.concatenate([concat_tokens[1], individual_tokens[1]])
        )
        self._bounds = np.concatenate(
            [self._bounds[:num_retained], self._bounds[num_retained] + new_offsets]
        )
        return cache_indices

    def _tokenize_chained(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_tokenize`, but concatenate the words into marker-delimited texts to reduce per-text overhead."""
        offsets = np.append(np.arange(0, len(words), _CHAIN_WORDS), len(words))
        marker = pa.scalar(_MARKER, words.type)
        empty = pa.scalar("", words.type)
        delimited = pc.binary_join_element_wise(words, marker, empty)
        ids, _ = self._tokenize(
            pc.binary_join(pa.LargeListArray.from_arrays(offsets, delimited), empty)
        )
        marker_positions = np.flatnonzero(np.isin(ids, self._marker_ids))
        if len(self._marker_ids) != 1 or len(marker_positions) != len(words):
            return self._tokenize(words)
        return (
            np.delete(ids, marker_positions),
            np.diff(marker_positions, prepend=-1) - 1,
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for batch in batch_slices_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            batch_texts = texts[batch].to_numpy(zero_copy_only=False).tolist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch_texts, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, self._ids.dtype), np.array(lengths, np.int64)


# Encoder for the active vocabulary. It lives as long as the Python worker, so later tasks start with a warm cache.
_encoders: dict[bytes, _Encoder] = {}


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words. Return the words and the index of each text's first word, followed by the total count.

    Splits occur between a visible ASCII character and following whitespace, and before a space that precedes
    a visible ASCII character. Elsewhere, byte-level tokenizers may merge the whitespace on both sides.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    is_visible = data - np.uint8(0x21) < 0x5E
    is_space = data[1:-1] == 0x20
    is_whitespace = is_space | (data[1:-1] - np.uint8(0x09) < 5)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = is_visible[:-2] & is_whitespace | is_space & is_visible[2:]
    is_split[offsets - offsets[0]] = True
    splits = np.flatnonzero(is_split)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return words, np.searchsorted(splits, offsets - offsets[0])
