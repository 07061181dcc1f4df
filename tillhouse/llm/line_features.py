"""Vectorized per-line counts and features, and heuristic rules for labelling unambiguous lines."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import characters as ch
from tillhouse.llm.chain_crf import UNKNOWN, ChainModel

# Common phrases in legal notices, menus and prompts, in English, German, French and Spanish.
_NOTICE_PATTERN = (
    "©|all rights reserved|licensed under|privacy policy|terms of (use|service)|uses? cookies|enable javascript"
    "|click here|read more|subscribe to|skip to content|alle rechte vorbehalten|impressum|datenschutz"
    "|tous droits réservés|mentions légales|derechos reservados|política de privacidad"
)
_SENTENCE_END_PATTERN = r"""[^!?\s][.!?。！？।؟]["'”’)»]?\s*$"""

# Initial training weight of each line feature. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "constant": 0.5,
    "length": 2.0,
    "ends_sentence": 1.5,
    "capitals": -3.0,
    "digits": -3.0,
    "symbols": -6.0,
    "shouting": -4.0,
    "repeated_words": -3.5,
    "repeated_line": -2.0,
    "notice": -4.0,
}
PRIOR = ChainModel(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)


class LineFeatures(NamedTuple):
    """Parallel arrays with one entry per non-blank line, in input order. `owner` is the index of the line's text."""

    owner: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute features for each non-blank line. Texts must not be null."""
    lines_by_doc = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines_by_doc.flatten())
    non_blank = pc.not_equal(trimmed, "")
    lines = lines_by_doc.flatten().filter(non_blank)
    trimmed = trimmed.filter(non_blank)
    doc_indices = pc.list_parent_indices(lines_by_doc).filter(non_blank).to_numpy()

    words = pc.ascii_split_whitespace(trimmed)
    n_words = words.value_lengths().to_numpy()
    line_indices = np.repeat(np.arange(len(lines)), n_words)
    is_repeated_word = _in_repeated_trigram(words.flatten(), doc_indices[line_indices])
    n_repeat_words = np.bincount(line_indices[is_repeated_word], minlength=len(lines))
    # Codes are assigned in order of first appearance, so a line is a duplicate unless the running maximum increases.
    is_duplicate = (
        np.diff(
            np.maximum.accumulate(
                _dictionary_encode(doc_indices * len(lines) + _dictionary_encode(lines))
            ),
            prepend=-1,
        )
        == 0
    )

    class_counts = _class_counts(trimmed)
    word_chars = (
        class_counts.sum(axis=1)
        - class_counts[:, ch.SPACE]
        - class_counts[:, ch.CONTINUATION]
    )
    features = {
        "constant": np.ones(len(lines)),
        "length": np.minimum(1, np.log(n_words) / np.log(40)),
        "ends_sentence": pc.match_substring_regex(trimmed, _SENTENCE_END_PATTERN),
        "capitals": class_counts[:, ch.UPPER] / (word_chars + 4),
        "digits": class_counts[:, ch.DIGIT] / (word_chars + 4),
        "symbols": np.minimum(1, 2 * class_counts[:, ch.SYMBOL] / n_words),
        "shouting": np.minimum(1, class_counts[:, ch.SHOUT] / (n_words + 1)),
        "repeated_words": n_repeat_words / n_words,
        "repeated_line": is_duplicate,
        "notice": np.asarray(
            pc.match_substring_regex(trimmed, _NOTICE_PATTERN, ignore_case=True)
        )
        & (n_words <= 30),
    }
    feature_matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
    return LineFeatures(
        doc_indices,
        n_words,
        word_chars,
        class_counts[:, ch.SYMBOL],
        is_duplicate,
        n_repeat_words,
        feature_matrix,
    )


def seed_labels(features: np.ndarray) -> np.ndarray:
    """Return heuristic labels: 1 for clear prose, 0 for clear boilerplate, and UNKNOWN for lines left to the model."""
    columns = dict(zip(PRIOR_WEIGHTS, features.T, strict=True))
    noise = np.maximum.reduce(
        [columns[name] for name in ("capitals", "digits", "symbols", "shouting")]
    )
    is_boilerplate = (
        (noise >= 0.6)
        | (columns["repeated_words"] >= 0.9)
        | (columns["repeated_line"] + columns["notice"] > 0)
    )
    is_sentence_like = (columns["length"] >= 0.8) | (columns["length"] >= 0.4) & (
        columns["ends_sentence"] > 0
    )
    is_prose = is_sentence_like & (noise <= 0.15) & (columns["repeated_words"] <= 0.3)
    return np.select([is_boilerplate, is_prose], [0, 1], UNKNOWN)


def _in_repeated_trigram(words: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same document."""
    n, mask = len(words), np.zeros(len(words), bool)
    word_codes = _dictionary_encode(doc_indices * n + _dictionary_encode(words))
    is_repeated = np.bincount(word_codes)[word_codes] > 1
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (doc_indices[:-2] == doc_indices[2:])
    )
    trigram_codes = _dictionary_encode(
        _dictionary_encode(word_codes[starts] * n + word_codes[starts + 1]) * n
        + word_codes[starts + 2]
    )
    starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    mask[np.concatenate([starts, starts + 1, starts + 2])] = True
    return mask


def _class_counts(lines: pa.Array) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines.cast(pa.binary())), b""
    )[0].as_py()
    flat_indices = np.repeat(
        np.arange(len(lines)) * ch.NUM_CLASSES, pc.binary_length(lines)
    ) + ch.classify_bytes(joined)
    return np.bincount(flat_indices, minlength=len(lines) * ch.NUM_CLASSES).reshape(
        -1, ch.NUM_CLASSES
    )


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes, numbered from 0 in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
