"""Tests for line labelling and text statistics against brute-force results and held-out labels."""

import re
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np

from tests.helpers import sort_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_corrupted_text,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.chain_crf import UNKNOWN, ChainModel, fit_chain
from tillhouse.llm.frames import WORD_PATTERN, read_table
from tillhouse.llm.line_features import PRIOR
from tillhouse.llm.line_quality import fit_line_model, assess_document_quality
from tillhouse.llm.queries import line_quality_verdicts


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:], strict=False))
    n_repeat_words = len(
        {
            i + n
            for i in range(len(words))
            if trigram_counts[tuple(words[i : i + 3])] > 1
            for n in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def path_score(
    model: ChainModel, features: np.ndarray, labels: tuple[int, ...]
) -> float:
    return features @ model.weights @ labels + sum(
        model.transitions[transition] for transition in pairwise(labels)
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    for length in [*range(8)] * 10:
        model, features = ChainModel(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(length, 3))
        best_path = max(
            product((0, 1), repeat=length),
            key=lambda labels: path_score(model, features, labels),
        )
        assert tuple(model.decode(features)) == best_path


def test_training_maximises_marginal_likelihood_with_unknown_labels():
    rng = np.random.default_rng(2)
    features = [rng.normal(size=(rng.integers(1, 6), 2)) for _ in range(15)]
    labels = [
        np.where(rng.random(len(seq_features)) < 0.3, UNKNOWN, seq_features[:, 0] > 0)
        for seq_features in features
    ]

    def objective(params: np.ndarray) -> float:
        model = ChainModel(params[:2], params[2:].reshape(2, 2))
        total = -np.square(params).sum()
        for seq_features, seq_labels in zip(features, labels, strict=True):
            path_weights = {
                path: np.exp(path_score(model, seq_features, path))
                for path in product((0, 1), repeat=len(seq_features))
            }
            consistent_weight = sum(
                weight
                for path, weight in path_weights.items()
                if ((seq_labels == path) | (seq_labels == UNKNOWN)).all()
            )
            total += np.log(consistent_weight / sum(path_weights.values()))
        return total

    fitted_model = fit_chain(
        features, labels, ChainModel(np.zeros(2), np.zeros((2, 2)))
    )
    optimum = np.concatenate([fitted_model.weights, fitted_model.transitions.ravel()])
    assert all(
        objective(optimum) > objective(optimum + step)
        for step in 0.01 * np.vstack([np.eye(6), -np.eye(6)])
    )


def test_counts_match_reference_for_edge_case_and_random_texts(spark):
    rng = Random(3)
    unique_words = [f"w{n}" for n in range(75)]
    texts = [
        "".join(rng.choices(["a ", "b ", "é", "\n", "\r", "#", "\u00a0"], k=n))
        for n in range(200)
    ]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words + unique_words[:26],
    ]
    rows = [
        *enumerate(texts + [" ".join(words) for words in boundary_cases]),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    quality_df = assess_document_quality(
        docs_df, fit_line_model(docs_df, sample_chains=50)
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert rows_of(quality_df.select(columns)) == sort_rows(
        (row[0], *reference_counts(row[1] or "")) for row in rows
    )
    assert quality_df.filter("kept AND base_failed OR size != 'theirs'").isEmpty()


def test_filters_by_content_ratio_and_labels_ambiguous_lines_from_context(spark):
    texts = [
        f"{generate_prose(1, 60)}\nSee also\n{generate_prose(2, 30)}\n{generate_corrupted_text(2, 10)}",
        f"{generate_corrupted_text(4, 40)}\nSee also\n{generate_corrupted_text(8, 40)}",
    ]
    quality_df = assess_document_quality(
        documents(spark, list(enumerate(texts))), PRIOR
    )
    assert rows_of(quality_df.select("doc_id", "is_content", "kept")) == [
        (0, [True, True, True, True, False], True),
        (1, [False, False, False], False),
    ]


def test_empty_input_returns_prior_and_no_rows(spark):
    assert fit_line_model(documents(spark, [])) is PRIOR
    assert assess_document_quality(documents(spark, []), PRIOR).isEmpty()


def test_predictions_match_held_out_labels(spark, sample):
    predictions_df = line_quality_verdicts(spark, sample("0.01")).filter(
        "NOT base_failed"
    )
    rows = predictions_df.join(
        read_table(spark, sample("0.01"), "labels"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05
