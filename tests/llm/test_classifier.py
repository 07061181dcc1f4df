"""Tests for the factorisation machine and quality scoring of held-out documents."""

from itertools import combinations

import numpy as np
import pytest

from tests.helpers import create_dataframe, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_corrupted_text,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.classifier import fit_quality_model, quality_score
from tillhouse.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tillhouse.llm.frames import read_table
from tillhouse.llm.queries import fit_and_score_quality, quality_scores

LABEL_COLUMNS = "doc_id long, quality int"
ROWS = [
    (n, generate_prose(n) if n % 3 else generate_corrupted_text(n)) for n in range(150)
]


def test_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    features = np.array([4, 0, 7, 8, 2])
    values = rng.normal(size=5)
    scaled_vectors = model.vectors[features] * values[:, None]
    expected = (
        0.3
        + model.weights[features] @ values
        + sum(a @ b for a, b in combinations(scaled_vectors, 2))
    )
    assert model.margins(SparseRows(features, values, np.array([0, 5])))[
        0
    ] == pytest.approx([expected])


def test_feature_interactions_learn_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    xor_labels = np.array([0, 1, 1, 0])
    assert fit_factorisation_machine(rows, xor_labels, 4).probabilities(
        rows
    ) == pytest.approx(xor_labels, abs=0.1)


def test_classifies_held_out_documents(spark, sample):
    scored_df = quality_scores(spark, sample("0.1")).filter("held_out")
    rows = scored_df.join(
        read_table(spark, sample("0.1"), "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.quality]) >= 0.99
    assert np.mean([row.predicted for row in rows if not row.quality]) <= 0.05


def test_scores_are_independent_of_held_out_labels_ids_and_sources(spark):
    def collect_scores(docs_df, labels_df) -> list[tuple]:
        return rows_of(
            docs_df.select("doc_id", "text", fit_and_score_quality(docs_df, labels_df))
        )

    docs_df = with_conflicting_columns(
        documents(spark, [*ROWS, *EDGE_CASE_ROWS, (999, ROWS[1][1], "other")])
    )
    label_rows = [(n, int(n % 3 > 0)) for n in range(100)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (906, 1),
        (907, 1),
        (5000, 0),
    ]
    labels_df = create_dataframe(spark, LABEL_COLUMNS, label_rows)
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    rows = collect_scores(docs_df, labels_df)
    score_by_id = {doc_id: score for doc_id, _, score in rows}

    assert collect_scores(docs_df.repartition(3), flipped_labels_df) == rows
    assert len(rows) == len(ROWS) + len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for *_, score in rows
    )
    assert (score_by_id[999], score_by_id[900]) == (score_by_id[1], score_by_id[901])
    assert [score_by_id[n] >= 0.3 for n in range(100, 150)] == [
        n % 3 > 0 for n in range(100, 150)
    ]


def test_metadata_features_distinguish_identical_texts(spark):
    docs_df = documents(
        spark, [(n, "the same", None if n % 2 else "b") for n in range(40)]
    )
    model = fit_quality_model(
        docs_df,
        create_dataframe(spark, LABEL_COLUMNS, [(n, n % 2) for n in range(40)]),
        ["source"],
        20,
    )
    scored_df = docs_df.select(
        "doc_id", quality_score(docs_df, model, ["source"]) > 0.5
    )
    assert rows_of(scored_df) == [(n, n % 2 == 1) for n in range(40)]


@pytest.mark.parametrize("rows", [[], ROWS[:2]], ids=["no documents", "no labels"])
def test_score_defaults_to_half_without_training_data(spark, rows):
    docs_df = documents(spark, rows)
    assert rows_of(
        docs_df.select(
            fit_and_score_quality(docs_df, create_dataframe(spark, LABEL_COLUMNS, []))
        )
    ) == [(0.5,)] * len(rows)
