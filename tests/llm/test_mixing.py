"""Tests for source mixing against manually calculated budgets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_dataframe, sort_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    n_words,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.mixing import (
    mix_documents,
    plan_mix,
    repeating_weights,
    compute_source_targets,
)
from tillhouse.llm.queries import MIX_OPTIONS

ROWS = [
    (n, generate_prose(n, 5 + n % 40), "hot" if n % 3 else f"s{n % 4}")
    for n in range(200)
] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (1.5, [20, 240, 220, 0]),
        (0.1, [16, 16 / 3, 32 / 3, 0]),
        (5, [20, 400, 220, 0]),
        (0, [0, 0, 0, 0]),
    ],
    ids=["two caps in turn", "no cap", "all capped", "nothing"],
)
def test_budget_above_cap_is_redistributed_by_weight(spark, share, targets):
    rows = [("a", 10, 3.0), ("b", 200, 1.0), ("c", 110, 2.0), ("d", 0, None)]
    sources_df = create_dataframe(
        spark, "source string, source_size long, weight double", rows
    )
    assert [
        row[-1] for row in rows_of(compute_source_targets(sources_df, share, 2))
    ] == pytest.approx(targets)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "\uff5e", "\U0001f600", None]
    weights_df = repeating_weights([3, 1, 2])(
        create_dataframe(spark, "source string", [(name,) for name in reversed(names)])
    )
    assert dict(weights_df.collect()) == dict(zip(names, [3, 1, 2, 3, 1], strict=True))


def test_each_source_is_sampled_to_exact_budget_in_hash_order(spark):
    plan_df = plan_mix(with_conflicting_columns(documents(spark, ROWS)), **MIX_OPTIONS)
    rows = plan_df.orderBy(
        F.xxhash64("doc_id", F.lit(0)), "size", F.desc("taken")
    ).collect()
    assert sort_rows((row.doc_id, row.size, row.source) for row in rows) == sort_rows(
        (doc_id, n_words(text), source) for doc_id, text, source in ROWS
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        remaining = int(target + 0.5)
        allocated = [0] * len(source_rows)
        for i in 2 * list(range(len(source_rows))):
            allocated[i] += min(remaining, source_rows[i].size)
            remaining -= min(remaining, source_rows[i].size)
        assert (remaining, allocated) == (0, [row.taken for row in source_rows])
    assert rows_of(
        plan_mix(documents(spark, ROWS[::-1]).repartition(5), **MIX_OPTIONS)
    ) == sort_rows(rows)


def test_mix_matches_planned_word_counts_and_truncates_at_most_one_text_per_source(
    spark,
):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    mixed_df = mix_documents(docs_df, **MIX_OPTIONS)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(docs_df, **MIX_OPTIONS).collect():
        planned_counts[row.doc_id] += row.taken
    original_texts = {text for _, text, _ in ROWS if text}
    rows = mixed_df.collect()
    for row in rows:
        actual_counts[row.doc_id] += n_words(row.text)
        assert (row.n_chars, row.size, row.cut) == (len(row.text), "theirs", "theirs")
    truncated_rows = [row for row in rows if row.text not in original_texts]
    assert actual_counts == planned_counts and mixed_df.dtypes == docs_df.dtypes
    assert 0 < len(truncated_rows) == len({row.source for row in truncated_rows})
    assert all(
        any(text.startswith(row.text) for text in original_texts)
        for row in truncated_rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input_allocates_no_words(spark, rows):
    assert rows_of(plan_mix(documents(spark, rows), **MIX_OPTIONS)) == [
        (doc_id, 0, 0, 0.0, 0, "a") for doc_id, _ in rows
    ]
