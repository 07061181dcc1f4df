"""Mix sources to target weights by sampling each source's documents up to an exact word budget.

Documents get a pseudorandom hash key and are range-sorted by source and key, so a large source spreads
over many tasks. A distributed prefix sum gives each document's word offset within its source.
A budget is a number of full epochs plus a remainder, which truncates at most one document.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    WORD_PATTERN,
    join_documents_by_digest,
    row_digest,
    unique_column_name,
    with_text,
    word_count,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.scratch import materialize

# Takes one row per `source` and returns rows of (source, weight).
Weighting = Callable[[DataFrame], DataFrame]


def repeating_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `pattern` cyclically to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = running_totals(
            sources.select("source"), [F.asc_nulls_last("source")], {"place": F.lit(1)}
        )
        weight = F.lit([float(weight) for weight in pattern])[
            ((F.col("place") - 1) % len(pattern)).cast("int")
        ]
        return ranked.select("source", weight.alias("weight"))

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each document's doc_id, `size` in words, `source_size`, source `target`, words `taken`, and source.

    The total budget is `total_share` of all words, split across sources by weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources by weight.
    Within a source, `taken` sums to the target, rounded to a whole word.

    Null or empty text has size 0 and contributes no words. Null source and doc_id values are treated as
    ordinary values. A source without a positive weight gets no budget. Duplicate rows count as
    separate documents. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    allocations = _allocate_word_budgets(
        doc_sizes, weighting, total_share, max_epochs, seed
    )
    copy_index = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    size = F.col("size")
    remainder = F.col("rest") - F.col("copy") * F.col("size")
    sampled_words = F.col("epochs") * size + F.least(
        size, F.greatest(remainder, F.lit(0))
    )
    return allocations.select("*", copy_index).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def mix_documents(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each document with all its columns once per epoch that samples it.

    At most one copy per source is truncated, at the word boundary where the budget ends. Documents
    without words are dropped. Nulls, duplicates and other edge cases are handled as in `plan_mix`.
    """
    doc_sizes = documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        row_digest().alias("digest"),
    )
    allocations = _allocate_word_budgets(
        doc_sizes, weighting, total_share, max_epochs, seed
    )
    size = F.greatest("size", F.lit(1))
    full_copies = F.col("epochs") * F.col("copies") + F.call_function(
        "div", F.col("rest"), size
    )
    copy_plan = allocations.filter("size > 0 AND epochs + rest > 0").withColumns(
        {"whole": full_copies, "part": F.col("rest") % size}
    )
    joined = join_documents_by_digest(
        documents, copy_plan.select("digest", "whole", "part")
    )
    copy_numbers = F.sequence(
        F.lit(1), F.col("whole") + (F.col("part") > 0).cast("long")
    )
    copies = joined.withColumn("copy", F.explode(copy_numbers))
    output_col = unique_column_name(documents, "cut")
    text = F.col("document.text")
    output_text = F.when(
        F.col("copy") > F.col("whole"), _truncate_to_words(text, F.col("part"))
    ).otherwise(text)
    return with_text(
        copies.select("document.*", output_text.alias(output_col)), F.col(output_col)
    ).drop(output_col)


def compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` to rows of (source, source_size, weight), iteratively redistributing capped sources' excess budget.

    Each iteration is a single aggregation, so this scales to any number of sources.
    """
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (size * max_epochs <= weight * words_per_weight)
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(size * float(max_epochs), weight * words_per_weight)
            )
        remaining_budget = Fraction(total_share) * total_words - Fraction(
            max_epochs
        ) * (capped_words or 0)
        words_per_weight = max(
            words_per_weight, float(remaining_budget / Fraction(uncapped_weight))
        )
        prev_n_capped = n_capped


def _allocate_word_budgets(
    doc_sizes: DataFrame,
    weighting: Weighting,
    total_share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return each distinct row with its count (`copies`), its source's full `epochs`, and its partial-epoch words (`rest`)."""
    if total_share < 0 or max_epochs <= 0:
        raise ValueError(
            "total_share must not be negative, and max_epochs must be positive"
        )
    distinct_docs = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("copies"))
    )
    n_words = F.col("size") * F.col("copies")
    source_sizes = distinct_docs.groupBy("source").agg(
        F.sum(n_words).alias("source_size")
    )
    source_sizes = materialize(
        running_totals(source_sizes, ["source"], {"source_end": F.col("source_size")})
    )
    weights = (
        weighting(source_sizes.select("source", "source_size"))
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    targets = compute_source_targets(
        materialize(lookup(source_sizes, weights, "source", "left")),
        total_share,
        max_epochs,
    )

    keyed = distinct_docs.withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    sort_columns = ["source", "key", *doc_sizes.drop("source").columns]
    with_totals = lookup(
        running_totals(keyed, sort_columns, {"end": n_words}), targets, "source"
    )
    word_offset = F.col("end") - n_words - (F.col("source_end") - F.col("source_size"))
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remainder = F.least(
        n_words, F.greatest(budget % epoch_size - word_offset, F.lit(0))
    )
    return with_totals.withColumns(
        {"epochs": F.call_function("div", budget, epoch_size), "rest": remainder}
    )


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate text after `max_words` words, preserving the original whitespace."""
    separators = F.split(text, WORD_PATTERN)
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return F.array_join(
        F.slice(
            F.zip_with(separators, words, lambda sep, word: F.concat(sep, word)),
            1,
            max_words,
        ),
        "",
    )
