"""Pseudonymize personal data (PII) with realistic keyed surrogates, using only DataFrame functions.

Each entity maps to one surrogate across the corpus, however its mentions are formatted. No two entities
share a surrogate, and no surrogate collides with a real entity in the corpus. Documents without
PII pass through without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import unique_column_name, with_text
from tillhouse.llm.pii_entities import (
    CANDIDATE_PATTERN,
    normalise_entity,
    has_entity,
    classify_candidate,
    extract_label,
    extract_name_words,
)
from tillhouse.llm.pii_surrogates import generate_surrogate, match_mention_format
from tillhouse.operators.joins import lookup, union_all
from tillhouse.sources.scratch import materialize

_ENTITY_KEY = ["kind", "entity"]


def replace_personal_data(
    documents: DataFrame, secret_key: str, kinds_column: str | None = None
) -> DataFrame:
    """Replace names, street, email and network addresses, numbers and secrets in `text` with surrogates.

    Anyone with `secret_key` can verify guesses of the original values, so keep it secret. `n_chars`, if present,
    is updated when the text changes. If `kinds_column` is given, it lists the kind of each replaced mention, in text order.

    Names are detected by a title or a known given name, then matched wherever else their words appear in the
    same text. Null, empty and PII-free texts are unchanged. All rows are returned, including duplicates,
    and all other columns are preserved regardless of their names and values.
    """
    has_pii = has_entity(F.col("text"))
    pii_documents = materialize(_with_candidates(documents.filter(has_pii)))
    mentions = _extract_mentions(pii_documents)
    with_surrogates = lookup(
        mentions,
        assign_surrogates(mentions.select(_ENTITY_KEY).distinct(), secret_key),
        _ENTITY_KEY,
    )
    replacement_text = F.concat(
        "label", match_mention_format(F.col("kind"), F.col("body"), F.col("surrogate"))
    )
    replacements = with_surrogates.select(
        "row", F.struct("place", replacement_text.alias("text"), "kind").alias("piece")
    )
    joined = pii_documents.join(
        replacements.groupBy("row").agg(F.collect_list("piece").alias("pieces")),
        "row",
        "left",
    )

    replacements = F.coalesce("pieces", F.array())
    spans = F.sort_array(
        F.concat(
            F.filter("candidates", lambda candidate: candidate["kind"].isNull()),
            replacements,
        )
    )
    segments = F.zip_with(
        F.split("document.text", CANDIDATE_PATTERN),
        spans["text"],
        lambda a, b: F.concat_ws("", a, b),
    )
    temp_text_col = unique_column_name(documents, "new_text")
    temp_kinds_col = unique_column_name(documents, "new_kinds")
    pseudonymized = joined.select(
        "document.*",
        F.array_join(segments, "").alias(temp_text_col),
        F.sort_array(replacements)["kind"].alias(temp_kinds_col),
    )
    unchanged = documents.filter(~has_pii).withColumn(
        temp_kinds_col, F.array().cast("array<string>")
    )
    result = (
        with_text(pseudonymized, F.col(temp_text_col))
        .drop(temp_text_col)
        .union(unchanged)
    )
    return (
        result.withColumn(kinds_column, F.col(temp_kinds_col))
        if kinds_column
        else result
    ).drop(temp_kinds_col)


def assign_surrogates(
    entities: DataFrame, secret_key: str, max_attempts: int = 24
) -> DataFrame:
    """Add a unique `surrogate` to distinct rows of (kind, entity).

    A proposed surrogate is rejected if it matches a real entity, is already assigned, or is also proposed for an
    entity that sorts earlier. Rejected entities are retried, with longer surrogates on later attempts.
    Raises RuntimeError if any remain unassigned after `max_attempts`.
    """
    assignments, pending = [], materialize(entities)
    reserved = [pending.select(F.col("entity").alias("surrogate"))]
    for attempt in range(max_attempts):
        proposal = generate_surrogate(
            F.col("kind"), F.col("entity"), secret_key, attempt
        )
        proposals = materialize(pending.withColumn("surrogate", proposal))
        claims = union_all(
            [
                proposals.select("surrogate", F.struct(*_ENTITY_KEY).alias("claimant")),
                *reserved,
            ]
        )
        winner = F.when(
            F.count_if(F.col("claimant").isNull()) == 0, F.min("claimant")
        ).alias("winner")
        resolved = lookup(
            proposals, claims.groupBy("surrogate").agg(winner), "surrogate"
        )
        is_accepted = F.col("winner").eqNullSafe(F.struct(*_ENTITY_KEY)).alias("won")
        attempt_results = materialize(
            resolved.select(*_ENTITY_KEY, "surrogate", is_accepted)
        )
        assignments.append(attempt_results.filter("won").drop("won"))
        reserved.append(assignments[-1].select("surrogate"))
        pending = attempt_results.filter("NOT won").select(_ENTITY_KEY)
        if not pending.count():
            return union_all(assignments)
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate in {max_attempts} attempts"
    )


def _with_candidates(documents: DataFrame) -> DataFrame:
    """Attach a row id and an array of PII candidates to each document. The ids are stable only once materialized."""
    text = F.col("text")
    with_names = documents.select(
        F.struct("*").alias("document"), "text", extract_name_words(text).alias("names")
    )

    def extract_candidates(names: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0),
            lambda span, index: F.struct(
                index.alias("place"),
                span.alias("text"),
                classify_candidate(span, names).alias("kind"),
            ),
        )

    candidates = F.transform(F.array("names"), extract_candidates)[0].alias(
        "candidates"
    )
    return with_names.select(
        F.monotonically_increasing_id().alias("row"), "document", candidates
    )


def _extract_mentions(pii_documents: DataFrame) -> DataFrame:
    kind, text = F.col("kind"), F.col("text")
    mentions = pii_documents.select("row", F.inline("candidates")).filter(
        kind.isNotNull()
    )
    with_label = mentions.withColumn("label", extract_label(kind, text))
    with_body = with_label.withColumn(
        "body", F.substr(text, F.length("label") + 1)
    ).drop("text")
    return with_body.withColumn("entity", normalise_entity(kind, F.col("body")))
