"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_dataframe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zü".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """size key digest document row piece length start offset sequence_id fingerprint score label kept
    n_words host rule rank block shard names kind cut new_text copy first end _range""".split()


def generate_prose(seed: int, word_count: int = 120, words_per_line: int = 30) -> str:
    rng = Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]
    return "\n".join(
        " ".join(tokens[i : i + words_per_line]).capitalize() + "."
        for i in range(0, word_count, words_per_line)
    )


def generate_corrupted_text(seed: int, word_count: int = 120) -> str:
    """Generate text with one of four corruption patterns, selected by `seed`."""
    tokens = generate_prose(seed, word_count).split()
    return [
        " ".join(token + "$$$" for token in tokens),
        " ".join(token.upper() + "!!" for token in tokens),
        " | ".join(tokens),
        " ".join([tokens[0]] * word_count),
    ][seed % 4]


# (doc_id, text, source)
EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\n\x0b\x0c\r ", "b"),
    (903, "One", None),
    (904, "Ünï\u00a0code\u2003 中文 \U0001f600  x\r\n\n y\x1cz \x00 ~ ~~", "é"),
    (None, generate_prose(905), "a"),
    (906, generate_prose(906), "b"),
    (906, generate_prose(906), "b"),
    (907, generate_prose(907), "a"),
    (907, generate_prose(908), "a"),
    (-(2**63), generate_prose(909, 40_000), "b"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the documents schema from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, None, (*rest, "a")[0], text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return create_dataframe(spark, COLUMNS, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def n_words(text: str | None) -> int:
    return len((text or "").encode().split())
