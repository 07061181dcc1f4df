"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import apply_session_defaults

# Throughout this package, words are delimited by ASCII whitespace, as in Python's bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_session_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars`, if present, for rows whose text changed."""
    updates = {"text": text}
    if "n_chars" in documents.columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            text.eqNullSafe(F.col("text")), F.col("n_chars")
        ).otherwise(length)
    return documents.withColumns(updates)


def row_digest() -> Column:
    """Return a 128-bit hash that identifies a row by its full contents, regardless of column types."""
    return F.unhex(F.md5(F.to_json(F.struct("*"))))


def join_documents_by_digest(documents: DataFrame, selections: DataFrame) -> DataFrame:
    """Join `selections` to the deduplicated `documents` on `digest`, adding each match as a `document` struct.

    Text is shuffled only once: duplicates are dropped before and after that shuffle, and the join reuses it.
    """
    keyed_documents = documents.select(
        row_digest().alias("digest"), F.struct("*").alias("document")
    )
    return keyed_documents.dropDuplicates(["digest"]).join(selections, "digest")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to `name` until it is unused in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_sample(df: DataFrame, key: str, count: int, seed: int = 0) -> DataFrame:
    """Deterministically sample about `count` rows by hashing `key`. Return all rows if there are fewer.

    Uses a plain filter, because a sort and limit would send `count` rows from every partition to one task.
    """
    bucket = F.pmod(
        F.xxhash64(key, F.lit("sample"), F.lit(seed)), F.lit(max(1, df.count()))
    )
    return df.filter(bucket < count)
