"""Queries that run each operator over a full table with production settings. Each takes (spark, data_dir).

`data_dir` contains the Parquet tables documents, labels, pages and embeddings.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.classifier import fit_quality_model, quality_score
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.frames import read_table
from tillhouse.llm.line_quality import fit_line_model, assess_document_quality
from tillhouse.llm.mixing import plan_mix, repeating_weights
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.packing import pack_pieces, tokenize_into_pieces
from tillhouse.llm.pii import replace_personal_data
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import Vocabulary, tokenizer_file
from tillhouse.llm.url_filter import index_rules, apply_url_rules
from tillhouse.sources.scratch import create_temp_folder

MIX_OPTIONS = {
    "weighting": repeating_weights([3, 1, 2]),
    "total_share": 1.5,
    "max_epochs": 2,
}
NEAR_DUPLICATE_OPTIONS = {"shingle_words": 4, "max_distance": 4}
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
SURROGATE_KEY_SETTING = "spark.tillhouse.surrogates.secret"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample per document for a mix 1.5 times the corpus size, capped at two epochs."""
    return plan_mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and matching allow or block rule. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES, strict=True)), ["host", "path", "verdict"])
    )
    return apply_url_rules(pages, index_rules(rules)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_for_packing(
        read_table(spark, data_dir, "documents"), wide_ids=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards in a temporary folder, then read back each document's offset and checksum."""
    documents = read_table(spark, data_dir, "documents")
    path = f"{create_temp_folder(spark).path}/tokens"
    vocabulary = Vocabulary(spark, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    write_token_files(documents, vocabulary, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "repeated_words",
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether enough of its lines are content."""
    documents = read_table(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_document_quality(documents, fit_line_model(documents))
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **NEAR_DUPLICATE_OPTIONS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. The 20% marked `held_out` are excluded from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_and_score_quality(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII replaced by surrogates, along with the entity kinds replaced."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents"), surrogate_key(spark), "replaced_kinds"
    )


def fit_and_score_quality(documents: DataFrame, labels: DataFrame) -> Column:
    """Fit a model on the training split and return its score column. The only metadata feature is `n_chars`."""
    metadata = (
        [F.floor(F.log2(F.greatest("n_chars", F.lit(1))))]
        if "n_chars" in documents.columns
        else []
    )
    return quality_score(
        documents,
        fit_quality_model(documents, labels.filter(~_is_held_out()), metadata),
        metadata,
    )


def tokenize_for_packing(documents: DataFrame, wide_ids: bool = False) -> DataFrame:
    vocabulary = Vocabulary(
        documents.sparkSession,
        tokenizer_file("word_bpe_49k.json"),
        end_id=1,
        wide_ids=wide_ids,
    )
    return tokenize_into_pieces(documents, vocabulary, SEQUENCE_TOKENS)


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key. The public default is for testing only, as it allows dictionary attacks."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public trial key")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
