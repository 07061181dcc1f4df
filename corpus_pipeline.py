"""Build packed training sequences from raw documents: filter, deduplicate, anonymise, mix and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents` and `labels` tables.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output; see the operators' docstrings for other edge cases.
"""

import argparse
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.frames import read_table
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.pii import replace_personal_data
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.stage_store import StageStore
from tillhouse.session import current_session
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import create_temp_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty; if there are no labels, all rows are kept."""
    return docs.filter(
        queries.fit_and_score_quality(docs, read_table(spark, sf_dir, "labels"))
        >= queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per near-duplicate group, keeping the lowest doc_id. Texts with no words form one group."""
    return drop_near_duplicates(docs, **queries.NEAR_DUPLICATE_OPTIONS)


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null text stays null."""
    return replace_personal_data(docs, queries.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its budget. Null counts as a source; texts with no words are dropped."""
    return mix_documents(docs, **queries.MIX_OPTIONS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its 16-bit token `ids` and sequence position. Every copy of a document is packed."""
    return pack_pieces(queries.tokenize_for_packing(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_surrogates", anonymise),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, store: StageStore | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet.

    Stages already saved in `store` are skipped. Defaults to a new store under spark.checkpoint.dir.
    """
    store = store or StageStore(create_temp_folder(spark), Folder(spark, sf_dir))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Convert a corpus to training sequences and print the output path. Rerun to resume after a failure."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for all results; a new one for a changed corpus",
    )
    parser.add_argument(
        "--secret-file",
        required=True,
        type=Path,
        help="a local file with the surrogates' key",
    )
    args = parser.parse_args(arguments)
    if not (secret := args.secret_file.read_text(encoding="utf-8").strip()):
        parser.error(f"{args.secret_file} is empty")

    spark = current_session()
    spark.conf.set(queries.SURROGATE_KEY_SETTING, secret)
    store = StageStore(Folder(spark, args.output), Folder(spark, args.corpus))
    store.result(
        "sequences", lambda: assemble_sequences(run(spark, args.corpus, store))
    )
    print(store.path("sequences"))


if __name__ == "__main__":
    main()
