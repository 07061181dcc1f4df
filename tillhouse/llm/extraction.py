"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

Pages are parsed into blocks and partitioned by host into shards of bounded size. Three passes reuse
that single shuffle:

1. A suffix array over each shard's concatenated pages finds long word runs shared by distinct pages.
2. Every shard of the host counts its pages containing each candidate run, giving host-wide counts.
3. Words covered by runs that `BoilerplateRules` classifies as boilerplate are removed; unique runs are kept.

Sharding never causes a frequent run to be missed. Each shard emits as candidates the runs that reach
half the required page fraction locally. Shards so small that this threshold would be a single page
pool the counts of all their runs instead. A run that is not a candidate in any shard occurs on fewer
than half the required pages outside the pool, so it must reach the other half within the pool.

Repetition cannot identify an advert or user comment that appears only once, so blocks that the markup
places outside the article are also removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.html_blocks import extract_blocks
from tillhouse.llm.page_stream import PageStream, BoilerplateRules, min_page_count
from tillhouse.llm.workers import distribute_library, iter_utf8_bytes
from tillhouse.operators.joins import lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[a-z/!][^>]*+>?"
_SHARD_KEY = ["host", "shard"]


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules | None = None, shard_bytes: int = 3 << 20
) -> DataFrame:
    """Extract the main text from each (page_id, url, html) row.

    Returns page_id, url, `text` and `repeated_words`, the number of words covered by repeated runs.
    Blocks are joined by two newlines. Each shard holds about `shard_bytes` of visible text; shard size
    does not affect the result.

    Null or empty html produces empty text. A page whose URL is null or has no host is treated as its own
    host. Duplicate rows are all returned but count as one page, and a null page_id is preserved. Other
    columns are ignored, and empty input produces no rows.
    """
    distribute_library(pages.sparkSession)
    rules, n_partitions = rules or BoilerplateRules(), shuffle_partitions(
        pages.sparkSession
    )

    def find_candidate_runs(shard: pa.Table) -> pa.Table:
        stream = _build_page_stream(shard, rules)[0]
        host_pages = shard["host_pages"][0].as_py()
        min_fraction = rules.rotating_share / 2 if host_pages else rules.rotating_share
        if host_pages and min_fraction * stream.n_pages <= 1:
            runs = stream.all_runs()
            pooled_counts = stream.pages_with(runs)
            min_pages = min_page_count(min_fraction, host_pages)
        else:
            runs = stream.repeated_runs(min_fraction)
            pooled_counts, min_pages = np.zeros_like(runs), 0
        return _build_host_table(
            shard, run=runs, pooled=pooled_counts, needed=np.full_like(runs, min_pages)
        )

    def count_pages(shard: pa.Table, candidate_runs: pa.Table) -> pa.Table:
        runs = candidate_runs["run"].to_numpy()
        page_counts = _build_page_stream(shard, rules)[0].pages_with(runs)
        return _build_host_table(
            shard, run=runs[page_counts > 0], pages=page_counts[page_counts > 0]
        )

    def remove_boilerplate(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        stream, row_to_page = _build_page_stream(shard, rules)
        host_pages = max(
            [stream.n_pages, *shard["host_pages"][:1].drop_null().to_pylist()]
        )
        repeats = repeats.filter(
            repeats["pages"].to_numpy()
            >= min_page_count(rules.rotating_share, host_pages)
        )
        results = list(
            stream.main_texts(
                repeats["run"].to_numpy(), repeats["pages"].to_numpy(), host_pages
            )
        )
        extracted = pa.array(
            results, pa.struct({"text": pa.string(), "repeated_words": pa.int64()})
        ).take(row_to_page)
        return pa.table(
            [shard["page_id"], shard["url"], *extracted.flatten()],
            ["page_id", "url", *extracted.type.names],
        )

    def replicate_to_shards(runs: DataFrame) -> GroupedData:
        shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        return (
            runs.withColumn("shard", shard)
            .repartition(n_partitions, *_SHARD_KEY)
            .groupBy(*_SHARD_KEY)
        )

    shards = (
        _parse_pages(_assign_shards(pages, shard_bytes))
        .repartition(n_partitions, *_SHARD_KEY)
        .groupBy(*_SHARD_KEY)
    )
    shard_runs = shards.applyInArrow(
        find_candidate_runs,
        "host long, shards long, run long, pooled long, needed long",
    )
    host_runs = shard_runs.groupBy("host", "shards", "run").agg(
        (F.sum("pooled") >= F.min("needed")).alias("frequent")
    )
    candidates = replicate_to_shards(host_runs.filter("frequent").drop("frequent"))
    shard_counts = shards.cogroup(candidates).applyInArrow(
        count_pages, "host long, shards long, run long, pages long"
    )
    repeats = shard_counts.groupBy("host", "shards", "run").agg(
        F.sum("pages").alias("pages")
    )
    output_schema = "page_id long, url string, text string, repeated_words long"
    return shards.cogroup(replicate_to_shards(repeats)).applyInArrow(
        remove_boilerplate, output_schema
    )


def _assign_shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each page a key, host and shard. `host_pages` is null unless the host has multiple shards."""
    hostname, key = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.xxhash64(
        "page_id", "url", "html"
    )
    host = F.when(hostname != "", F.xxhash64(hostname)).otherwise(key)
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        key.alias("key"),
        host.alias("host"),
    )
    page_sizes = keyed_pages.select(
        "host",
        "key",
        F.octet_length(F.regexp_replace("html", _MARKUP_PATTERN, "")).alias("bytes"),
    )
    hosts = (
        page_sizes.distinct()
        .groupBy("host")
        .agg(F.count("*").alias("host_pages"), F.sum("bytes").alias("bytes"))
    )
    large_hosts = hosts.filter(F.col("bytes") > shard_bytes).withColumn(
        "shards", F.ceil(F.col("bytes") / shard_bytes)
    )
    joined = lookup(
        keyed_pages, materialize(large_hosts.drop("bytes")), "host", "left"
    ).fillna(1, "shards")
    return joined.withColumn("shard", F.pmod("key", "shards"))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace `html` with each block's zone (`zones`) and text (`blocks`), compressing the text for the shuffle."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            zones, texts = [], []
            for html in iter_utf8_bytes(batch["html"]):
                blocks = extract_blocks(html.decode(errors="replace"))
                zones.append(bytes(zone for zone, _ in blocks))
                texts.append(
                    compressor.compress("\n".join(text for _, text in blocks).encode())
                )
            output_batch = batch.drop_columns("html").append_column(
                "zones", pa.array(zones, pa.binary())
            )
            yield output_batch.append_column("blocks", pa.array(texts, pa.binary()))

    return pages.mapInArrow(
        parse_batches,
        f"{pages.drop('html').schema.toDDL()}, zones binary, blocks binary",
    )


def _build_page_stream(
    shard: pa.Table, rules: BoilerplateRules
) -> tuple[PageStream, np.ndarray]:
    """Return a stream of the shard's deduplicated pages, and each row's page index in that stream."""
    _, first_rows, row_to_page = np.unique(
        shard["key"].to_numpy(), return_index=True, return_inverse=True
    )
    texts = map(
        zstandard.ZstdDecompressor().decompress,
        shard["blocks"].take(first_rows).to_pylist(),
    )
    return (
        PageStream(texts, shard["zones"].take(first_rows).to_pylist(), rules),
        row_to_page,
    )


def _build_host_table(
    shard: pa.Table, run: np.ndarray, **extra_columns: np.ndarray
) -> pa.Table:
    host = shard.select(["host", "shards"]).take(np.zeros(len(run), np.int64))
    return pa.table(
        {"host": host["host"], "shards": host["shards"], "run": run, **extra_columns}
    )
