"""Allow or block URLs using host and path rules.

Rules are indexed in a sorted digest array, with one `host + path` entry per rule and one `host#`
entry per host that lists the path lengths of that host's rules. Matching a URL therefore takes
one lookup per host suffix, plus one per path length listed for that suffix.
URLs are shuffled only if the index is too large to replicate to every executor.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.digest_index import DigestIndex, build_digest_index
from tillhouse.llm.frames import unique_column_name
from tillhouse.operators.joins import lookup, union_all
from tillhouse.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def index_rules(rules: DataFrame, **index_options: int) -> DigestIndex:
    """Index (host, path, verdict) rows, where the verdict is 'allow' or 'block'. See `build_digest_index`.

    A null or empty path matches every path, and a leading slash is added if missing. Rules with no host,
    an unknown verdict, or invalid characters in the host or path are ignored. If duplicate rules
    conflict, 'block' takes precedence.
    """
    path = F.regexp_replace(F.coalesce("path", F.lit("")), r"\A(?=[^/])", "/")
    valid_rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"), path.alias("path"), "verdict"
    ).filter(
        F.col("host").rlike(r"\A[^/?#]+\z")
        & ~F.col("path").rlike("[?#]")
        & F.col("verdict").isin("allow", "block")
    )
    rule_entries = valid_rules.groupBy(F.concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("verdict")
    )
    by_host = valid_rules.groupBy(F.concat("host", F.lit("#")).alias("key"))
    host_entries = by_host.agg(F.collect_set(F.length("path")).alias("path_lengths"))
    return build_digest_index(union_all([rule_entries, host_entries]), **index_options)


def apply_url_rules(
    pages: DataFrame, rules: DigestIndex, default_verdict: str = "allow"
) -> DataFrame:
    """Add each `url`'s `host` and `path`, its best matching `rule` (null if none), and the `verdict`.

    The host runs from the first '://' to '/', '?' or '#', with A-Z lowercased, and the path from there
    to '?' or '#'. A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule wins, with ties broken by the longer host. Unmatched URLs get `default_verdict`.

    A null URL, or one without '://', gets an empty host and path and no rule. All rows, including duplicates,
    keep their other columns; existing columns with any of the four output names are overwritten.
    """

    @F.arrow_udf("rule string, verdict string")
    def match_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _best_matching_rules(rules, hosts, paths.to_numpy(zero_copy_only=False))

    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.withColumns({"host": host, "path": path})
    match_col = unique_column_name(pages, "best")
    if rules.on_executors:
        with_match = parsed.withColumn(match_col, match_best_rule("host", "path"))
    else:
        with_match = lookup(
            parsed,
            _match_rules_by_shuffle(rules, parsed, match_col),
            ["host", "path"],
            "left",
        )
    output_cols = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default_verdict)),
    }
    return with_match.withColumns(output_cols).drop(match_col)


def _match_rules_by_shuffle(
    rules: DigestIndex, urls: DataFrame, match_col: str
) -> DataFrame:
    """Return each distinct matched (host, path), with its best match as a (rule, verdict) struct in `match_col`."""
    host_paths = materialize(urls.select("host", "path").distinct())
    depth = F.explode(F.sequence(F.lit(1), F.size(F.split("host", r"\."))))
    suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    suffixes = (
        host_paths.select("host")
        .distinct()
        .withColumn("depth", depth)
        .select("host", suffix.alias("suffix"))
    )
    host_entries = _lookup_rules(
        rules, suffixes.withColumn("key", F.concat("suffix", F.lit("#")))
    )
    patterns = host_entries.select(
        "host", "suffix", F.explode("path_lengths").alias("path_length")
    )

    candidates = lookup(
        host_paths, patterns, "host", where=F.col("path_length") <= F.length("path")
    )
    matches = _lookup_rules(
        rules,
        candidates.withColumn("key", F.concat("suffix", F.left("path", "path_length"))),
    )
    priority = F.array(F.length("key"), F.length("suffix"))
    best_match = F.max_by(F.struct(F.col("key").alias("rule"), "verdict"), priority)
    return matches.groupBy("host", "path").agg(best_match.alias(match_col))


def _lookup_rules(rules: DigestIndex, candidates: DataFrame) -> DataFrame:
    candidates = materialize(candidates)
    return lookup(candidates, rules.entries_of(candidates), "key")


def _best_matching_rules(
    rules: DigestIndex, hosts: pa.Array, paths: np.ndarray
) -> pa.StructArray:
    dict_encoded = pc.dictionary_encode(hosts)
    patterns_by_host = _candidate_rule_patterns(rules, dict_encoded.dictionary)
    row_indices, keys = [], []
    for row_index, (host_index, path) in enumerate(
        zip(dict_encoded.indices.to_numpy(), paths, strict=True)
    ):
        for suffix, path_length in patterns_by_host[host_index]:
            if path_length <= len(path):
                row_indices.append(row_index)
                keys.append(suffix + path[:path_length])

    # Each row's keys are in ascending priority order, so its last matching key is the best rule.
    row_indices = np.array(row_indices, np.int64)
    keys = pa.array(keys, pa.string())
    best_positions = np.full(len(paths), -1)
    is_blocked = np.zeros(len(keys), bool)
    for positions, entries in rules.find(keys):
        np.maximum.at(best_positions, row_indices[positions], positions)
        is_blocked[positions] = pc.equal(entries["verdict"], "block")
    key_indices = pa.array(best_positions, mask=best_positions < 0)
    verdicts = pc.if_else(pa.array(is_blocked).take(key_indices), "block", "allow")
    return pa.StructArray.from_arrays(
        [keys.take(key_indices), verdicts], ["rule", "verdict"]
    )


def _candidate_rule_patterns(
    rules: DigestIndex, hosts: pa.Array
) -> list[list[tuple[str, int]]]:
    """Return the (host suffix, path length) pairs of each host's candidate rules, in ascending priority order."""
    patterns_by_host = [[] for _ in range(len(hosts))]
    host_indices = np.arange(len(hosts))
    suffixes = hosts.cast(pa.string())
    while len(suffixes):
        for positions, entries in rules.find(
            pc.binary_join_element_wise(suffixes, "#", "")
        ):
            for host_index, entry in zip(
                host_indices[positions], entries.to_pylist(), strict=True
            ):
                patterns_by_host[host_index] += [
                    (entry["key"][:-1], length) for length in entry["path_lengths"]
                ]
        has_dot = pc.match_substring(suffixes, ".")
        host_indices = host_indices[has_dot.to_numpy(zero_copy_only=False)]
        suffixes = pc.replace_substring_regex(
            suffixes.filter(has_dot), r"^[^.]*\.", "", max_replacements=1
        )
    return [
        sorted(patterns, key=lambda p: (len(p[0]) + p[1], len(p[0])))
        for patterns in patterns_by_host
    ]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
