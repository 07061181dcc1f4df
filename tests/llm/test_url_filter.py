"""Test URL rule matching against a linear scan of all rules."""

import re
from random import Random

import pytest

from tests.helpers import create_dataframe, sort_rows, rows_of
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import index_rules, apply_url_rules

RULE_COLUMNS = "host string, path string, verdict string"

parametrize_lookup_strategy = pytest.mark.parametrize(
    "max_bytes", [1 << 20, -1], ids=["index on executors", "keys shuffled"]
)


def run_url_filter(spark, urls, rules, **index_options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_dataframe(spark, "url string", [(url,) for url in urls])
    )
    result_df = apply_url_rules(
        pages_df,
        index_rules(create_dataframe(spark, RULE_COLUMNS, rules), **index_options),
    )
    return rows_of(
        result_df.filter("size = 'theirs'").select(
            "url", "host", "path", "rule", "verdict"
        )
    )


@parametrize_lookup_strategy
def test_longest_matching_rule_takes_precedence(spark, max_bytes):
    long_host = "a." * 3000 + "net"
    expected = [
        (
            "https://WWW.Example.COM/en/a?x=/es/",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://blog.example.com/en/#top",
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://É.NET/fr/\nb://c", "É.net", "/fr/\nb://c", "net/fr/", "block"),
        (f"x://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.com/en/", "://")
        ],
    ]
    assert run_url_filter(
        spark, [row[0] for row in expected], URL_RULES, max_bytes=max_bytes
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "options",
    [{"shard_bytes": 500}, {"digest_mask": 3}],
    ids=["many files", "collisions"],
)
@parametrize_lookup_strategy
def test_random_rules_match_linear_scan(spark, options, max_bytes):
    rng = Random(1)
    options = options | {"max_bytes": max_bytes}

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(rng.choices(["/x", "/", "/ü"], k=rng.randint(0, 3)))

    def reference_match(url: str) -> tuple:
        url_host, url_path = re.fullmatch("x://([^/]*)(.*)", url).groups()
        matching_rules = [
            (h, p)
            for h, p in rules
            if f".{url_host}".endswith(f".{h}") and url_path.startswith(p)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            url,
            url_host,
            url_path,
            best_rule and "".join(best_rule),
            rules.get(best_rule, "allow"),
        )

    rules = {
        (random_host(), random_path()): rng.choice(["allow", "block"])
        for _ in range(80)
    }
    urls = [f"x://{random_host()}{random_path()}" for _ in range(500)]
    assert run_url_filter(
        spark, urls, [(*rule, v) for rule, v in rules.items()], **options
    ) == sort_rows(map(reference_match, urls))


def test_invalid_rules_are_ignored_and_block_overrides_allow(spark):
    rules = [
        ("A.b", None, "allow"),
        ("a.b", "", "block"),
        ("c", "p", "block"),
        (None, "/", "block"),
        ("d", "/", None),
    ]
    actual = run_url_filter(spark, ["x://a.b", "x://c/p", "x://d/"], rules)
    assert [row[3:] for row in actual] == [
        ("a.b", "block"),
        ("c/p", "block"),
        (None, "allow"),
    ]


@parametrize_lookup_strategy
def test_handles_empty_rules_or_pages(spark, max_bytes):
    assert run_url_filter(spark, ["x://a/"], [], max_bytes=max_bytes) == [
        ("x://a/", "a", "/", None, "allow")
    ]
    assert run_url_filter(spark, [], URL_RULES, max_bytes=max_bytes) == []


def test_index_over_size_limit_is_not_distributed_to_executors(spark):
    rules = create_dataframe(spark, RULE_COLUMNS, URL_RULES)
    (within_limit_file,), (oversized_file,) = (
        index_rules(rules, max_bytes=limit).files.values() for limit in (1000, 100)
    )
    distributed_files = {
        file.rpartition("/")[2] for file in spark.sparkContext.listFiles
    }
    assert (
        within_limit_file in distributed_files
        and oversized_file not in distributed_files
    )
