"""Test URL rules and the digest array against brute-force evaluation of every rule on every URL."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries, urls
from skyledger.llm.digest_array import DigestArray
from tests.llm.corpus import collect_multiset, read_table_rows, with_conflicting_columns

# Synthetic test URLs.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://",
        "http://org",
        "http://.org/",
        "x://ORG/?a#b",
    ),
    *(
        "http://notexample.org/es/",
        "http://example.org:80/es/",
        "http://example.org./es/",
    ),
    *(
        "http://a.b?c=://example.org/es/",
        "http://É.Example.ORG/en/1\n2",
        "http://example.org/ES/",
    ),
    "http://" + "a." * 50_000 + "com/de/" + "é" * 50_000,
]


def evaluate_url_rules(url, rules, default="allow"):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (
            len((rule_host + (path_prefix or "")).encode()),
            len(rule_host),
            verdict,
            rule_host + (path_prefix or ""),
        )
        for rule_host, path_prefix, verdict in rules
        if rule_host
        and verdict
        and f".{host}".endswith(f".{rule_host}")
        and path.startswith(path_prefix or "")
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def create_pages_and_rules_dfs(spark, page_urls, rules):
    pages_df = spark.createDataFrame(
        [(url,) for url in page_urls], "url string"
    ).coalesce(2)
    rules_df = spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(1)
    return with_conflicting_columns(pages_df), rules_df


def test_query_matches_brute_force(spark, larger_sample_dir, folder):
    rows = read_table_rows(spark, larger_sample_dir, "pages", "page_id", "url")
    rows += [(None, url) for url in EDGE_CASE_URLS] * 2
    pages_df = spark.createDataFrame(rows, "page_id long, url string")
    (folder / "pages.parquet").write_parquet(pages_df)
    expected = Counter(
        (page_id, *evaluate_url_rules(url, queries.URL_RULES)) for page_id, url in rows
    )
    assert collect_multiset(queries.url_verdicts(spark, folder.path)) == expected


@pytest.mark.parametrize(
    "mapped_bytes", [urls.MAPPED_BYTES, 0], ids=["mapped", "joined"]
)
def test_overlapping_and_conflicting_rules_match_brute_force(spark, mapped_bytes):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))

    def random_path():
        return "/" + "".join(rng.choices("a/é.", k=rng.randint(0, 3)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    rules += [
        ("b.a", None, "allow"),
        (None, "/", "block"),
        ("a", "b", "block"),
        ("a", "/", None),
    ]
    page_urls = [f"http://{random_host()}{random_path()}" for _ in range(1_000)] + [
        "x://b.a",
        *EDGE_CASE_URLS,
    ]
    classified_df = urls.classify_urls(
        *create_pages_and_rules_dfs(spark, page_urls, rules), "block", mapped_bytes
    )
    expected = Counter(
        (url, *evaluate_url_rules(url, rules, "block")) for url in page_urls
    )
    assert (
        collect_multiset(classified_df, "row.url", "host", "path", "rule", "verdict")
        == expected
    )


@pytest.mark.parametrize("addresses", [[], ["http://a/", None]])
def test_keeps_all_pages_when_rules_are_empty(spark, addresses):
    pages_df, rules_df = create_pages_and_rules_dfs(spark, addresses, [])
    assert collect_multiset(urls.drop_blocked(pages_df, rules_df)) == collect_multiset(
        pages_df
    )


def test_rejects_invalid_verdict(spark):
    with pytest.raises(ValueError, match="'deny'"):
        urls.classify_urls(*create_pages_and_rules_dfs(spark, [], [("a", "/", "deny")]))


def test_digest_collisions_are_resolved_by_full_key():
    digest_array = DigestArray(
        pa.record_batch({"digest": [1, 2, 2, 2], "key": ["a", "cd", "ab", "ef"]})
    )
    keys = pa.array([b"ef", b"zz", b"a", b"ab", b"long"], pa.large_binary())
    matches = digest_array.find(
        keys, digest=lambda values: np.array(list(map(len, values)), np.uint64)
    )
    assert [indices.tolist() for indices in matches] == [[0, 2, 3], [3, 0, 2]]
