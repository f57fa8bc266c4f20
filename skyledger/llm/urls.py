"""Allow or block pages using host and path rules.

The rules are stored as two sorted digest arrays (`digest_array`): one keyed by host, listing the
lengths of each host's rule paths, and one keyed by full rule. A URL's host and parent domains are
looked up in the first, and only path prefixes of the listed lengths in the second. Pages are not
shuffled, so a skewed host with a third of the pages adds no cost.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import arrays
from skyledger.llm.batches import map_columns
from skyledger.llm.digest_array import DigestArray, publish_digest_array
from skyledger.operators.joins import skew_join
from skyledger.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Rule sets above this estimated size are joined to the URLs instead of sent to every executor.
MAPPED_BYTES = 256 * 2**20
_BYTES_PER_ENTRY = 24


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_mapped_bytes: int = MAPPED_BYTES,
) -> DataFrame:
    """Return one row per page with `row` (all its columns), `host`, `path`, `rule` and `verdict`.

    The host runs from the first `://` of `url` to `/`, `?` or `#`, with A-Z lowercased, and the
    path from there to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path; a null path matches any path. The longest rule takes
    precedence, then the longer host, and conflicting rules resolve to `block`. If no rule matches,
    `rule` is null and the verdict is `default`. Rules without a host or verdict are ignored; any
    verdict other than `allow` or `block` raises `ValueError`. Duplicate pages are preserved.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_pages = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    rules = materialize(_normalise_rules(rules), "url-rules")
    size_bytes, longest_host, invalid_verdict = rules.agg(
        F.sum(F.octet_length("rule") + _BYTES_PER_ENTRY),
        F.max(F.octet_length("site")),
        F.max(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"a rule's verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict!r}"
        )
    path_length = F.octet_length("rule") - F.octet_length("site")
    sites = rules.groupBy("site").agg(F.collect_set(path_length).alias("lengths"))
    match = (
        _match_by_lookup if (size_bytes or 0) <= max_mapped_bytes else _match_by_join
    )
    return match(parsed_pages, sites, rules.drop("site"), longest_host or 0).fillna(
        {"verdict": default}
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the pages that `classify_urls` allows, unchanged."""
    return (
        classify_urls(pages, rules, default)
        .filter(F.col("verdict") == ALLOW)
        .select("row.*")
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Drop incomplete or unmatchable rules and deduplicate by `rule` (host and path)."""
    site = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        rules.filter(
            site.rlike(r"^[^/]+\z") & path.rlike(r"^(/|\z)") & F.isnotnull("verdict")
        )
        .groupBy(site.alias("site"), F.concat(site, path).alias("rule"))
        .agg(F.max_by("verdict", F.col("verdict") != ALLOW).alias("verdict"))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_by_lookup(
    located: DataFrame, sites: DataFrame, rules: DataFrame, longest_host: int
) -> DataFrame:
    lookup = partial(
        _lookup_rules,
        sites_file=publish_digest_array(sites.withColumnRenamed("site", "key")),
        rules_file=publish_digest_array(rules.withColumnRenamed("rule", "key")),
        longest_host=longest_host,
    )
    inputs = {"address": F.concat("host", "path"), "host_bytes": F.octet_length("host")}
    with_inputs = located.withColumns(inputs)
    return map_columns(with_inputs, list(inputs), lookup, "rule string, verdict string")


def _lookup_rules(
    addresses: pa.Array,
    host_bytes: pa.Array,
    sites_file: str,
    rules_file: str,
    longest_host: int,
) -> list[pa.Array]:
    sites = DigestArray.mapped(sites_file)
    rules = DigestArray.mapped(rules_file)
    data, offsets = arrays.unpack_strings(addresses)
    host_ends = offsets[:-1] + host_bytes.to_numpy()

    def extract_substrings(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        lengths = ends - starts
        return arrays.pack_strings(
            data[arrays.ranges(starts, lengths)], arrays.lengths_to_offsets(lengths)
        )

    dots = np.flatnonzero(data == ord("."))
    url_idx = np.concatenate(
        [np.arange(len(addresses)), np.searchsorted(offsets, dots, "right") - 1]
    )
    starts = np.concatenate([offsets[:-1], dots + 1])
    is_site = (starts < host_ends[url_idx]) & (
        host_ends[url_idx] - starts <= longest_host
    )
    url_idx, starts = url_idx[is_site], starts[is_site]
    site_hits, row_idx = sites.find(extract_substrings(starts, host_ends[url_idx]))

    lengths = sites.rows["lengths"].take(row_idx)
    site_hits = site_hits[pc.list_parent_indices(lengths).to_numpy()]
    ends = host_ends[url_idx[site_hits]] + lengths.flatten().to_numpy()
    is_prefix = ends <= offsets[url_idx[site_hits] + 1]
    url_idx, starts, ends = (
        url_idx[site_hits][is_prefix],
        starts[site_hits][is_prefix],
        ends[is_prefix],
    )
    rule_hits, row_idx = rules.find(extract_substrings(starts, ends))

    order = np.lexsort(
        (starts[rule_hits], (starts - ends)[rule_hits], url_idx[rule_hits])
    )
    matched_url_idx, first_hit = np.unique(url_idx[rule_hits][order], return_index=True)
    best_idx = np.full(len(addresses), -1)
    best_idx[matched_url_idx] = row_idx[order[first_hit]]
    return (
        rules.rows.select(["key", "verdict"])
        .take(pa.array(best_idx, mask=best_idx < 0))
        .columns
    )


def _match_by_join(
    located: DataFrame, sites: DataFrame, rules: DataFrame, longest_host: int
) -> DataFrame:
    label_count = f"least(size(split(host, '[.]')), {longest_host + 1})"
    domains = F.expr(
        f"transform(sequence(1, {label_count}), n -> substring_index(host, '.', -n))"
    )
    candidates = (
        located.select("host", "path").distinct().withColumn("site", F.explode(domains))
    )
    prefixes = (
        skew_join(candidates, sites, ["site"], "inner")
        .withColumn("length", F.explode("lengths"))
        .withColumn(
            "rule", F.expr("site || string(substring(binary(path), 1, length))")
        )
    )
    precedence = F.struct(F.octet_length("rule"), F.octet_length("site"))
    best_matches = (
        skew_join(prefixes, rules, ["rule"], "inner")
        .groupBy("host", "path")
        .agg(*(F.max_by(name, precedence).alias(name) for name in ("rule", "verdict")))
    )
    return skew_join(located, best_matches, ["host", "path"])
