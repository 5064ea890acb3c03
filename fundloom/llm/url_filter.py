"""URL filtering with a small rule set and a blocklist of any size, using only column expressions.

Canonical blocklist URLs are inserted into a blocked Bloom filter (Putze, Sanders and Singler,
2007): all bits for a URL fall in one block, so a probe is a single lookup. The filter has a bounded
size and is broadcast. Definite misses are never shuffled; only possible hits go through an exact
hash join.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from fundloom.functions.once import with_optimizer_barrier
from fundloom.llm.frames import nest_row, materialize, unnest_row
from fundloom.operators.joins import lookup_join

BLOCK_WORDS = 8
# Caps the Bloom filter at 32 MB. An oversized blocklist sends more false positives to the exact join.
MAX_BLOCKS = 1 << 19

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w*|fbclid|gclid|ref)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains by ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if there is no host.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, leading ``www.``, default port, trailing dot and slashes, fragment
    and tracking parameters. The remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    base_url = concat(host, rtrim(url_path(url), lit("/")))
    return when(host != "", concat_ws("?", base_url, query))


def classify_urls(
    df: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 12,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to the blocklist's ``url``.

    Adds ``host``, ``path``, ``rule`` (the matching rule's name, or null), ``verdict`` (allow or
    block), ``possible_hit`` (the Bloom filter result) and ``listed`` (the exact match result),
    replacing any columns with those names. Among rules of equal length, the first takes precedence.
    URLs that are null or have no host are allowed in the input and ignored in the blocklist.
    Duplicate input rows are preserved; duplicate blocklist entries have no effect.
    """
    blocked_urls_df = materialize(
        blocklist.select(
            with_optimizer_barrier(canonical_url(col("url"))).alias("canonical")
        )
        .dropna()
        .distinct()
    )
    num_blocks = min(
        blocked_urls_df.count() * bits_per_url // (64 * BLOCK_WORDS) + 1, max_blocks
    )
    block = pmod(xxhash64("canonical"), lit(num_blocks)).alias("block")
    masks = {f"word_{i}": _bloom_bit_mask(i) for i in range(BLOCK_WORDS)}
    bloom_df = blocked_urls_df.groupBy(block).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )

    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    possible_hit = coalesce(col("canonical").isNotNull() & all_bits_set, lit(False))
    probed_df = (
        nest_row(
            df, with_optimizer_barrier(canonical_url(col("url"))).alias("canonical")
        )
        .select("*", block)
        .join(broadcast(bloom_df), "block", "left")
        .select("row", "canonical", possible_hit.alias("possible_hit"))
    )
    lookup_df = blocked_urls_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    checked_df = lookup_join(probed_df.filter("possible_hit"), lookup_df, ["canonical"])
    classified_df = checked_df.unionByName(
        probed_df.filter("not possible_hit"), allowMissingColumns=True
    )

    url = col("row.url")
    classified_df = classified_df.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    classified_df = classified_df.withColumn("rule", _match_longest_rule(rules)).fillna(
        {"listed": False}
    )
    return unnest_row(
        classified_df,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", when(col("listed"), "block"), lit("allow")),
        possible_hit=col("possible_hit"),
        listed=col("listed"),
    )


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_idx)


def _bloom_bit_mask(word_idx: int) -> Column:
    """Return the single-bit mask for ``canonical`` in the given word of its Bloom filter block."""
    bit = shiftright(xxhash64(lit("bits"), "canonical"), 6 * word_idx).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit.cast("int"))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
