"""URL filtering with a small set of host and path rules and a blocklist of any size, using only DataFrame operations.

A Bloom filter of the blocklist rules out most URLs map-side. Only possible matches are shuffled for an exact join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from clickmill.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from clickmill.llm.rows import with_derived_columns, salted_join, unused_column_name
from clickmill.llm.text import ascii_lower, or_empty
from clickmill.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Stripped during host normalization: credentials, a leading www, a trailing dot and a default port.
_HOST_NOISE = r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z"

# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"^(utm_\w+|gclid|fbclid)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on a lowercase host, or its subdomains, whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"A rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}."
            )

    @property
    def name(self) -> str:
        """The host and path as one string."""
        return self.host + self.path


def _url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(or_empty(url), _HOST_PATH_QUERY, group_index)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if no ``://``."""
    return ascii_lower(_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, credentials, ``www``, default port, duplicate or trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = nullif(regexp_replace(extract_host(url), _HOST_NOISE, ""), lit(""))
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = regexp_replace(concat_ws("&", sort_array(parameters)), r"^(?!\z)", "?")
    return concat(host, path, query)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, id_col: str, url_col: str, max_blocks: int
) -> DataFrame:
    """Add a ``listed`` flag indicating whether the page's ``canonical_url`` is on the blocklist."""
    blocked_urls = (
        blocklist.select(canonical_url(col(url_col)).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    blocked_urls = materialize(blocked_urls, "listed-urls")
    bloom_hit_col = unused_column_name(pages, "may_be_listed")
    bloom_filter = BlockedBloomFilter.build(blocked_urls, "canonical_url", max_blocks)
    probed = bloom_filter.probe(
        pages.drop("listed"), col("canonical_url"), bloom_hit_col
    )
    unlisted = probed.filter(~col(bloom_hit_col)).withColumn("listed", lit(False))
    candidates = probed.filter(col(bloom_hit_col))
    verified = salted_join(
        candidates,
        blocked_urls.withColumn("listed", lit(True)),
        "canonical_url",
        [id_col],
    )
    return unlisted.unionByName(
        verified.withColumn("listed", isnotnull("listed"))
    ).drop(bloom_hit_col)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocklist: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to every row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked if and
    only if ``blocklist`` contains a URL with the same canonical form. ``max_blocks`` does not affect the verdict.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; such blocklist entries are ignored.
    Duplicate rows get the same verdict, and the blocklist is deduplicated.
    """
    url = col(url_col)
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonical_url(url),
    }
    parsed = struct(*[part.alias(name) for name, part in parts.items()])
    pages = with_derived_columns(
        pages, parsed, lambda values: {name: values[name] for name in parts}
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    verdict = coalesce(rule["verdict"], when(col("listed"), BLOCK).otherwise(ALLOW))
    flagged = _flag_blocklisted(pages, blocklist, id_col, url_col, max_blocks)
    return flagged.withColumns({"rule": rule["name"], "verdict": verdict})
