"""Allow or block URLs by host and path prefix rules, using only built-in operators.

With its labels reversed, a host is a prefix of all its subdomains: ``com.example.`` is a prefix of
``com.example.www.``. A first prefix sweep finds the stack of rule hosts that match each URL. A
second sweep, over host and path together, finds the longest matching path rule for each of those
hosts. This avoids skew: a host with a million path rules, or a third of all URLs, is distributed
across tasks like any other.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode_outer,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from orderlens.llm.prefix_sweep import with_prefix_stack
from orderlens.llm.row_numbers import spool_numbered
from orderlens.plans.lineage import spool

RULES_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few (host, path, verdict) tuples. Prefer a table for long lists."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast(f"array<struct<{RULES_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, URL ``host`` and ``path``, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. It is ASCII-lowercased
    and retains any port or user info. The path continues up to ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host. If none matches, the rule is
    null and the verdict is `default`. Rules without a host or a verdict are ignored, a null path is
    treated as empty, and conflicting verdicts resolve to block. Duplicate pages are preserved and
    distributed across tasks.

    URLs are never truncated, null ids pass through, other columns are ignored, and empty input
    returns no rows.
    """
    url = coalesce(col(url_col), lit(""))
    parsed = pages.select(
        col(id_col).alias("id"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    urls = spool_numbered(parsed, "spread")
    unique_rules = _deduplicate_rules(rules)

    host_prefixes = unique_rules.select(
        col("scope").alias("prefix"), col("scope").alias("entry")
    ).distinct()
    keyed_urls = urls.withColumn("key", _reverse_host(col("host")))
    exploded_scope = explode_outer("stack").alias("scope")
    host_matches = spool(
        with_prefix_stack(keyed_urls, host_prefixes).select(
            *urls.columns, exploded_scope
        )
    )

    rule = concat("host", "path")
    precedence = [length(rule).alias("length"), length("host").alias("host_length")]
    entry = struct(*precedence, rule.alias("rule"), "verdict")
    # Hosts contain no slash, so a key in one scope is never a prefix of a key in another.
    scoped_path = concat(coalesce("scope", lit("")), lit("/"), "path")
    path_prefixes = unique_rules.select(
        scoped_path.alias("prefix"), entry.alias("entry")
    )
    path_matches = with_prefix_stack(
        host_matches.withColumn("key", scoped_path), path_prefixes
    )

    best_rule = F.max(try_element_at("stack", lit(-1))).alias("best")
    best_matches = path_matches.groupBy(*urls.columns).agg(best_rule)
    return best_matches.select(
        col("id").alias(id_col),
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & col("host").rlike("^[^/]+$")
    )
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    merged = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        verdict.alias("verdict")
    )
    return spool(merged.withColumn("scope", _reverse_host(col("host"))))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
