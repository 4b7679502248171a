"""Test URL verdicts against brute-force rule matching. All hosts are synthetic."""

import random
import re

from pyspark.sql.functions import spark_partition_id

from orderlens.llm.prefix_sweep import with_prefix_stack
from orderlens.llm.url_rules import RULES_SCHEMA, apply_url_rules
from orderlens.plans.literals import create_literal_df
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import table, with_extra_columns


def brute_force_url_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def test_verdicts_match_brute_force(spark):
    rng = random.Random(3)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "b"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars):
        return "/" + "".join(
            rng.choices(["/", "a", "b", "🥝"], k=rng.randint(0, max_chars))
        )

    rules = [
        (generate_host(3), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    rules += [("b", "", "block"), ("a", "/", "allow"), ("a", "/", "block")]
    urls = [f"http://{generate_host(4)}{generate_path(5)}" for _ in range(2000)] + [
        "https://a.b/a"
    ] * 1000
    urls += [
        None,
        "",
        "a.b/a",
        "://",
        "x://A.B",
        "x://É.a?q=/a",
        "x://a:80/a",
        "x://.a/a#y://b",
    ]
    rows = [
        *enumerate([*urls, "x://a/" + "a" * 100_000]),
        *[(None, "x://a.a.a/aa")] * 2,
    ]
    pages_df = with_extra_columns(
        table(spark, "pages", [(*row, None) for row in rows]), "host", "key"
    )
    verdicts_df = apply_url_rules(
        pages_df, create_literal_df(spark, rules, RULES_SCHEMA)
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *brute_force_url_verdict(url, rules)) for page_id, url in rows],
    )
    assert not re.search("Join|Python|Arrow", get_physical_plan(verdicts_df))


def test_uses_default_verdict_without_valid_rules(spark):
    rules_df = create_literal_df(
        spark, [(None, "/", "allow"), ("a", "/", None)], RULES_SCHEMA
    )
    verdicts_df = apply_url_rules(
        table(spark, "pages", [(1, "x://a/b", None)]), rules_df, default="block"
    )
    assert_same_rows(verdicts_df, [(1, "a", "/b", None, "block")])


def test_distributes_duplicate_pages_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pages_df = spark.range(8000).selectExpr("1L AS page_id", "'x://a.b/c' AS url")
    rules_df = create_literal_df(
        spark, [("b", "/", "allow"), ("a.b", "/c", "block")], RULES_SCHEMA
    )
    verdicts_pdf = (
        apply_url_rules(pages_df, rules_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert verdicts_pdf.verdict.tolist() == ["block"] * 8000
    assert verdicts_pdf.task.value_counts().max() < 2000


def test_prefix_sweep_distributes_hot_key_across_partitions(spark):
    keys_df = spark.range(8000).selectExpr("'abc' AS key", "xxhash64(id) AS spread")
    prefix_rows = [(prefix, prefix) for prefix in ["", "a", "aa", "abc", "abcd", "b"]]
    result_df = with_prefix_stack(
        keys_df, create_literal_df(spark, prefix_rows, "prefix string, entry string")
    )
    partition_counts = (
        result_df.groupBy(spark_partition_id(), "stack").count().collect()
    )
    assert all(
        stack == ["", "a", "abc"] and count < 2000
        for _, stack, count in partition_counts
    )
