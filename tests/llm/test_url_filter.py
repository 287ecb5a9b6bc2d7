import random
import re

import pytest
from pyspark.sql.functions import col

from evenkeel.llm import queries
from evenkeel.llm.bloom_cascade import build_cascade
from evenkeel.llm.url_filter import classify_urls
from tests.llm.support import get_physical_plan, with_conflicting_columns


def get_url_verdicts(spark, urls, rules=queries.URL_RULES, **kwargs):
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    pages_df = with_conflicting_columns(pages_df.coalesce(2), "host", "rule", "listed")
    rules = spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(1)
    result_df = classify_urls(pages_df, rules, **kwargs)
    assert not re.search("Join|Exchange", get_physical_plan(result_df))
    rows = sorted(result_df.collect())
    assert all(row.listed == "own listed" for row in rows)
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def test_bloom_cascade_is_exact_despite_per_level_false_positives(spark):
    universe_df = spark.range(20_000).withColumn("key", col("id").cast("string"))
    cascade = build_cascade(
        universe_df.filter("id % 100 = 0"), universe_df, bits_per_key=4
    )
    assert len(cascade.levels) > 4
    matches = universe_df.filter(cascade.contains(col("key"))).collect()
    assert [row.id for row in matches] == list(range(0, 20_000, 100))


def test_classifies_example_urls(spark):
    long_host = "a." * 50_000 + "net"
    cases = {
        "http://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/é\n://x": ("É.org", "/fr/é\n://x", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert get_url_verdicts(spark, [*cases] * 2) == [*cases.values()] * 2


def test_tie_breaking_and_edge_case_rules(spark):
    rules = [
        ("a.bc", "/", "allow"),
        ("bc", "/xy", "block"),
        ("BOTH", None, "allow"),
        ("both", "", "block"),
        ("bare", "x", "allow"),
        (None, "/", "allow"),
        ("unsure", "/", None),
    ]
    urls = ["://a.bc/xy", "://both", "://bare/x", "://barex", "://unsure/", ":///"]
    assert [
        row[2:] for row in get_url_verdicts(spark, urls, rules * 2, default="block")
    ] == [
        ("a.bc/", "allow"),
        ("both", "block"),
        ("bare/x", "allow"),
        *[(None, "block")] * 3,
    ]


def test_handles_empty_inputs_and_rejects_invalid_default(spark):
    assert get_url_verdicts(spark, []) == []
    assert get_url_verdicts(spark, ["://net/"], rules=[]) == [
        ("net", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="default"):
        get_url_verdicts(spark, [], default="maybe")


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(1)

    def random_host_path():
        labels, path_chars = (
            rng.choices("abcd", k=rng.randint(min_len, 4)) for min_len in (2, 0)
        )
        return ".".join(labels), "/" + "".join(path_chars)

    rules = {random_host_path(): rng.choice(["allow", "block"]) for _ in range(150)}
    host_paths = [random_host_path() for _ in range(1500)]
    expected = []
    for host, path in host_paths:
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append((host, path, best and "".join(best), rules.get(best, "allow")))
    urls = [f"http://{host}{path}" for host, path in host_paths]
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert get_url_verdicts(spark, urls, rule_rows, bits_per_key=5) == expected
