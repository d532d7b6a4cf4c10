"""Test URL verdicts against brute-force rule matching. All URLs are synthetic."""

import fnmatch
import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from sirenlake.llm import urls
from sirenlake.llm.__main__ import main
from sirenlake.llm.runtime import workspace
from sirenlake.llm.tables import PAGES
from sirenlake.sources.tables import table_path
from tests.llm.corpus import assert_extra_columns_preserved, table
from tests.support import assert_same_table, make_df, physical_plan, rows

RULE_SCHEMA = "verdict string, host string, path string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://a.NET/": ("a.net", "/", "net/", "block"),
        "http://net/x\ny": ("net", "/x\ny", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?q=/x": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://a-net/": ("a-net", "/", None, "allow"),
        "x://É.Example.net/en/#/de/": (
            "É.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "x://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "://example.com/de/1?x": ("example.com", "/de/1", "example.com/de/", "block"),
        "x://a.org/fr/y://b.net/": ("a.org", "/fr/y://b.net/", "org/fr/", "allow"),
        "x://a.com/.example.com/de/": ("a.com", "/.example.com/de/", None, "allow"),
        "x://"
        + "a." * 100_000
        + "net/": ("a." * 100_000 + "net", "/", "net/", "block"),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    input_rows = [(url, "old", "old") for url in expected] * 2
    pages = table(spark, input_rows, "url string, host string, path string")
    result = urls.apply_url_rules(pages, urls.create_rules_df(spark, urls.CRAWL_RULES))
    actual = Counter(rows(result, "url", "host", "path", "rule", "verdict"))
    assert actual == {(url, *outcome): 2 for url, outcome in expected.items()}
    assert_extra_columns_preserved(result, "rule")
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result)
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def random_text(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["a", "b", "ad", ".", ".", "-"]
    path_parts = ["a", "ad", "/", "/", ".", "(", "+", "é"]
    addresses = {
        (random_text(host_parts, 4), "/" + random_text(path_parts, 4))
        for _ in range(600)
    }
    rules = [
        (
            rng.choice(["allow", "block"]),
            random_text([*host_parts, "*"], 3),
            "/" + random_text([*path_parts, "*"], 3),
        )
        for _ in range(300)
    ]

    def match_brute_force(host, path):
        matches = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if fnmatch.fnmatchcase(f".{host}", f"*.{rule_host}")
            and fnmatch.fnmatchcase(path, f"{rule_path}*")
        ]
        return max(matches, default=(0, "block", None))[1:]

    pages = make_df(
        spark, [(f"http://{host}{path}",) for host, path in addresses], "url string"
    )
    result = urls.apply_url_rules(
        pages, make_df(spark, rules, RULE_SCHEMA), default="block"
    )
    expected = {(*address, *match_brute_force(*address)) for address in addresses}
    assert len({rule for *_, rule in expected}) > 20
    assert set(rows(result, "host", "path", "verdict", "rule")) == expected


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("block", "example.com", "/ads/ban"),
        ("block", None, "/x*"),
        ("allow", "a.com", None),
    ]
    tokens = [("com",)] * 3 + [("example",)] * 2 + [("ads",)] + [("a",)] * 4
    with workspace(spark) as store:
        inputs = make_df(spark, rules, RULE_SCHEMA), make_df(
            spark, tokens, "token string"
        )
        index = dict(rows(urls.index_rules(*inputs, store), "rule", "token"))
    assert index == {"example.com/ads/ban": "ads", "*/x*": "", "a.com": "com"}


def test_accepts_empty_inputs_and_rejects_null_verdict(spark):
    page = make_df(spark, [("http://a.net/",)], "url string")
    assert urls.apply_url_rules(
        page.limit(0), urls.create_rules_df(spark, urls.CRAWL_RULES)
    ).isEmpty()
    assert rows(
        urls.apply_url_rules(page, make_df(spark, [], RULE_SCHEMA)), "verdict"
    ) == [("allow",)]
    with pytest.raises(Exception, match="allow or block"):
        urls.apply_url_rules(page, make_df(spark, [(None, "net", "/")], RULE_SCHEMA))


def test_page_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample_dir, PAGES)).create_view(PAGES)
        expected = pa.table(conn.sql(urls.PAGE_VERDICTS_SQL))
    assert_same_table(urls.page_verdicts(spark, sample_dir).toArrow(), expected)


def test_page_verdicts_job_runs_from_cli(spark, sample_dir, tmp_path):
    main(
        ["page_verdicts", "--data", sample_dir, "--output", str(tmp_path / "verdicts")]
    )
    output_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert set(rows(output_df, "verdict")) == {("allow",), ("block",)}
