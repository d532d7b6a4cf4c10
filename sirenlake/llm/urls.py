"""Match URLs against large allowlists and blocklists using only built-in Spark functions.

A *token* is a maximal run of ASCII letters and digits. Any URL that matches a rule contains all of
the rule's literal tokens, so each rule is indexed by the token that is rarest among the URLs.
Joining on token yields a few candidate rules per URL, and only their regexes are evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.frames import join_derived_columns, alias_columns
from sirenlake.llm.runtime import Store, keep, workspace
from sirenlake.llm.tables import PAGES, read_table

# URL rules for the crawl, as (verdict, host, path).
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

PAGE_VERDICTS_SQL = r"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` that follow the first ``://``."""
    url = F.coalesce(url, F.lit(""))
    return {
        "host": _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)),
        "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
    }


def create_rules_df(
    spark: SparkSession, rules: tuple[tuple[str, str, str], ...]
) -> DataFrame:
    """Create a DataFrame from a small set of (verdict, host, path) rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _glob_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each distinct rule to a regex over host and path, and extract its literal tokens."""
    host = _ascii_lower(F.coalesce("host", F.lit("*")))
    path = F.coalesce("path", F.lit(""))
    path = F.when((path == "") | path.startswith("/"), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    verdict = F.when(
        F.col("verdict").isin("allow", "block"), F.col("verdict")
    ).otherwise(F.raise_error(F.lit("a rule's verdict must be allow or block")))
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _glob_to_regex(path, ".*"),
    )
    # Skip runs next to a wildcard or the end of the path prefix: they may be partial URL tokens.
    prefix_glob = F.concat(host, F.when(path == "", "/").otherwise(path), F.lit("*"))
    tokens = F.regexp_extract_all(
        prefix_glob, F.lit(r"(?<![\p{Alnum}*])\p{Alnum}++(?!\*)"), 0
    )
    return rules.select(
        F.concat(host, path).alias("rule"),
        verdict.alias("verdict"),
        regex.alias("regex"),
        F.array_distinct(tokens).alias("tokens"),
    ).distinct()


def index_rules(rules: DataFrame, url_tokens: DataFrame, store: Store) -> DataFrame:
    """Index each rule by its rarest ``token`` among the URLs, preferring the longest on ties."""
    token_counts = url_tokens.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return store(
        _compile_rules(rules)
        .select("rule", "verdict", "regex", F.explode_outer("tokens").alias("token"))
        .join(token_counts, "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(
            F.coalesce(F.min(sort_key)["token"], F.lit(_MATCH_ALL_TOKEN)).alias("token")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has a ``verdict`` (allow or block) and ``host`` and ``path`` patterns, with ``*`` as
    a wildcard. A rule matches its host and all subdomains by path prefix; a null host or path
    matches anything. The longest rule takes precedence, with ties going to block and then to the
    last rule alphabetically. Unmatched URLs get a null rule and the ``default`` verdict. A URL that
    is null or lacks ``://`` has an empty host and path. All rows are preserved, and the four output
    columns overwrite any existing columns with the same names.
    """
    url_parts = parse_url_parts(F.col("url"))
    host_path = F.concat("host", "path")
    tokens = F.array_distinct(F.regexp_extract_all(host_path, F.lit(r"\p{Alnum}+"), 0))
    with workspace(pages.sparkSession) as store:
        urls = store(pages.select(*alias_columns(url_parts)).distinct())
        url_tokens = urls.withColumn(
            "token", F.explode(F.array_append(tokens, _MATCH_ALL_TOKEN))
        )
        best_matches = keep(
            url_tokens.join(index_rules(rules, url_tokens, store), "token")
            .where(F.regexp_like(host_path, F.col("regex")))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict")
        )

    def build_output_columns(best_match: Column) -> dict[str, Column]:
        verdict = F.coalesce(best_match["verdict"], F.lit(default))
        return {**url_parts, "rule": best_match["rule"], "verdict": verdict}

    return join_derived_columns(pages, best_matches, url_parts, build_output_columns)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as allowed or blocked according to ``CRAWL_RULES``."""
    pages = read_table(spark, data_dir, PAGES).select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, CRAWL_RULES)).drop("url")
