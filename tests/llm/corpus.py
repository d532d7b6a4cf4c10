"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string"

SYLLABLES = {
    "aa": "ka lo mi ne ru sa ti vo we zu ba de".split(),
    "bb": "sch ung ein ber keit au ge lich ö ü tz pf".split(),
    "cc": "го ра ни сто мы ле да вы шу ки же по".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "ONE",
    "two  words\n",
    "Ünï\u00a0cödé 日本語 🙂🙂 é\u2028x",
    "nul\0byte #*$%&|<> <|endoftext|> <s>",
    "12 34 !!",
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id variant key finding finding_id others row rank count block length line number part spans "
    "kept component digest data start lot score language rule ids token"
).split()


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_changed_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: list, lang: str | None = "aa") -> DataFrame:
    """Build a multi-partition DataFrame of texts with ids from 0 and potentially colliding columns."""
    return table(spark, [(doc_id, text, lang) for doc_id, text in enumerate(texts)])


def table(spark: SparkSession, rows: list, schema: str = SCHEMA) -> DataFrame:
    df = make_df(spark, rows, schema)
    extra_columns = {
        name: F.lit(name) for name in COLLIDING_COLUMNS if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def assert_extra_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    names = [name for name in COLLIDING_COLUMNS if name not in replaced_columns]
    assert tuple(result_df.select(names).first()) == tuple(names)
    assert len(result_df.columns) == len(set(result_df.columns))


def reference_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
