"""Tests that skewed join keys are split across tasks and colliding hashes do not merge keys."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sirenlake.llm import lines, minhash, passages
from sirenlake.llm.clusters import connected_components
from sirenlake.llm.runtime import keep, workspace
from sirenlake.session import settings
from tests.llm.corpus import documents, random_text, table
from tests.support import rows

# Make Spark plan a few hundred rows the way it would plan billions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
}


@pytest.fixture
def joins_on(spark, monkeypatch):
    """Yield a function that records whether each materialized join on a key is a skew join."""
    write_parquet = DataFrameWriter.parquet

    def track_joins(key: str) -> list[bool]:
        pattern, skew_flags = (
            re.compile(rf"SortMergeJoin(\(skew=true\))? \[{key}#\w+\]"),
            [],
        )

        def inspect_and_write(writer, path):
            plan = writer._df._jdf.queryExecution().executedPlan()
            if pattern.search(plan.toString()):
                writer._df.collect()
                skew_flags.extend(
                    map(bool, pattern.findall(plan.executedPlan().toString()))
                )
            write_parquet(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        return skew_flags

    with settings(spark, LARGE_TABLE_CONF):
        yield track_joins


def test_large_connected_component_uses_skew_join(spark, joins_on):
    skew_flags = joins_on("low")
    star_df = spark.range(1, 3000, numPartitions=4).withColumn(
        "centre", F.lit(0).cast("long")
    )
    with workspace(spark) as store:
        assert sorted(rows(connected_components(star_df, store))) == [
            (id, 0) for id in range(1, 3000)
        ]
    assert skew_flags == [True]


def test_prefix_shared_by_all_lines_uses_skew_join(spark, joins_on):
    skew_flags = joins_on("key")
    rng = random.Random(0)
    texts = [f"Posted in the forum by {random_text(rng, 30)}"[:80] for _ in range(600)]
    result = lines.remove_repeated_lines(documents(spark, [*texts, f"{texts[0]}!"]))
    assert [id for id, text in rows(result, "doc_id", "text") if not text] == [600]
    assert skew_flags == [True]


def test_drop_near_duplicates_spreads_null_ids_across_partitions(spark):
    input_df = table(spark, [(None, f"text {i}", "aa") for i in range(100)])
    result = minhash.drop_near_duplicates(keep(input_df))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = rows(result.select(F.spark_partition_id()))
    assert (
        len(partition_ids) == 100 and max(map(partition_ids.count, partition_ids)) < 30
    )


def test_null_id_texts_stay_distinct_on_32_bit_hash_collision(spark):
    candidates = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    texts_by_hash = candidates.groupBy(F.hash("text")).agg(
        F.collect_list("text").alias("texts")
    )
    duplicate, unique = texts_by_hash.where("size(texts) = 2").first().texts
    input_df = table(
        spark, [(1, duplicate, "aa"), (None, duplicate, "aa"), (None, unique, "aa")]
    )
    result = passages.remove_repeats(input_df, length=len(duplicate))
    assert sorted(rows(result, "text")) == [("",), ("",), (unique,)]
