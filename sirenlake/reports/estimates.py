"""Approximate queries with stated error, using sketches and samples to avoid full sorts and joins."""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.incidents import (
    has_known_borough,
    incident_month,
    is_valid_response,
    response_category,
)
from sirenlake.functions.numeric import meets_min_ratio
from sirenlake.jobs import job
from sirenlake.operators.bloom import BloomFilter
from sirenlake.operators.sampling import stratified_sample
from sirenlake.plans.staging import clean, read_incidents
from sirenlake.reports.response_times import PERCENTILES
from sirenlake.schema import AREA, INCIDENT_ID, MONTH, OPENED_AT, RESPONSE_SECONDS
from sirenlake.sources.tables import RAW, REPULLED, read_table
from sirenlake.storage.scratch import materialize
from sirenlake.storage.warehouse import Warehouse

ID_SKETCH_TABLE = "incident_id_sketches"
KNOWN_ID_TABLE = "known_id_filter"

# 2^14 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def estimated_percentiles(incidents: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of valid response seconds per area and month using mergeable sketches."""
    estimates = F.percentile_approx(
        F.col(RESPONSE_SECONDS).cast("double"),
        list(PERCENTILES.values()),
        round(1 / rank_error),
    )
    return (
        incidents.where(is_valid_response())
        .groupBy(AREA, incident_month())
        .agg(
            F.count("*").alias("valid_responses"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def build_id_sketches(loads: Mapping[str, DataFrame]) -> DataFrame:
    """Build a HyperLogLog sketch of ids and an exact row count per raw ``source``, borough and month."""
    cleaned_loads = (
        clean(raw, [INCIDENT_ID, OPENED_AT, "borough"]).withColumn(
            "source", F.lit(source)
        )
        for source, raw in loads.items()
    )
    # Sketches ignore empty strings, but an empty id is valid. Hash ids first so that it is counted.
    sketch = F.hll_sketch_agg(F.xxhash64(INCIDENT_ID), _SKETCH_PRECISION)
    return (
        reduce(DataFrame.union, cleaned_loads)
        .dropna()
        .where(has_known_borough())
        .groupBy("source", "borough", incident_month())
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per borough and month by merging :func:`build_id_sketches` output.

    Rows with a null month are borough totals.
    """
    return sketches.groupingSets(
        [["borough", MONTH], ["borough"]], "borough", MONTH
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_incidents"),
    )


def hot_spots(
    incidents: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the (zipcode, final call type) pairs with at least ``min_share`` of the incidents.

    Partial aggregation runs before the shuffle, and cardinality is bounded by zipcodes times call
    types. A frequent-items sketch would save nothing, so the counts are exact.
    """
    keys = ["zipcode", "final_call_type"]
    counts = materialize(
        incidents.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("approx_incidents"))
    )
    return counts.withColumn(
        "all_incidents", counts.agg(F.sum("approx_incidents")).scalar()
    ).where(
        meets_min_ratio(F.col("approx_incidents"), F.col("all_incidents"), min_share)
    )


def publish_id_bloom_filter(warehouse: Warehouse, raw: DataFrame) -> None:
    """Publish a Bloom filter of the trimmed ids in ``raw``, using 1.5 bytes per id."""
    bloom_filter = BloomFilter.of(clean(raw, [INCIDENT_ID]), INCIDENT_ID)
    warehouse.replace(
        KNOWN_ID_TABLE,
        bloom_filter.blocks,
        notes={"block_count": bloom_filter.block_count},
    )


def probe_id_bloom_filter(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Return each id in ``batch`` with its row count and ``maybe_known`` (false if definitely new)."""
    block_count = warehouse.notes(KNOWN_ID_TABLE)["block_count"]
    id_counts = (
        clean(batch, [INCIDENT_ID])
        .dropna()
        .groupBy(INCIDENT_ID)
        .agg(F.count("*").alias("row_count"))
    )
    bloom_filter = BloomFilter(warehouse.read(KNOWN_ID_TABLE), block_count)
    return bloom_filter.probe(id_counts, INCIDENT_ID, "maybe_known")


def case_sample(incidents: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted sample stratified by borough and response category."""
    cases = incidents.select(INCIDENT_ID, "borough", response_category(), OPENED_AT)
    return stratified_sample(
        cases, ["borough", "response_category"], INCIDENT_ID, one_in, seed
    )


@job
def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per dispatch area and month."""
    return estimated_percentiles(read_incidents(spark, data_dir, through=AREA))


@job
def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incidents per borough and month from stored sketches of the raw loads."""
    loads = {name: read_table(spark, data_dir, name) for name in (RAW, REPULLED)}
    sketches = Warehouse.temporary(spark).replace(
        ID_SKETCH_TABLE, build_id_sketches(loads)
    )
    return estimate_distinct_ids(sketches)


@job
def approx_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of zipcode and call type that account for the most incidents."""
    return hot_spots(read_incidents(spark, data_dir, through="zipcode"))


@job
def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the re-pull against a Bloom filter of known ids, so that new ids can skip the merge."""
    warehouse = Warehouse.temporary(spark)
    publish_id_bloom_filter(warehouse, read_table(spark, data_dir, RAW))
    return probe_id_bloom_filter(warehouse, read_table(spark, data_dir, REPULLED))


@job
def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% sample for case review, stratified by borough and response category."""
    return case_sample(read_incidents(spark, data_dir, through="borough"))
