"""Relationships between zipcodes, precincts and boroughs, inferred from incident data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.incidents import (
    has_accepted_borough,
    has_known_borough,
    has_valid_zipcode,
)
from sirenlake.functions.numeric import meets_min_ratio
from sirenlake.jobs import job
from sirenlake.operators.components import connected_components, with_component
from sirenlake.plans.staging import (
    clean,
    columns_through,
    get_latest_versions,
    read_incidents,
)
from sirenlake.schema import INCIDENT_ID
from sirenlake.sources.tables import RAW, read_table
from sirenlake.storage.scratch import materialize


def infer_boroughs(latest_versions: DataFrame) -> DataFrame:
    """Return the zipcode's most frequent borough for each incident without a known borough."""
    # A single scan feeds both join sides: rows with an accepted borough are aggregated into counts,
    # and only rows with an unknown borough keep their id.
    is_unknown = ~has_known_borough()
    borough_counts = materialize(
        latest_versions.where(is_unknown | has_accepted_borough())
        .groupBy(
            "zipcode",
            "borough",
            F.when(is_unknown, F.col(INCIDENT_ID)).alias(INCIDENT_ID),
        )
        .count()
    )
    top_borough = F.min(F.struct((-F.col("count")).alias("fewer"), "borough"))[
        "borough"
    ]
    borough_lookup = (
        borough_counts.where(~is_unknown)
        .groupBy("zipcode")
        .agg(
            top_borough.alias("inferred_borough"),
            F.sum("count").alias("witnesses"),
            (F.max("count") / F.sum("count")).alias("agreement"),
        )
    )
    return (
        borough_counts.where(is_unknown)
        .join(materialize(borough_lookup), "zipcode", "left")
        .select(INCIDENT_ID, "zipcode", "inferred_borough", "witnesses", "agreement")
        .fillna({"witnesses": 0})
    )


def regions(incidents: DataFrame, min_share: Fraction = Fraction(1, 10)) -> DataFrame:
    """Assign each zipcode to a region, a connected component of zipcodes linked by precincts.

    A precinct is linked to a zipcode if it has at least ``min_share`` of that zipcode's incidents.
    There are at most 100,000 five-digit zipcodes, which bounds each region's window partition.
    """
    precinct_col = "policeprecinct"
    is_linked = meets_min_ratio(
        F.col("count"), F.sum("count").over(Window.partitionBy("zipcode")), min_share
    )
    # Represent each precinct by its lowest linked zipcode, so all graph vertices are zipcodes.
    pair_counts = materialize(
        incidents.where(has_valid_zipcode() & F.col(precinct_col).isNotNull())
        .groupBy("zipcode", precinct_col)
        .count()
        .withColumn("tied", is_linked)
        .withColumn(
            "anchor", F.min("zipcode").over(Window.partitionBy(precinct_col, "tied"))
        )
    )
    zipcode_totals = pair_counts.groupBy("zipcode").agg(
        F.sum("count").alias("incidents"),
        F.count_if(F.col("tied") & (F.col("anchor") == F.col("zipcode"))).alias(
            "precincts"
        ),
    )
    components = connected_components(
        pair_counts.where("tied").select("zipcode", "anchor")
    )
    region_window = Window.partitionBy("component")
    return with_component(zipcode_totals, "zipcode", components).select(
        "zipcode",
        F.min("zipcode").over(region_window).alias("region_id"),
        F.count("*").over(region_window).alias("region_zipcodes"),
        F.sum("precincts").over(region_window).alias("region_precincts"),
        F.sum("incidents").over(region_window).alias("region_incidents"),
    )


@job
def recover_unknown_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a borough from the zipcode for the incidents that staging drops."""
    raw = read_table(spark, data_dir, RAW)
    return infer_boroughs(get_latest_versions(clean(raw, columns_through("zipcode"))))


@job
def reporting_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the smallest regions that split no zipcode or precinct, for comparing reports."""
    return regions(read_incidents(spark, data_dir, through="policeprecinct"))
