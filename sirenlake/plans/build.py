"""Build the warehouse: code tables, staged and enriched incidents, nine marts and data tests.

A table build stages and enriches incidents once, and all marts share one scan of the result.
A view build materializes no incident data, so every mart query rereads the raw table.
"""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sirenlake.jobs import job
from sirenlake.plans import ingest, marts
from sirenlake.plans.enrichment import ENRICHED_PARTITION, ENRICHED_TABLE, enrich
from sirenlake.plans.marts import MARTS, SPECIAL_EVENT_TOTAL
from sirenlake.plans.seeds import CODE_TABLES, require_unique_codes, seed
from sirenlake.plans.staging import STAGED_TABLE, stage
from sirenlake.plans.validation import validate
from sirenlake.plans.views import build_view_queries
from sirenlake.schema import TOTAL
from sirenlake.session import run_concurrently
from sirenlake.sources.code_lists import (
    CodeLists,
    read_current_code_lists,
    read_incoming_code_lists,
)
from sirenlake.sources.tables import RAW, REPULLED, RESPONSES, read_table
from sirenlake.storage import catalog, files, scratch
from sirenlake.storage.warehouse import Warehouse, publish_temp_view

log = logging.getLogger(__name__)

RELATIONS = (*CODE_TABLES, STAGED_TABLE, ENRICHED_TABLE, *MARTS)

PrePublishCheck = Callable[[str, DataFrame], None]
Publisher = Callable[[str, DataFrame], DataFrame]


class BuildAbortedError(RuntimeError):
    """Raised by a pre-publish check to abort a build before a relation is published."""


@dataclass(frozen=True)
class BuildResult:
    """The published relations by name, and one result row per data test."""

    relations: dict[str, DataFrame]
    tests: list[Row]

    @property
    def passed(self) -> bool:
        return all(test.passed for test in self.tests)


def _build(
    raw: DataFrame, code_lists: CodeLists, publish: Publisher, *, store_tally: bool
) -> BuildResult:
    """Publish each layer in order. With ``store_tally``, marts share one materialized aggregate.

    The aggregate and test results do not persist across runs, so they are computed after the
    enriched incidents are published. Otherwise, a build that failed earlier would waste that work.
    """
    spark = raw.sparkSession
    seed_tasks = [
        partial(publish, name, code_list)
        for name, code_list in zip(CODE_TABLES, code_lists)
    ]
    staged, *code_tables = run_concurrently(
        spark, lambda: publish(STAGED_TABLE, stage(raw)), *seed_tasks
    )
    enriched = publish(ENRICHED_TABLE, enrich(staged, CodeLists(*code_tables)))
    aggregates, test_results = run_concurrently(
        spark,
        lambda: scratch.materialize(marts.tally(enriched)) if store_tally else None,
        lambda: _run_data_tests(staged),
    )

    def publish_mart(name: str) -> DataFrame:
        if store_tally:
            return publish(name, marts.build_mart_from_aggregates(name, aggregates))
        return publish(name, MARTS[name].build(enriched))

    published_marts = run_concurrently(
        spark, *(partial(publish_mart, name) for name in MARTS)
    )
    return BuildResult(
        dict(zip(RELATIONS, [*code_tables, staged, enriched, *published_marts])),
        test_results,
    )


def _run_data_tests(staged: DataFrame) -> list[Row]:
    """Run the data tests and log the results. Failures do not block the build."""
    results = validate(staged).collect()
    for result in results:
        level = logging.INFO if result.passed else logging.WARNING
        log.log(level, "data test %s: %d failures", result.test_name, result.failures)
    return results


def build_temp_views(raw: DataFrame, code_lists: CodeLists) -> BuildResult:
    """Publish all relations as session-scoped temporary views."""

    def publish(name: str, df: DataFrame) -> DataFrame:
        if name in CODE_TABLES:
            require_unique_codes(df)
        return publish_temp_view(name, df)

    return _build(raw, code_lists, publish, store_tally=False)


def build_persistent_views(
    warehouse: Warehouse, code_lists: CodeLists, raw_table: str = ingest.RAW_TABLE
) -> BuildResult:
    """Store the code lists as tables and publish the other relations as persistent views.

    The views store no data and reflect every reload of ``raw_table``. If the warehouse has a
    database, any session that shares the catalog can read them by name.
    """
    seed_tasks = (
        partial(seed, warehouse, *pair) for pair in zip(CODE_TABLES, code_lists)
    )
    relations = dict(zip(CODE_TABLES, run_concurrently(warehouse.spark, *seed_tasks)))
    for name, query in build_view_queries(raw_table).items():
        relations[name] = warehouse.define_view(name, query)
    return BuildResult(relations, _run_data_tests(relations[STAGED_TABLE]))


def build_tables(
    warehouse: Warehouse,
    raw: DataFrame,
    code_lists: CodeLists,
    *,
    resume: bool = False,
    gate: PrePublishCheck | None = None,
) -> BuildResult:
    """Publish all relations as tables, recording each one's run number and input fingerprints.

    The enriched incidents are partitioned by month. With ``resume``, tables that an earlier run
    built from the same inputs are reused. Code lists are fingerprinted by content and ``raw`` by
    its files, so ``raw`` should be a whole table.
    ``gate`` is called on each written table before it is published, and may raise to abort.
    """
    table_metadata = {name: warehouse.notes(name) for name in RELATIONS}
    run_number = 1 + max(metadata.get("run", 0) for metadata in table_metadata.values())
    digests = run_concurrently(
        warehouse.spark,
        *(partial(files.content_fingerprint, code_list) for code_list in code_lists),
        partial(files.file_fingerprint, raw),
    )
    direct_inputs = {
        name: [digest] for name, digest in zip((*CODE_TABLES, STAGED_TABLE), digests)
    }
    inputs = {name: direct_inputs.get(name, digests) for name in RELATIONS}
    reusable = {
        name
        for name in RELATIONS
        if resume and table_metadata[name].get("inputs") == inputs[name]
    }

    def audit(name: str, written: DataFrame) -> None:
        if name in CODE_TABLES:
            require_unique_codes(written)
        if gate:
            gate(name, written)

    def publish(name: str, df: DataFrame) -> DataFrame:
        if name in reusable:
            log.info("keeping %s, whose inputs have not changed", name)
            return warehouse.register(name)
        return warehouse.replace(
            name,
            df,
            partition_by=ENRICHED_PARTITION if name == ENRICHED_TABLE else None,
            scattered=True,  # Staging shuffles by id, so every task has rows from every month
            audit=partial(audit, name),
            notes={"run": run_number, "inputs": inputs[name]},
        )

    return _build(raw, code_lists, publish, store_tally=not reusable.issuperset(MARTS))


def refresh(
    warehouse: Warehouse, responses: DataFrame, code_lists: CodeLists, **load_options
) -> BuildResult:
    """Replace the raw table from ``responses`` and rebuild all downstream tables.

    ``load_options`` are passed to :func:`sirenlake.plans.ingest.full_refresh`.
    """
    ingest.full_refresh(warehouse, responses, table=ingest.RAW_TABLE, **load_options)
    return build_tables(warehouse, warehouse.read(ingest.RAW_TABLE), code_lists)


def count_relation_rows(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return each relation's ``row_count`` and, for marts that count incidents, their total."""

    def select_counts(name: str, relation: DataFrame) -> DataFrame:
        total_columns = [
            column
            for column in (TOTAL, SPECIAL_EVENT_TOTAL)
            if column in relation.columns
        ]
        return relation.selectExpr(
            f"'{name}' AS relation_name",
            "1L AS row_count",
            f"bigint({total_columns[0] if total_columns else 'NULL'}) AS incident_total",
        )

    counts = reduce(
        DataFrame.union,
        (select_counts(name, relation) for name, relation in relations.items()),
    )
    zero_counts = counts.sparkSession.range(1).select(
        F.explode(F.lit(list(relations))), F.lit(0), F.lit(None)
    )
    return (
        counts.union(zero_counts)
        .groupBy("relation_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("incident_total").alias("incident_total"),
        )
    )


def unpivot_marts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all nine marts into one long-format table with a row per mart row and measure."""

    def unpivot_mart(name: str, keys: tuple[str, ...]) -> DataFrame:
        mart = relations[name]
        measures = [column for column in mart.columns if column not in keys]
        stack_args = ", ".join(
            f"'{measure}', double(`{measure}`)" for measure in measures
        )
        first_key, second_key = (*keys, "NULL", "NULL")[:2]
        return mart.selectExpr(
            f"'{name}' AS mart",
            f"string({first_key}) AS group_1",
            f"string({second_key}) AS group_2",
            f"stack({len(measures)}, {stack_args}) AS (measure, measure_value)",
        )

    return reduce(
        DataFrame.union, (unpivot_mart(name, mart.keys) for name, mart in MARTS.items())
    )


@job
def build_warehouse(
    spark: SparkSession, data_dir: str, as_views: bool = False
) -> DataFrame:
    """Build all thirteen relations from the raw table and CSV code lists, and report row counts."""
    raw = read_table(spark, data_dir, RAW)
    code_lists = read_incoming_code_lists(spark, data_dir)
    if as_views:
        return count_relation_rows(build_temp_views(raw, code_lists).relations)
    return count_relation_rows(
        build_tables(Warehouse.temporary(spark), raw, code_lists).relations
    )


@job
def publish_lasting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models as persistent views, and read the marts before and after a raw reload."""
    warehouse = Warehouse.temporary(spark, with_database=True)

    def snapshot_marts_in_new_session(phase: str) -> DataFrame:
        new_session = spark.newSession()
        views = {
            name: new_session.table(catalog.qualified_name(warehouse.database, name))
            for name in MARTS
        }
        unpivoted = unpivot_marts(views).select(F.lit(phase).alias("phase"), "*")
        return warehouse.replace(f"marts_{phase}_reload", unpivoted)

    warehouse.replace(ingest.RAW_TABLE, read_table(spark, data_dir, RAW))
    build_persistent_views(warehouse, read_current_code_lists(spark, data_dir))
    before_reload = snapshot_marts_in_new_session("before")
    warehouse.replace(ingest.RAW_TABLE, read_table(spark, data_dir, REPULLED))
    return before_reload.union(snapshot_marts_in_new_session("after"))


@job
def build_resume(
    spark: SparkSession, data_dir: str, stop_at: str = ENRICHED_TABLE
) -> DataFrame:
    """Simulate recovery: abort a build, resume it, and report which run built each relation."""
    warehouse = Warehouse.temporary(spark)
    raw = read_table(spark, data_dir, RAW)
    code_lists = read_incoming_code_lists(spark, data_dir)

    def inject_failure(name: str, written: DataFrame) -> None:
        if name == stop_at:
            raise BuildAbortedError(name)

    with suppress(BuildAbortedError):
        build_tables(warehouse, raw, code_lists, gate=inject_failure)
    result = build_tables(
        Warehouse(spark, warehouse.root), raw, code_lists, resume=True
    )

    run_numbers = [warehouse.notes(name)["run"] for name in RELATIONS]
    run_by_relation = F.map_from_arrays(F.lit(list(RELATIONS)), F.lit(run_numbers))
    return count_relation_rows(result.relations).select(
        "relation_name",
        run_by_relation[F.col("relation_name")].alias("built_in_run"),
        "row_count",
    )


@job
def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine marts from the recorded API responses and return them in long format."""
    responses = read_table(spark, data_dir, RESPONSES)
    result = refresh(
        Warehouse.temporary(spark), responses, read_current_code_lists(spark, data_dir)
    )
    return unpivot_marts(result.relations)
