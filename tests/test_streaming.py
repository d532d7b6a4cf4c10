"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sirenlake.functions.incidents import IDS_PER_RANGE
from sirenlake.schema import CALL_TYPE_SCHEMA, INCIDENT_ID, RAW_SCHEMA
from sirenlake.session import settings
from sirenlake.sources.tables import RAW, REPULLED, RESPONSES, SCHEMAS
from sirenlake.storage import keyed_table
from sirenlake.storage.keyed_table import KeyedTable
from sirenlake.storage.warehouse import Warehouse
from sirenlake.streaming import alerts, bursts, incidents, landing, windows
from sirenlake.streaming.runtime import (
    StreamRunner,
    await_queries,
    deduplicate_stream,
    replay_table,
    read_folder_stream,
)
from tests import awkward_data
from tests.support import (
    FIRST_LOAD,
    row_multiset,
    make_df,
    record,
    rows,
    run_sql,
    staged,
    stop_before,
    write_parquet,
)


class StreamFeeder:
    """Writes input files for a stream and restarts the stream after each file."""

    def __init__(self, spark, folder, start, schema=RAW_SCHEMA, database=None):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.schema = schema
        self.warehouse = Warehouse(spark, str(folder / "warehouse"), database)
        self.deliveries = 0

    def deliver(self, *records):
        self.deliveries += 1
        write_parquet(
            self.folder / "inbox" / f"{self.deliveries}.parquet", records, self.schema
        )
        self.run()

    def run(self):
        stream_df = read_folder_stream(
            self.spark, str(self.folder / "inbox"), self.schema
        )
        await_queries(self.start(StreamRunner(self.warehouse), stream_df))

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash right after writing that batch."""
        last_batch_id = self.deliveries - 1
        for commits_dir in (self.folder / "warehouse" / "_streams").glob("*/commits"):
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def start_alerts(runner, raw):
    call_types = make_df(raw.sparkSession, awkward_data.CALL_TYPES, CALL_TYPE_SCHEMA)
    return alerts.raise_slow_urgent_alerts(runner, raw, call_types)


def table(name):
    return lambda warehouse: warehouse.read(name)


def keyed(table_factory):
    return lambda warehouse: table_factory(warehouse).read()


# Job name -> (input tables, stream start function, result reader).
STREAMS = {
    "stream_land_pages": (
        [RESPONSES],
        landing.land_responses,
        table(landing.STREAMED_RECORD_TABLE),
    ),
    "stream_quality_monitor": (
        [RAW],
        landing.monitor_quality,
        table(landing.LOAD_QUALITY_TABLE),
    ),
    "stream_stage_incidents": (
        [RAW],
        incidents.keep_staged,
        keyed(incidents.staged_table),
    ),
    "stream_response_categories": (
        [RAW, REPULLED],
        incidents.keep_response_categories,
        table(incidents.CATEGORY_MART_TABLE),
    ),
    "stream_hourly_demand": (
        [RAW],
        windows.keep_hourly_demand,
        table(windows.HOURLY_DEMAND_TABLE),
    ),
    "stream_sliding_response": (
        [RAW],
        windows.keep_sliding_response,
        windows.read_sliding_response,
    ),
    "stream_call_bursts": ([RAW], bursts.keep_bursts, bursts.read_bursts),
    "stream_slow_urgent_alerts": ([RAW], start_alerts, keyed(alerts.alert_table)),
    "stream_overdue_closures": (
        [RAW],
        alerts.track_closures,
        keyed(alerts.closure_table),
    ),
}


@pytest.mark.parametrize("database", [None, "live"])
def test_catalog_table_matches_batch_staging_after_each_micro_batch(
    spark, tmp_path, database
):
    feeder = StreamFeeder(spark, tmp_path, incidents.keep_staged, database=database)
    records = []
    for seconds, boroughs in (
        ("1", ["bronx", "queens", None]),
        ("2", ["x", "unknown", "bronx"]),
    ):
        for incident_id, borough in zip(["1", "2", None], boroughs):
            records.append(record(incident_id, seconds=seconds, borough=borough))
        feeder.deliver(*records[-3:])
        session = spark.newSession() if database else spark
        live_df = session.table("live.live_incidents" if database else "live_incidents")
        assert live_df.dtypes == staged(spark, records).dtypes and row_multiset(
            live_df
        ) == row_multiset(staged(spark, records))


@pytest.mark.parametrize(
    "start",
    [incidents.keep_response_categories, bursts.keep_bursts, alerts.track_closures],
)
def test_micro_batch_reads_only_affected_partitions(spark, tmp_path, start):
    def make_calls(first_id, opened):
        ids = map(str, range(first_id, first_id + 3))
        return [record(id, opened=opened, zipcode="1", initial="A") for id in ids]

    feeder = StreamFeeder(spark, tmp_path, start)
    feeder.deliver(*make_calls(0, "2025-01-01"))
    original_files = list(tmp_path.glob("warehouse/*_changes/*/*/part-*"))
    for path in original_files:
        path.write_text("deliberately corrupted, so that reading it would fail")
    feeder.deliver(*make_calls(IDS_PER_RANGE, "2025-09-01"))
    assert (
        0
        < len(original_files)
        < len(list(tmp_path.glob("warehouse/*_changes/*/*/part-*")))
    )


def test_restart_recovers_from_crash_between_state_and_mart_writes(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, incidents.keep_response_categories)
    feeder.deliver(record("1", seconds="10"), record("2", seconds="10"))
    with stop_before(incidents.CATEGORY_MART_TABLE):
        feeder.deliver(
            record("1", seconds="400"), record("2", seconds="20", borough="unknown")
        )
    assert rows(feeder.warehouse.read(incidents.CATEGORY_MART_TABLE)) == [
        ("BRONX", "Fast", 2)
    ]
    feeder.run()
    assert rows(feeder.warehouse.read(incidents.CATEGORY_MART_TABLE)) == [
        ("BRONX", "Moderate", 1)
    ]


def test_late_call_merges_two_sessions_regardless_of_length(spark, tmp_path):
    start = datetime(2025, 6, 1)

    def make_calls(*minutes, id=None):
        times = {
            minute: (start + timedelta(minutes=minute)).isoformat()
            for minute in minutes
        }
        return [
            record(id or str(m), opened=t, zipcode="1", initial="A")
            for m, t in times.items()
        ]

    def get_bursts():
        bursts_df = spark.table(bursts.BURST_VIEW)
        return rows(bursts_df, "first_call_at", "last_call_at", "incidents")

    feeder = StreamFeeder(spark, tmp_path, bursts.keep_bursts)
    feeder.deliver(
        *make_calls(0, 10, 20, 30, 40, id="same"),
        *make_calls(60, 70, 80, 90),
        *make_calls(101),
    )
    assert get_bursts() == [
        (start + timedelta(minutes=60), start + timedelta(minutes=90), 4)
    ]
    feeder.deliver(*make_calls(50))
    assert get_bursts() == [(start, start + timedelta(minutes=90), 6)]


def test_incident_becomes_overdue_without_receiving_an_update(spark, tmp_path):
    def get_statuses():
        closures_df = spark.table("live_closures")
        return dict(rows(closures_df, INCIDENT_ID, "closure_status"))

    deadline = FIRST_LOAD + timedelta(days=45)
    feeder = StreamFeeder(spark, tmp_path, alerts.track_closures)
    feeder.deliver(record("1"), record("2"), record(None, loaded=deadline))
    assert get_statuses() == {"1": "waiting", "2": "waiting"}
    feeder.deliver(record(None, loaded=deadline + timedelta(microseconds=1)))
    assert get_statuses() == {"1": "overdue", "2": "overdue"}
    feeder.deliver(record("1", closed="2026-01-05", loaded=deadline), record("3"))
    assert get_statuses() == {"1": "closed", "2": "overdue", "3": "overdue"}


def test_invalid_rows_are_quarantined_unchanged_with_all_failed_checks(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, landing.monitor_quality)
    feeder.deliver(
        record("1", opened="2025-06-01"), record(None, opened="n/a", borough=" bklyn")
    )
    quarantined_df = feeder.warehouse.read(landing.FAULTY_RECORD_TABLE)
    assert rows(quarantined_df, "incident_datetime", "borough", "faults") == [
        ("n/a", " bklyn", ["null_ids", "bad_times", "unaccepted_boroughs"])
    ]


def test_failed_responses_are_quarantined(spark, tmp_path):
    responses = [(200, "[{}]"), (200, "[]"), (200, "[{},"), (503, "[{}]"), (None, None)]
    feeder = StreamFeeder(spark, tmp_path, landing.land_responses, SCHEMAS[RESPONSES])
    feeder.deliver(
        *[
            (i, 1, i, 1, 1, FIRST_LOAD, *response)
            for i, response in enumerate(responses)
        ]
    )
    failed_df = feeder.warehouse.read(landing.FAILED_RESPONSE_TABLE)
    assert set(rows(failed_df, "http_status", "body")) == set(responses[2:])
    assert rows(feeder.warehouse.read(landing.STREAMED_RECORD_TABLE), "request_id") == [
        (0,)
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_processes_all_files_in_at_most_three_batches(
    spark, tmp_path, warehouse, files
):
    for part in range(files):
        records = [record(str(n)) for n in range(part, 600, files)]
        write_parquet(tmp_path / f"{RAW}.parquet" / f"{part}.parquet", records)
    batches = []

    def collect_batch(batch_df, batch_id):
        batches.append(rows(batch_df, INCIDENT_ID))

    stream_df = replay_table(spark, str(tmp_path), RAW)
    await_queries(
        [
            StreamRunner(warehouse).for_each_batch(
                stream_df, "replay", collect_batch, "append"
            )
        ]
    )
    assert len(batches) == min(files, 3)
    assert sorted(
        int(incident_id) for batch in batches for (incident_id,) in batch
    ) == list(range(600))


def test_deduplicate_stream_emits_each_row_once_unless_batch_is_replayed(
    spark, tmp_path
):
    batches = []

    def start(runner, raw):
        def collect_batch(batch_df, batch_id):
            batches.append((batch_id, sorted(rows(batch_df), key=str)))

        new_ids = deduplicate_stream(raw.select(INCIDENT_ID))
        return [runner.for_each_batch(new_ids, "sightings", collect_batch, "update")]

    feeder = StreamFeeder(spark, tmp_path, start)
    feeder.deliver(*[record("1")] * 50, record(None))
    feeder.deliver(record("1"), record(None), record("2"), record("2"))
    feeder.forget_last_batch()
    feeder.deliver(record("2"))
    assert batches == [(0, [("1",), (None,)]), (1, [("2",)]), (1, [("2",)]), (2, [])]


@pytest.mark.parametrize("chosen, expected", [(3, 3), (None, 5)])
def test_state_partitions_default_to_shuffle_partitions_unless_set(
    spark, tmp_path, chosen, expected
):
    def start(runner, raw):
        return windows.keep_hourly_demand(
            StreamRunner(runner.warehouse, state_partitions=chosen), raw
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        StreamFeeder(spark, tmp_path, start).deliver(record("1", opened="2025-06-01"))
    assert len(list(tmp_path.glob("warehouse/_streams/*/state/0/[0-9]*"))) == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLD_AFTER", 3)
    rng, expected = random.Random(0), {}
    target = KeyedTable(warehouse, "keyed", ["key"], F.ascii("key") % 2)
    target.create_if_missing(make_df(spark, [], "key string, n int").schema)
    for batch_id in range(8):
        keys = rng.sample(["a", "b", "c", "d", None], 0 if batch_id == 4 else 3)
        changes = {key: rng.randint(-2, 5) for key in keys}
        batch_df = make_df(spark, list(changes.items()), "key string, n int")
        for _ in range(2):
            target.apply(batch_df, batch_id, deleted=F.col("n") < 0)

        replaced = {key: n for key, n in expected.items() if key in changes}
        expected = {key: n for key, n in {**expected, **changes}.items() if n >= 0}
        diff_df = target.difference_since(batch_id - 1)
        assert set(rows(diff_df)) == {(key, n, -1) for key, n in replaced.items()} | {
            (key, n, 1) for key, n in changes.items() if n >= 0
        }
        assert sorted(rows(target.read()), key=str) == sorted(expected.items(), key=str)
        assert len(warehouse.edition(target.log).folders) <= 2 * 3
