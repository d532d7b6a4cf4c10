"""Offline tests for the paginated API source, using a dummy URL and token."""

import io
import urllib.error
import urllib.request
import urllib.response

import pyarrow as pa
import pytest

from sirenlake.plans import ingest
from sirenlake.schema import AREA, INCIDENT_ID
from sirenlake.sources import service
from tests.scripted_service import FakeService
from tests.support import row_multiset, make_df, rows

URL = "https://dispatch.invalid/incidents.json"


def pull(spark, failures, first_offset=0, **options):
    options = {
        "records": 5,
        "page_size": 2,
        "connections": 2,
        "retry_seconds": 0,
        **options,
    }
    fake_service = FakeService(URL, failures=failures, **options)
    return ingest.pull_service(spark, fake_service, first_offset=first_offset)


def test_page_requests_are_retried_and_include_date_filter_and_token(spark, warehouse):
    responses_df = pull(spark, {2: 2}, token="made-up-token")
    assert responses_df.schema == service.COUNTED_RESPONSE_SCHEMA
    assert row_multiset(responses_df, "page_offset") == {
        (0,): 1,
        (2,): 3,
        (4,): 1,
        (6,): 1,
        (8,): 1,
    }

    ingest.full_refresh(warehouse, responses_df, strict=True)
    raw_df = warehouse.read(ingest.RAW_TABLE)
    assert sorted(rows(raw_df, INCIDENT_ID)) == [
        (incident_id,) for incident_id in "01234"
    ]
    date_filter = "incident_datetime between '2025-05-01T00:00:00.000' and '2025-12-31T23:59:59.999'"
    assert row_multiset(raw_df, AREA, "zipcode") == {(date_filter, "made-up-token"): 5}


def test_pages_after_failed_page_are_not_loaded(spark, warehouse):
    report = ingest.full_refresh(warehouse, pull(spark, {2: 99}))
    assert report.partial_pulls == 1
    raw_df = warehouse.read(ingest.RAW_TABLE)
    assert sorted(rows(raw_df, INCIDENT_ID, "zipcode")) == [("0", None), ("1", None)]


def test_fetch_stops_after_round_with_failed_page_and_reports_error(spark, warehouse):
    responses_df = pull(spark, {6: 99}, records=10**9)
    assert {offset for (offset,) in rows(responses_df, "page_offset")} == {
        0,
        2,
        4,
        6,
        8,
    }
    with pytest.raises(
        ingest.PartialPullError, match="offset 6: no_response.*TimeoutError"
    ):
        ingest.full_refresh(warehouse, responses_df, strict=True)


def test_fetch_rounds_keep_doubling_for_small_pages(spark):
    responses_df = pull(spark, {}, records=500, page_size=1)
    assert row_multiset(responses_df.where("records = 1"), "page_offset") == {
        (n,): 1 for n in range(500)
    }
    assert len({path.split("/")[-2] for path in responses_df.inputFiles()}) == 8


def test_fetch_rounds_are_capped_at_32_pages_or_equivalent_rows_for_small_pages(spark):
    limits_df = make_df(spark, [(10,), (50_000,), (10**6,)], "page_limit int")
    page_count = service.PagedService(URL, connections=1)._pages_per_pull(wave=100)
    assert rows(limits_df.select(page_count)) == [(160_000,), (32,), (32,)]


@pytest.mark.parametrize("padding, sizes", [(0, [3]), (5 * 2**20, [1, 1, 1])])
def test_only_small_responses_are_batched_together(monkeypatch, padding, sizes):
    monkeypatch.setattr(
        service.PagedService, "get", lambda *_: (200, "[{}]" + " " * padding)
    )
    pages = pa.record_batch(
        {"pull_id": [1, 1, 1], "page_offset": [0, 1, 2], "page_limit": [1] * 3}
    )
    assert [len(batch) for batch in service.PagedService(URL)._fetch([pages])] == sizes


def test_partial_pull_resumes_from_failed_page(spark, warehouse):
    assert ingest.get_resume_offset(warehouse, pull_id=1) == 0
    ingest.resume_pulls(warehouse, pull(spark, {2: 99}))
    remaining_df = pull(
        spark, {}, first_offset=ingest.get_resume_offset(warehouse, pull_id=1)
    )
    assert min(rows(remaining_df, "page_offset")) == (2,)
    landed_df = ingest.resume_pulls(warehouse, remaining_df)
    assert sorted(rows(landed_df, INCIDENT_ID, "landed_in_run")) == list(
        zip("01234", (1, 1, 2, 2, 2))
    )


def test_defaults_to_page_size_50000_and_three_attempts_30_seconds_apart(monkeypatch):
    events = []

    def simulate_timeout(self, url, headers, timeout_seconds):
        events.append(("get", "%24limit=50000" in url, timeout_seconds))
        return None, None

    monkeypatch.setattr(
        service.time, "sleep", lambda seconds: events.append(("sleep", seconds))
    )
    monkeypatch.setattr(service.PagedService, "get", simulate_timeout)
    client = service.PagedService(URL)
    assert len(list(client.request_page(1, 0, client.page_size))) == 3
    request = ("get", True, 30)
    retry_delay = ("sleep", 30)
    assert events == [request, retry_delay, request, retry_delay, request]


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (urllib.response.addinfourl(io.BytesIO(b"[]"), {}, URL, 200), (200, "[]")),
        (
            urllib.error.HTTPError(URL, 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (
            urllib.error.URLError("no route"),
            (None, "URLError: <urlopen error no route>"),
        ),
        (TimeoutError("timed out"), (None, "TimeoutError: timed out")),
    ],
)
def test_get_returns_status_and_body_for_responses_and_errors(
    monkeypatch, outcome, expected
):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_header("X-app-token"), timeout) == (
            URL,
            "made-up",
            7,
        )
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert service.PagedService(URL).get(URL, {"X-App-Token": "made-up"}, 7) == expected
