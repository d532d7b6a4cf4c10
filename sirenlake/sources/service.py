"""Ingest JSON records from a paginated HTTP API.

Pages are fetched on the executors in rounds (``wave``). Each round is persisted before the next is
planned, so a failed task retries only its part of one round. A pull ends with the round that hits
its first empty or failed page, so the record count need not be known in advance. Every attempt
produces one row, including failures; :mod:`sirenlake.sources.pulls` selects the valid ones later.
"""

import http.client
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Generator, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from sirenlake.schema import RESPONSE_SCHEMA
from sirenlake.sources.pulls import MAX_ATTEMPTS
from sirenlake.storage import scratch
from sirenlake.storage.shipping import ship_library

Reply = tuple[int | None, str | None]

# The response schema plus a record count, which is null for invalid responses.
COUNTED_RESPONSE_SCHEMA = StructType(list(RESPONSE_SCHEMA)).add(
    "records", IntegerType()
)

# Rounds start at one page per pull and connection, and double in size until both limits are
# reached. Each round has a fixed overhead of a few Spark jobs, regardless of page size.
_MAX_PAGES_PER_ROUND = 32
_MAX_RECORDS_PER_ROUND = 1_600_000

# Flush responses to Spark when either limit is reached. A single full page is tens of megabytes.
_BATCH_RESPONSES = 1000
_BATCH_CHARACTERS = 4 * 2**20


class Request(NamedTuple):
    """A single attempt to fetch one page of a pull."""

    pull_id: int
    page_offset: int
    page_limit: int
    attempt: int


class Response(NamedTuple):
    """A row of ``COUNTED_RESPONSE_SCHEMA``."""

    request_id: int | None
    pull_id: int
    page_offset: int
    page_limit: int
    attempt: int
    requested_at: datetime
    http_status: int | None
    body: str | None
    records: int | None


def _batch_responses(responses: Iterable[Response]) -> Iterator[list[Response]]:
    batch, char_count = [], 0
    for response in responses:
        batch.append(response)
        char_count += len(response.body or "")
        if len(batch) >= _BATCH_RESPONSES or char_count >= _BATCH_CHARACTERS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


def _count_records(status: int | None, body: str | None) -> int | None:
    """Return the number of records in a response, or None if the response is invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    if status != 200 or body is None:
        return None
    try:
        records = json.loads(body, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return len(records) if is_valid else None


@dataclass(frozen=True)
class PagedService:
    """A client for the paginated API at ``url``, filtered server-side by ``where``.

    ``order`` defaults to the API's row id; without a stable sort order, pages may overlap or
    skip records. Override :meth:`get` to use a different transport.
    """

    url: str
    where: str = ""
    order: str = ":id"
    token: str = field(default="", repr=False)
    page_size: int = 50_000
    timeout_seconds: float = 30.0
    attempts: int = MAX_ATTEMPTS
    retry_seconds: float = 30.0
    connections: int = 8

    def __post_init__(self) -> None:
        if min(self.page_size, self.attempts, self.connections) < 1:
            raise ValueError("page_size, attempts and connections must be at least 1")

    def pull(self, offsets_df: DataFrame) -> DataFrame:
        """Run the given pulls and return their persisted responses.

        ``offsets_df`` holds each pull's ``pull_id``, starting ``page_offset`` and ``page_limit``.
        """
        spark = offsets_df.sparkSession
        ship_library(spark)
        folder = scratch.make_scratch_folder(spark, "responses")
        reader = spark.read.schema(COUNTED_RESPONSE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        next_offset = F.max("page_offset") + F.col("page_limit")
        for wave in itertools.count():
            num_pages = self._pages_per_pull(wave)
            self._wave(offsets_df, num_pages).write.parquet(f"{folder}/{wave}")
            offsets_df, pending_observation = scratch.observe_row_count(
                reader.parquet(f"{folder}/{wave}")
                .where("records > 0")
                .groupBy("pull_id", "page_limit")
                .agg(next_offset.alias("page_offset"), F.count("*").alias("full_pages"))
                .where(F.col("full_pages") == num_pages)
            )
            offsets_df = scratch.materialize(offsets_df)
            if not pending_observation.get["rows"]:
                return reader.parquet(folder)

    def _pages_per_pull(self, wave: int) -> Column:
        pages_at_record_cap = F.floor(
            _MAX_RECORDS_PER_ROUND / F.greatest("page_limit", F.lit(1))
        )
        ramp_up_pages = F.lit(min(2**wave, _MAX_RECORDS_PER_ROUND))
        return self.connections * F.least(
            ramp_up_pages, F.greatest(pages_at_record_cap, F.lit(_MAX_PAGES_PER_ROUND))
        )

    def _wave(self, offsets_df: DataFrame, num_pages: Column) -> DataFrame:
        partition_id = F.pmod(
            F.hash("pull_id") + F.col("page"), F.lit(self.connections)
        )
        return (
            offsets_df.withColumn(
                "page", F.explode(F.sequence(F.lit(0), num_pages - 1))
            )
            .repartitionById(self.connections, partition_id.cast("int"))
            .selectExpr(
                "pull_id",
                "page_offset + page * page_limit AS page_offset",
                "page_limit",
            )
            .sortWithinPartitions("pull_id", "page_offset")
            .mapInArrow(self._fetch, COUNTED_RESPONSE_SCHEMA)
            .withColumn("request_id", F.xxhash64("pull_id", "page_offset", "attempt"))
        )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch the pages in one partition of a round. There is one partition per connection."""
        schema = to_arrow_schema(COUNTED_RESPONSE_SCHEMA)
        pages = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for responses in _batch_responses(self._request_pages(pages)):
            yield pa.record_batch(list(zip(*responses)), schema=schema)

    def _request_pages(self, pages: Iterable[Mapping[str, int]]) -> Iterator[Response]:
        """Request pages in order, skipping the rest of a pull after an empty or failed page."""
        ended_pull_id = None
        for page in pages:
            if page["pull_id"] != ended_pull_id and not (
                yield from self.request_page(**page)
            ):
                ended_pull_id = page["pull_id"]

    def request_page(
        self, pull_id: int, page_offset: int, page_limit: int
    ) -> Generator[Response, None, int | None]:
        """Yield a row per attempt; return the page's record count, or None if all attempts fail."""
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.retry_seconds)
            request = Request(pull_id, page_offset, page_limit, attempt)
            requested_at = datetime.now()
            status, body = self.send(request)
            record_count = _count_records(status, body)
            yield Response(None, *request, requested_at, status, body, record_count)
            if record_count is not None:
                return record_count
        return None

    def send(self, request: Request) -> Reply:
        """Send a page request with the configured filter, sort order and token."""
        params = {
            "$where": self.where,
            "$order": self.order,
            "$limit": str(request.page_limit),
            "$offset": str(request.page_offset),
        }
        query_string = urllib.parse.urlencode(
            {key: value for key, value in params.items() if value}
        )
        headers = {"X-App-Token": self.token} if self.token else {}
        return self.get(f"{self.url}?{query_string}", headers, self.timeout_seconds)

    def get(
        self, url: str, headers: Mapping[str, str], timeout_seconds: float
    ) -> Reply:
        """GET ``url`` and return ``(status, body)``, or ``(None, error)`` on a network failure."""
        request = urllib.request.Request(
            url, headers={"Accept": "application/json", **headers}
        )
        try:
            try:
                response = urllib.request.urlopen(request, timeout=timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, http.client.HTTPException) as error:
            return None, f"{type(error).__name__}: {error}"
