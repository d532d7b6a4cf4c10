"""Extract records from the recorded responses of the paginated API.

A pull fetches an extract page by page. A response is valid if its status is 200 and its body is
a well-formed JSON array of objects. The earliest valid attempt is accepted for each page. A pull
retains its pages up to the first one that is empty (the pull is complete) or has no valid response
(the pull has failed). A partial page does not end pagination.

Pages are fetched sequentially but processed in parallel: the stop offset is a min aggregate per
pull, so a pull of any length is distributed across all tasks.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.functions.documents import count_objects, parse_records
from sirenlake.schema import SOURCE_FIELDS
from sirenlake.storage.scratch import materialize

MAX_ATTEMPTS = 3

COMPLETE = "complete"
FAILED = "failed"
UNFINISHED = "unfinished"

# Maps each output column to its JSON key in a source record.
DECLARED_COLUMNS = {name: name for name in SOURCE_FIELDS}


def successful_body() -> Column:
    """Return the response body if the status is 200, otherwise null."""
    return F.when(F.col("http_status") == 200, F.col("body"))


def explode_records(
    documents: DataFrame,
    body: Column,
    *passthrough_cols: str,
    columns: Mapping[str, str] = DECLARED_COLUMNS
) -> DataFrame:
    """Explode each well-formed ``body`` into one row per record.

    The output contains ``passthrough_cols``, ``record_no`` and ``columns``.
    """
    parsed = parse_records(body, list(columns.values()), list(columns))
    records = F.posexplode(parsed).alias("record_no", "record")
    return documents.select(*passthrough_cols, records).select(
        *passthrough_cols, "record_no", "record.*"
    )


class PullProgress(NamedTuple):
    """Pagination progress of each pull.

    ``pages`` has one row per page with the accepted response's ``attempt``, ``request_id`` and
    number of ``records`` (all null if there is no valid response), plus ``full_responses``, the
    request ids of usable responses that returned records.
    ``pulls`` has one row per pull with its ``outcome``, ``stop_offset`` and the ``next_offset`` to
    resume from.
    """

    pages: DataFrame
    pulls: DataFrame
    max_attempts: int | None

    def answers(self, responses: DataFrame) -> DataFrame:
        """Return the accepted responses of the retained pages.

        Malformed and empty bodies also pass through, but yield no records. To avoid joining bodies
        with all pages, responses are filtered and then anti-joined against only the exclusions:
        duplicate responses and pages past the end of their pull.
        """
        pull_pages = self.pages.join(self.pulls, "pull_id")
        excluded = pull_pages.withColumn("full", F.explode("full_responses")).where(
            "page_offset >= next_offset OR full <> request_id"
        )
        excluded_ids = materialize(excluded.select(F.col("full").alias("request_id")))
        return responses.where(_is_usable_response(self.max_attempts)).join(
            excluded_ids, "request_id", "anti"
        )

    def records(
        self, responses: DataFrame, columns: Mapping[str, str] = DECLARED_COLUMNS
    ) -> DataFrame:
        """Return the records of the retained pages, with their position in the pull."""
        position_cols = ("pull_id", "page_offset", "attempt")
        return explode_records(
            self.answers(responses), F.col("body"), *position_cols, columns=columns
        )


def _is_usable_response(max_attempts: int | None) -> Column:
    is_success = F.col("http_status") == 200
    return (
        is_success
        if max_attempts is None
        else is_success & (F.col("attempt") <= max_attempts)
    )


def _select_page_responses(responses: DataFrame, max_attempts: int | None) -> DataFrame:
    records = F.col("records")
    # A live pull has already counted the records to decide whether to retry.
    record_count = (
        records if "records" in responses.columns else count_objects(F.col("body"))
    )
    first_valid = F.min(
        F.when(records.isNotNull(), F.struct("attempt", "request_id", records))
    )
    return (
        responses.withColumn(
            "records", F.when(_is_usable_response(max_attempts), record_count)
        )
        .groupBy("pull_id", "page_offset")
        .agg(
            F.max("page_limit").alias("page_limit"),
            first_valid.alias("answer"),
            F.collect_list(F.when(records > 0, F.col("request_id"))).alias(
                "full_responses"
            ),
        )
        .select("pull_id", "page_offset", "page_limit", "answer.*", "full_responses")
    )


def compute_pull_progress(
    responses: DataFrame, max_attempts: int | None = MAX_ATTEMPTS
) -> PullProgress:
    """Compute the status of each page and pull from attempts up to ``max_attempts`` (all if None).

    Bodies are only used to count records, so just a few numbers per page are shuffled and stored.
    """
    pages = materialize(_select_page_responses(responses, max_attempts))
    outcome = F.when(F.col("records").isNull(), FAILED).when(
        F.col("records") == 0, COMPLETE
    )
    stop_page = F.when(
        outcome.isNotNull(), F.struct("page_offset", outcome.alias("outcome"))
    )
    pulls = (
        pages.groupBy("pull_id")
        .agg(
            F.min(stop_page).alias("stop"),
            F.max(F.col("page_offset") + F.greatest("page_limit", F.lit(1))).alias(
                "end_offset"
            ),
        )
        .select(
            "pull_id",
            F.coalesce("stop.outcome", F.lit(UNFINISHED)).alias("outcome"),
            F.col("stop.page_offset").alias("stop_offset"),
            F.coalesce("stop.page_offset", "end_offset").alias("next_offset"),
        )
    )
    return PullProgress(pages, materialize(pulls), max_attempts)
