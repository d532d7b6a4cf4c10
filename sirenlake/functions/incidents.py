"""Business rules shared across jobs, as expressions over cleaned incident columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sirenlake.functions.clock import month_start
from sirenlake.schema import (
    ACCEPTED_BOROUGHS,
    INCIDENT_ID,
    MONTH,
    OPENED_AT,
    RESPONSE_SECONDS,
    UNKNOWN_BOROUGH,
    VALIDITY_FLAGS,
)

# Inclusive lower bounds for moderate (five minutes) and slow (ten minutes) responses.
MODERATE_SECONDS = 300
SLOW_SECONDS = 600

# Severity ranges from 1 (most urgent) to 8.
URGENT_SEVERITIES = ("1", "2", "3")

# Calls with the same type and location within this interval probably report the same event.
SAME_EVENT_SECONDS = 600

IDS_PER_RANGE = 10_000_000


def is_set(flag: str) -> Column:
    """Check whether a flag is exactly ``Y``. Never null."""
    return F.col(flag).eqNullSafe("Y")


def has_valid_times() -> Column:
    """Check whether the source flags both the dispatch and response times as valid."""
    dispatch_flag, response_flag = VALIDITY_FLAGS
    return is_set(dispatch_flag) & is_set(response_flag)


def valid_response_seconds() -> Column:
    """Return the response time in seconds if both validity flags are set, otherwise null."""
    return F.when(has_valid_times(), F.col(RESPONSE_SECONDS))


def is_valid_response() -> Column:
    """Check whether the response time is non-null and both validity flags are set."""
    return has_valid_times() & F.col(RESPONSE_SECONDS).isNotNull()


def is_slow() -> Column:
    """Check whether the response took ten minutes or more; null if the response time is null."""
    return F.col(RESPONSE_SECONDS) >= SLOW_SECONDS


def is_urgent() -> Column:
    """Check whether the final severity is urgent, regardless of the initial severity."""
    return F.col("final_severity_level_code").isin(*URGENT_SEVERITIES)


def response_category(null_category: str = "Slow") -> Column:
    """Bucket response times as ``Fast``, ``Moderate`` or ``Slow``; nulls get ``null_category``."""
    seconds = F.col(RESPONSE_SECONDS)
    return (
        F.when(seconds.isNull(), null_category)
        .when(seconds >= SLOW_SECONDS, "Slow")
        .when(seconds >= MODERATE_SECONDS, "Moderate")
        .otherwise("Fast")
        .alias("response_category")
    )


def has_known_borough() -> Column:
    """Check whether the borough is neither null nor ``UNKNOWN``. Never null."""
    return F.col("borough").isNotNull() & (F.col("borough") != UNKNOWN_BOROUGH)


def has_accepted_borough() -> Column:
    """Check whether the borough exactly matches one of the five accepted names; null if missing."""
    return F.col("borough").isin(*ACCEPTED_BOROUGHS)


def has_valid_zipcode() -> Column:
    """Check whether the zipcode is exactly five ASCII digits."""
    return F.col("zipcode").rlike(r"^[0-9]{5}\z")


def id_range() -> Column:
    """Return a numeric ID's range bucket. IDs increase over time, so a load touches few buckets."""
    return F.expr(f"try_cast({INCIDENT_ID} AS BIGINT) DIV {IDS_PER_RANGE}")


def incident_date() -> Column:
    """Return the date on which the incident opened."""
    return F.col(OPENED_AT).cast("date").alias("incident_date")


def incident_month() -> Column:
    """Return the first day of the month in which the incident opened."""
    return month_start(F.col(OPENED_AT)).alias(MONTH)
