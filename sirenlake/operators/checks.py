"""Column-level data quality tests: unique, not null and accepted values."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.functions.numeric import sum_if


class DataTestError(RuntimeError):
    """Raised when data fails a test that must pass before publishing."""


@dataclass(frozen=True)
class DataTest:
    """A test that fails each ``column`` value with more than ``tolerated`` rows matching ``suspect``.

    Failures are counted as distinct values, or as rows if ``counts_rows`` is set.
    """

    name: str
    column: str
    suspect: Column
    tolerated: int = 0
    counts_rows: bool = False

    def violations(self, df: DataFrame) -> DataFrame:
        """Return failing rows if ``counts_rows`` is set, else failing values with ``n_records``."""
        flagged_df = df.where(self.suspect)
        if self.counts_rows:
            return flagged_df
        counts = flagged_df.groupBy(self.column).agg(F.count("*").alias("n_records"))
        return counts.where(F.col("n_records") > self.tolerated)


def unique(name: str, column: str) -> DataTest:
    """Build a test that non-null values are unique."""
    return DataTest(name, column, F.col(column).isNotNull(), tolerated=1)


def not_null(name: str, column: str) -> DataTest:
    """Build a test that the column has no nulls. Empty strings pass."""
    return DataTest(name, column, F.col(column).isNull(), counts_rows=True)


def accepted_values(name: str, column: str, accepted: Iterable[str]) -> DataTest:
    """Build a test that every non-null value exactly matches one of ``accepted``."""
    return DataTest(name, column, ~F.col(column).isin(*accepted))


def run_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with ``test_name``, ``failures``, ``failing_rows`` and ``passed``.

    All tests share a single scan and a single shuffle of the flagged values.
    """
    test_structs = [
        F.struct(
            F.lit(index).alias("test_no"),
            F.col(test.column).cast("string").alias("value"),
            test.suspect.alias("suspect"),
        )
        for index, test in enumerate(tests)
    ]
    counts = (
        df.select(F.inline(F.array(*test_structs)))
        .where("suspect")
        .groupBy("test_no", "value")
        .agg(F.count("*").alias("rows"))
    )

    def build_result(index: int, test: DataTest) -> Column:
        is_failure = (F.col("test_no") == index) & (F.col("rows") > test.tolerated)
        failing_rows = sum_if(is_failure, F.col("rows"))
        failures = failing_rows if test.counts_rows else F.count_if(is_failure)
        return F.struct(
            F.lit(test.name).alias("test_name"),
            failures.alias("failures"),
            failing_rows.alias("failing_rows"),
            (failures == 0).alias("passed"),
        )

    results = F.array(*(build_result(index, test) for index, test in enumerate(tests)))
    return counts.agg(results.alias("outcomes")).select(F.inline("outcomes"))


def require_passing(df: DataFrame, tests: Sequence[DataTest]) -> None:
    """Raise :class:`DataTestError` unless every test passes."""
    failed = [result for result in run_tests(df, tests).collect() if not result.passed]
    if failed:
        raise DataTestError(
            "; ".join(
                f"{result.test_name}: {result.failures} failures" for result in failed
            )
        )
