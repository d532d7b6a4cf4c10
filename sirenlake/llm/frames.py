"""DataFrame helpers for document keys, salting and joining results back to rows of any schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["id", "variant"]
KEY_SCHEMA = "id long, variant long"

_MAX_ID = 2**63 - 1


def document_key() -> dict[str, Column]:
    """Return a composite key that handles null or duplicate ``doc_id`` values. Nulls sort last."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "variant": F.xxhash64("text"),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return F.col("text").cast("binary").alias("text")


def pack_other_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into an ``others`` struct to avoid name collisions."""
    escaped_names = (name.replace("`", "``") for name in df.drop(*excluded).columns)
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("others")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so per-document results are not broadcast when joined to the corpus.

    They grow with the corpus and are many times larger than the stored size the planner relies on.
    """
    return df.hint("merge")


def join_derived_columns(
    df: DataFrame,
    results: DataFrame,
    join_keys: Mapping[str, Column],
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``df`` and add or replace the columns returned by ``derive``.

    ``join_keys`` maps the key columns of ``results`` to expressions over ``df``. ``derive`` gets
    the matching result as a struct (null if unmatched), which avoids column name collisions. Keys
    are computed before the join, so text that is not used downstream is not shuffled.
    """
    struct_name = "finding"
    while any(column.lower().startswith(struct_name) for column in df.columns):
        struct_name += "_"
    key_columns = {f"{struct_name}_{key}": value for key, value in join_keys.items()}
    conditions = [
        F.col(f"{struct_name}_{key}") == F.col(struct_name)[key] for key in join_keys
    ]
    packed = disable_broadcast(results.select(F.struct("*").alias(struct_name)))
    joined = df.withColumns(key_columns).join(packed, conditions, "left")
    return joined.withColumns(derive(F.col(struct_name))).drop(
        struct_name, *key_columns
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not guarantee common subexpression elimination inside lambdas.
    """
    return F.transform(F.array(value), body)[0]


def salt_for(n_salts: Column, *key_columns: Column | str) -> Column:
    """Hash ``key_columns`` to a salt in ``[0, n_salts)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*key_columns), n_salts)


def explode_salts(n_salts: Column) -> Column:
    """Generate one row for each salt value that :func:`salt_for` can return."""
    return F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
