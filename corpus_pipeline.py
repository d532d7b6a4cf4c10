"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm import lines, minhash, packing, passages, quality
from sirenlake.llm.runtime import keep, workspace
from sirenlake.llm.tables import DOCUMENTS, read_table


def _wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs, plus a ``row`` struct that preserves the original columns."""
    return docs.select("doc_id", "text", *extra_columns, F.struct("*").alias("row"))


def _apply_text_removals(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], removals_column: str
) -> DataFrame:
    """Apply ``transform``, update ``text`` and ``n_chars``, and drop documents it leaves blank.

    ``removals_column`` is the array column in which ``transform`` records what it removed.
    """
    text = F.col("text")
    row = F.col("row")
    is_modified = F.col("touched")
    # Clear the text inside the struct to avoid shuffling and sorting it twice.
    cleaned_df = transform(
        _wrap_rows(docs).withColumn("row", row.withField("text", F.lit("")))
    )
    updated_row = row.withField("text", text)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        length = F.when(is_modified, F.length(text).cast(n_chars_type)).otherwise(
            row["n_chars"]
        )
        updated_row = updated_row.withField("n_chars", length)
    # The inline generator makes Spark evaluate the cleaned text once, not once per reference.
    result = F.struct(text, row, (F.size(removals_column) > 0).alias("touched"))
    return (
        cleaned_df.select(F.inline(F.array(result)))
        .where(~is_modified | text.rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's perplexity range."""
    return (
        quality.assess_quality(_wrap_rows(docs, "lang")).where("kept").select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first, and drop documents left empty."""
    return _apply_text_removals(docs, lines.remove_repeated_lines, "removed_lines")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% five-word shingle overlap)."""
    return minhash.drop_near_duplicates(docs, threshold=0.8, width=5)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte passages, and drop documents left empty."""
    return _apply_text_removals(docs, passages.remove_repeats, "spans")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence."""
    return packing.packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing Parquet between stages.

    Each intermediate output is deleted once the next is written, so at most two copies are stored.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, DOCUMENTS)
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            with stack.pop_all():
                materialize = stack.enter_context(workspace(spark))
                docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
