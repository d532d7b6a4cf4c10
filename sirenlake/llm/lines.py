"""Exact and fuzzy line deduplication using only built-in Spark functions.

Near-duplicate detection follows Li et al., "Pass-Join" (2011). Given ``edits + 1`` disjoint
segments of a line, ``edits`` edits leave at least one unchanged and close to its original offset.
Each line is therefore indexed by its segments, per length bucket, and probes the index with the
few substrings that could be a segment of a line of similar length. Only hashes are shuffled until
two distinct lines are found to share one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.edit_distance import (
    MAX_EDITS,
    may_be_within_edits,
    bigram_parity,
    within_edits,
)
from sirenlake.llm.frames import (
    KEY,
    join_derived_columns,
    document_key,
    explode_salts,
    let,
    alias_columns,
    salt_for,
    disable_broadcast,
)
from sirenlake.llm.runtime import Store, keep, workspace
from sirenlake.llm.tables import DOCUMENTS, read_table

_LINE_KEY = [*KEY, "number"]
# Segment size grows in steps of this many characters, so lines of similar length share a size.
_SIZE_STEP = 4


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _lookup_keys(line: Column, length: Column, size: Column, edits: int) -> Column:
    """Return the index keys to probe for near duplicates with segments of the given ``size``.

    The first ``edits + 1`` keys are the line's own segments, if its segment size is ``size``. At
    least one unchanged segment has no more edits than segments on either side of it, so each
    segment is located relative to the nearer end of the line.
    """

    def hash_segment(segment: int, shift: int) -> Column:
        from_start = 2 * segment <= edits
        start = segment * size if from_start else length - (edits + 1 - segment) * size
        return F.xxhash64(F.lit(segment), F.substring(line, start + (shift + 1), size))

    max_shifts = {
        segment: min(segment, edits - segment) for segment in range(edits + 1)
    }
    shifted_keys = [
        hash_segment(segment, shift)
        for segment, max_shift in max_shifts.items()
        for shift in range(-max_shift, max_shift + 1)
        if shift
    ]
    return F.array(*(hash_segment(segment, 0) for segment in max_shifts), *shifted_keys)


def _hash_lines(docs: DataFrame, edits: int, shortest: int) -> DataFrame:
    """Return the position, 128-bit digest and lookup keys of each non-blank line."""
    line, length = F.col("line"), F.col("length")

    def segment_size(line_length: Column) -> Column:
        max_size = F.floor(F.greatest(line_length, F.lit(shortest)) / (edits + 1)).cast(
            "int"
        )
        return max_size - (max_size - shortest // (edits + 1)) % _SIZE_STEP

    indexed_size = segment_size(length)
    probe_sizes = F.sequence(
        segment_size(length - edits), segment_size(length + edits), F.lit(_SIZE_STEP)
    )
    sizes = F.array_prepend(F.array_remove(probe_sizes, indexed_size), indexed_size)
    # Unrolling the keys for every size would generate a method too large for the JVM to compile.
    keys = F.flatten(
        F.transform(sizes, lambda size: _lookup_keys(line, length, size, edits))
    )
    return (
        docs.select(*alias_columns(document_key()), "text")
        .select(*KEY, F.posexplode(_split_lines("text")).alias("number", "line"))
        .where(line.rlike(r"\S"))
        .withColumn("length", F.length(line))
        .select(
            *_LINE_KEY,
            F.xxhash64(line).alias("high"),
            F.xxhash64(length, line).alias("low"),
            F.when(length >= shortest, keys).alias("keys"),
        )
    )


def _find_exact_duplicates(hashed: DataFrame, store: Store) -> DataFrame:
    position = F.struct(*_LINE_KEY)
    originals = (
        hashed.groupBy("high", "low")
        .agg(F.min(position).alias("original"), F.count("*").alias("count"))
        .where("count > 1")
    )
    duplicates = hashed.join(store(originals), ["high", "low"]).where(
        position > F.col("original")
    )
    return duplicates.select(*_LINE_KEY)


def _find_shared_segments(
    unique_lines: DataFrame, edits: int, bucket_size: int, store: Store
) -> DataFrame:
    """Find lines that share a key with another line, either as an ``indexed`` entry or a probe.

    Each line has about a dozen keys, so they are shuffled with its compact ``serial`` ID instead
    of its full position.
    """
    index = store(
        unique_lines.select(
            "serial", F.explode(F.slice("keys", 1, edits + 1)).alias("key")
        )
        .groupBy("key")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
    )
    probes = unique_lines.select(
        "serial", F.posexplode("keys").alias("slot", "key")
    ).select("key", "serial", (F.col("slot") <= edits).alias("own"))
    is_own_key = F.col("own")
    is_shared = F.col("size") > 1

    def make_role(serial_col: str, indexed: bool) -> Column:
        return F.struct(
            F.col(serial_col).alias("serial"), F.lit(indexed).alias("indexed")
        )

    # Self-matches in single-line buckets are filtered out, so the probes emit the indexed line.
    indexed_role = F.when(is_own_key, make_role("serial", True)).when(
        ~is_shared, make_role("first", True)
    )
    roles = F.inline(F.array_compact(F.array(make_role("serial", False), indexed_role)))
    num_salts = F.ceil(F.col("size") / bucket_size).alias("parts")
    matches = (
        probes.join(index, "key")
        .where(is_shared | ~is_own_key)
        .select("key", num_salts, roles)
    )
    return store(matches).join(unique_lines.drop("keys"), "serial")


def _join_line_text(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each candidate line to its text and collect its index and probe ``roles``."""
    candidates_by_doc = (
        candidates.groupBy(*_LINE_KEY)
        .agg(F.collect_set(F.struct("key", "parts", "indexed")).alias("roles"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("number", "roles")).alias("wanted"))
    )
    lines_with_text = let(
        _split_lines("text"),
        lambda lines: F.transform(
            "wanted", lambda x: x.withField("line", F.get(lines, x.number))
        ),
    )
    return (
        docs.select(*alias_columns(document_key()), "text")
        .join(disable_broadcast(candidates_by_doc), KEY)
        .select(*KEY, F.inline(lines_with_text))
        .select(
            F.struct(*_LINE_KEY).alias("place"),
            "roles",
            "line",
            F.length("line").alias("length"),
            bigram_parity(F.col("line")).alias("parity"),
        )
    )


def _find_near_duplicates(lines: DataFrame, edits: int) -> DataFrame:
    """Find lines within edit distance ``edits`` of an earlier line.

    The semi join short-circuits at a line's first match in each salted bucket.
    """
    roles = lines.select("place", "line", "length", "parity", F.inline("roles"))
    earlier = roles.where("indexed").withColumn(
        "part", salt_for(F.col("parts"), "place")
    )
    later = roles.where("NOT indexed").withColumn("part", explode_salts(F.col("parts")))

    def column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"earlier.{name}"), F.col(f"later.{name}")

    prefilter = (
        F.expr("earlier.place < later.place")
        & (F.expr("abs(earlier.length - later.length)") <= edits)
        & may_be_within_edits(*column_pair("parity"), edits)
    )
    is_match = F.when(prefilter, within_edits(*column_pair("line"), edits))
    same_bucket = F.expr("earlier.key = later.key AND earlier.part = later.part")
    duplicates = later.alias("later").join(
        earlier.alias("earlier"), same_bucket & is_match, "semi"
    )
    return duplicates.select("place.*")


def _find_duplicate_lines(
    docs: DataFrame, edits: int, shortest: int, bucket_size: int
) -> DataFrame:
    serial_id = F.monotonically_increasing_id()
    with workspace(docs.sparkSession) as store:
        with workspace(docs.sparkSession) as store_keys:
            with workspace(docs.sparkSession) as store_hashes:
                hashed = store_hashes(_hash_lines(docs, edits, shortest))
                exact_dups = store(_find_exact_duplicates(hashed, store_hashes))
                unique_lines = hashed.select(*_LINE_KEY, "keys").join(
                    disable_broadcast(exact_dups), _LINE_KEY, "anti"
                )
                unique_lines = store_keys(unique_lines.withColumn("serial", serial_id))
            candidates = store(
                _find_shared_segments(unique_lines, edits, bucket_size, store_keys)
            )
        duplicates = exact_dups.union(
            _find_near_duplicates(store(_join_line_text(docs, candidates)), edits)
        )
        line_numbers = F.sort_array(F.collect_set("number")).alias("numbers")
        return keep(duplicates.groupBy(*KEY).agg(line_numbers))


def remove_repeated_lines(
    docs: DataFrame, edits: int = 3, shortest: int = 30, bucket_size: int = 1024
) -> DataFrame:
    """Remove each line of ``text`` that is within ``edits`` character edits of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. An earlier line
    counts as a match even if it is also removed. Lines under ``shortest`` characters only match
    exact duplicates, and blank lines are always kept. All rows are returned with the cleaned
    ``text`` and zero-based ``removed_lines``, overwriting any existing columns with those names.

    Null text stays null. A null ``doc_id`` sorts last, and texts with the same ID are ordered by
    hash. Rows with the same ID and text are treated as one document and get the same result. A task
    holds about ``bucket_size`` lines per segment key; this does not affect the result.
    """
    if not 0 <= edits <= min(MAX_EDITS, shortest - 1):
        raise ValueError(
            f"edits must be from 0 to {MAX_EDITS}, and fewer than shortest"
        )

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        line_numbers = duplicates["numbers"]

        def rebuild_text(lines: Column) -> Column:
            retained_slices = F.zip_with(
                F.array_prepend(line_numbers, -1),
                F.array_append(line_numbers, F.size(lines)),
                lambda prev_idx, next_idx: F.slice(
                    lines, prev_idx + 2, next_idx - prev_idx - 1
                ),
            )
            return F.array_join(F.flatten(retained_slices), "\n")

        text = F.when(line_numbers.isNull(), F.col("text")).otherwise(
            let(_split_lines("text"), rebuild_text)
        )
        return {"text": text, "removed_lines": F.coalesce(line_numbers, F.array())}

    return join_derived_columns(
        docs,
        _find_duplicate_lines(docs, edits, shortest, bucket_size),
        document_key(),
        build_output_columns,
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents and remove lines that are within three edits of an earlier line."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    cleaned = remove_repeated_lines(docs)
    return cleaned.withColumn("n_removed_lines", F.size("removed_lines").cast("long"))
