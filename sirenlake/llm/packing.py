"""Pack tokenised documents into fixed-capacity sequences, splitting only oversized documents.

Based on Ding et al., "Fewer truncations improve language modeling" (2024). The packing plan is
computed for the whole corpus from a histogram of chunk lengths. Each chunk is then assigned a slot
by its length and its rank among chunks of that length.
"""

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.frames import pack_other_columns, salt_for, text_bytes
from sirenlake.llm.packing_plan import Pattern, plan_sequences
from sirenlake.llm.runtime import Batches, keep, map_batches
from sirenlake.llm.tables import DOCUMENTS, read_table
from sirenlake.llm.tokenizing import encoder
from sirenlake.llm.word_cache import SLICE_BYTES, read_tokenizer
from sirenlake.operators.series import compute_block_offsets

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)


def _tokenize_and_chunk(
    batches: Batches, definition: str, capacity: int, end_id: int
) -> Iterator[list]:
    for batch in arrays.slice_batches(batches, "text", SLICE_BYTES):
        encoded = encoder(definition)(batch["text"])
        doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
        ).astype("<u4")
        counts = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(batch)), counts)
        chunk_idx = arrays.concat_ranges(0 * counts, counts)
        ends = doc_lengths[rows] - (counts[rows] - 1 - chunk_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        chunk_bytes = arrays.to_binary_array(
            ids.view(np.uint8), 4 * arrays.lengths_to_offsets(ends - starts)
        )
        yield [
            batch["doc_id"].take(rows),
            chunk_idx,
            starts,
            ends - starts,
            chunk_bytes,
        ]


def chunk_documents(
    docs: DataFrame,
    tokenizer: str = TOKENIZER_FILE,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise ``text``, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start`` and ``length`` in tokens,
    and ``ids`` as little-endian uint32 values. Only a document's first chunk can be shorter than
    ``capacity``. Null text is treated as empty and yields a single ``end_id``. Each row is a
    separate document regardless of ``doc_id``; other columns are ignored. A relative ``tokenizer``
    path is resolved against ``$TOKENIZER_DIR``.
    """
    definition = read_tokenizer(tokenizer).decode()
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes()),
        functools.partial(
            _tokenize_and_chunk, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per pattern and length, with its rank range, first sequence and offset."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, copies in plan.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + per_sequence * copies,
            )
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    next_sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        next_sequence_id += copies
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)


def _ranked(chunks: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length, computed in blocks to handle skewed lengths."""
    num_blocks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Blocks are contiguous ranges of the salt ("lot"), so ranks do not depend on the block count.
    chunks = chunks.withColumn("lot", salt_for(F.lit(1 << 40), "others"))
    chunks = chunks.withColumn("block", F.shiftright(F.col("lot") * num_blocks, 40))
    offsets = compute_block_offsets(chunks, ["length"], "block", F.lit(1))
    rank_in_block = F.row_number().over(
        Window.partitionBy("length", "block").orderBy("lot")
    )
    rank = F.col("before") + rank_in_block - 1
    return chunks.join(offsets, ["length", "block"]).withColumn("rank", rank)


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. All rows are
    returned, including duplicates, and existing columns with the output names are overwritten.
    Raises ``ValueError`` if any length is null, less than 1 or greater than ``capacity``.
    """
    spark = chunks.sparkSession
    chunks = keep(
        chunks.select(pack_other_columns(chunks, "sequence_id", "offset"), "length")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    # Safe to broadcast: the plan has a few patterns per possible length, regardless of row count.
    slots = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_sequences(counts, capacity)))
    )
    return (
        _ranked(chunks)
        .join(slots, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "others.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, and chunk ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def packing_manifest(docs: DataFrame, tokenizer: str = TOKENIZER_FILE) -> DataFrame:
    """Return each chunk's sequence and offset, with a CRC32 checksum instead of its token ids."""
    chunks = chunk_documents(docs, tokenizer)
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the packing manifest."""
    return packing_manifest(read_table(spark, data_dir, DOCUMENTS))
