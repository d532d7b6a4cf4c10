"""Encode text to SentencePiece token ids and decode it again, without a shuffle."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.character_rules import CharacterRules
from sirenlake.llm.frames import pack_other_columns, text_bytes
from sirenlake.llm.runtime import Batches, map_batches
from sirenlake.llm.tables import DOCUMENTS, read_table
from sirenlake.llm.transducer import PieceModel, Transducer
from sirenlake.llm.word_cache import (
    TOKEN_IDS_TYPE,
    SLICE_BYTES,
    WordCache,
    read_tokenizer,
)

MODEL_FILE = "piece_bpe_32k.model"

_DECODE_BATCH_SIZE = 1024
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def load_model(path: str = MODEL_FILE) -> PieceModel:
    """Load a SentencePiece model. A relative path is resolved against ``$TOKENIZER_DIR``."""
    return PieceModel.parse(read_tokenizer(path))


@functools.lru_cache(maxsize=1)
def _get_cached_encoder(model: PieceModel) -> WordCache:
    """Return the transducer wrapped in a word cache, shared by all tasks in a Python worker."""
    transducer = Transducer(model)
    separable = transducer.separable_pairs()
    return WordCache(
        lambda data: separable[data[:-1].astype(np.uint16) << 8 | data[1:]],
        lambda words: pa.array(
            transducer.shortest_paths(arrays.decode_utf8(words)), TOKEN_IDS_TYPE
        ),
    )


def _normalise_texts(
    raw_texts: pa.Array, model: PieceModel, rules: CharacterRules | None
) -> pa.Array:
    """Apply whole-text normalisation: character rules, space trimming and the prefix space."""
    raw_texts = raw_texts.cast(pa.large_binary())
    texts = (rules.rewrite(raw_texts) if rules else raw_texts).view(pa.large_string())
    if model.squeezes_spaces:
        texts = pc.ascii_trim(texts, " ")
    if not model.adds_prefix:
        return texts
    # If the model preserves spaces, text emptied by the rules still gets the prefix.
    is_empty = pc.equal(
        pc.binary_length(texts if model.squeezes_spaces else raw_texts), 0
    )
    return pc.if_else(is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " "))


def _encode_batches(
    batches: Batches, model: PieceModel
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield each batch slice with its token ids."""
    rules = CharacterRules(model.character_rules) if model.character_rules else None
    for batch in arrays.slice_batches(batches, "text", SLICE_BYTES):
        ids = _get_cached_encoder(model).encode(
            _normalise_texts(batch["text"], model, rules)
        )
        if not model.byte_ids:
            ids = _merge_unknown(ids, model.unknown_id)
        yield batch, pa.ListArray.from_arrays(
            ids.offsets, ids.values, mask=batch["text"].is_null()
        )


def _merge_unknown(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    rows = pc.list_parent_indices(ids).to_numpy()
    values = ids.flatten().to_numpy()
    keep_mask = (
        arrays.run_start_mask(rows)
        | arrays.run_start_mask(values)
        | (values != unknown_id)
    )
    return arrays.group_values_by_row(rows[keep_mask], values[keep_mask], len(ids))


class _Decoder:
    """Decode token ids by concatenating their bytes and stripping the added prefix space."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._added_space = np.array(
            [surface[:1] == b" " for surface in model.surfaces] + [False]
        )
        self._added_space[[*model.byte_ids, model.unknown_id]] = False
        self._added_space &= model.adds_prefix or model.squeezes_spaces

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        values = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (values >= 0) & (values < len(self._surfaces))
        values = np.where(in_vocab, values, self._model.unknown_id)
        data, offsets = arrays.flatten_bytes(self._surfaces.take(values))
        row_offsets = offsets[
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        first_ids = np.append(values, -1)[
            np.searchsorted(offsets, row_offsets[:-1], "right") - 1
        ]
        content = data.tobytes()
        starts = row_offsets[:-1] + self._added_space[first_ids]
        texts = [
            _decode_utf8(content[a:b])
            for a, b in zip(starts.tolist(), row_offsets[1:].tolist())
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _transform_column(
    df: DataFrame, input_column: dict[str, Column], kernel, output_types: dict[str, str]
):
    """Replace ``input_column`` with the typed columns that the kernel yields after ``others``."""
    ((name, column),) = input_column.items()
    df = df.select(pack_other_columns(df, name, *output_types), column.alias(name))
    placeholders = (
        F.lit(None).cast(dtype).alias(col_name)
        for col_name, dtype in output_types.items()
    )
    schema = df.select("others", *placeholders).schema
    return map_batches(df, kernel, schema).select("others.*", *output_types)


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Replace ``text`` with token ``ids`` matching the output of the SentencePiece library.

    With ``verify``, also add ``round_trip``: whether the ids decode to the original text. This is
    false for text that contains U+2581 (the space marker) or is changed by normalisation. Null text
    yields null ids and empty text an empty array. All rows are returned, and existing columns with
    the output names are overwritten.
    """

    def kernel(batches: Batches) -> Iterator[list]:
        decoder = _Decoder(model)
        for batch, ids in _encode_batches(batches, model):
            columns = [batch["others"], ids]
            if verify:
                round_trip = pc.equal(
                    decoder(ids).cast(batch["text"].type), batch["text"]
                )
                columns.append(round_trip.fill_null(True))
            yield columns

    output_types = {
        "ids": "array<int>",
        **({"round_trip": "boolean"} if verify else {}),
    }
    return _transform_column(docs, {"text": text_bytes()}, kernel, output_types)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``. A null array yields null text.

    Control ids are skipped. Null or out-of-vocabulary ids decode as the unknown token, and each
    invalid UTF-8 byte as U+FFFD. All rows and other columns are preserved.
    """

    def kernel(batches: Batches) -> Iterator[list]:
        decoder = _Decoder(model)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                batch_slice = batch.slice(start, _DECODE_BATCH_SIZE)
                yield [batch_slice["others"], decoder(batch_slice["ids"])]

    return _transform_column(df, {"ids": F.col("ids")}, kernel, {"text": "string"})


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, token count and round-trip check result."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    encoded = encode(docs, load_model(), verify=True)
    return encoded.withColumn("n_ids", F.zeroifnull(F.array_size("ids")).cast("long"))
