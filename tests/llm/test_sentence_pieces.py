"""Tests for the transducer-based tokenizer against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from sirenlake.llm import sentence_pieces
from sirenlake.llm.character_rules import CharacterRules
from sirenlake.llm.tables import DOCUMENTS, read_table
from sirenlake.llm.transducer import PieceModel
from sirenlake.llm.word_cache import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    table,
)
from tests.support import rows

# Characters that normalizers compose, expand, fold, replace with spaces or delete.
NORMALIZATION_CHARS = (
    "Aeｶﬁ½Ａ™ﷺ\u0301\u0323\u0344\uff9e\u1100\u1161\u11a8\u00a8\u00a0\u3000\t\x01\x00"
)


def as_given(model):
    pass


def without_prefix(model):
    model.normalizer_spec.add_dummy_prefix = False


def unigram_without_bytes(model):
    """Convert to a unigram model with synthetic scores, no byte fallback and collapsed spaces."""
    rng = random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randrange(2**13, 2**17) / 2**13


def load_charsmap(name):
    model_bytes = sentencepiece.SentencePieceNormalizer(
        rule_name=name
    ).serialized_model_proto()
    return model_format.ModelProto.FromString(
        model_bytes
    ).normalizer_spec.precompiled_charsmap


def with_character_rules(model):
    model.normalizer_spec.precompiled_charsmap = load_charsmap("nmt_nfkc")


def unigram_with_character_rules(model):
    unigram_without_bytes(model)
    with_character_rules(model)


def variant(modify_model):
    model = model_format.ModelProto.FromString(
        read_tokenizer(sentence_pieces.MODEL_FILE)
    )
    modify_model(model)
    return model.SerializeToString()


@pytest.mark.parametrize("name", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_character_normalization_matches_sentencepiece(name):
    def use_charsmap_only(model):
        normalizer = model.normalizer_spec
        normalizer.precompiled_charsmap = load_charsmap(name)
        normalizer.add_dummy_prefix = normalizer.escape_whitespaces = False

    reference = sentencepiece.SentencePieceProcessor(
        model_proto=variant(use_charsmap_only)
    )
    rules = CharacterRules(load_charsmap(name))
    rng = random.Random(2)
    texts = [chr(code) for code in range(0x30000) if not 0xD800 <= code < 0xE000]
    texts += [
        "".join(rng.choices(NORMALIZATION_CHARS, k=rng.randrange(8)))
        for _ in range(5000)
    ]
    for batch in (texts, ["e", "\u0301", ""], ["\x01"], [""], []):
        normalized = rules.rewrite(pa.array(batch, pa.large_binary())).view(
            pa.large_string()
        )
        assert normalized.to_pylist() == [reference.normalize(text) for text in batch]


@pytest.mark.parametrize(
    "change",
    [
        as_given,
        without_prefix,
        unigram_without_bytes,
        with_character_rules,
        unigram_with_character_rules,
    ],
)
def test_encode_and_decode_match_sentencepiece(spark, change):
    model_bytes = variant(change)
    rng = random.Random(0)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    model = PieceModel.parse(model_bytes)
    pieces = [piece.replace("▁", " ") for piece in model.ids]
    fragments = [
        " ",
        "  ",
        " " * 19,
        "\n",
        "a",
        "aa",
        "=",
        "==",
        "é",
        "🦩",
        "𠜎",
        "the",
        "in",
        "g",
    ]
    texts = [
        "".join(rng.choices(vocab, k=12))
        for vocab in (pieces, fragments)
        for _ in range(600)
    ]
    texts += [
        "".join(rng.choices(f"{NORMALIZATION_CHARS} ", k=rng.randint(1, 8)))
        for _ in range(600)
    ]
    texts += EDGE_CASE_TEXTS[1:]
    if model.is_bpe:
        texts += [
            random_text(rng, 20_000, "bb"),
            random_text(rng, 5000).replace(" ", ""),
            "a▁b ▁ ▁▁",
        ]

    encoded = sentence_pieces.encode(documents(spark, texts), model)
    expected = reference.encode(texts)
    assert sorted(rows(encoded, "doc_id", "ids")) == list(enumerate(expected))
    decoded = sentence_pieces.decode(encoded, model)
    assert sorted(rows(decoded, "doc_id", "text")) == list(
        enumerate(reference.decode(expected))
    )
    assert_extra_columns_preserved(decoded, "ids")


def test_decode_handles_arbitrary_and_invalid_token_ids(spark):
    reference = sentencepiece.SentencePieceProcessor(model_proto=variant(as_given))
    rng = random.Random(1)
    valid = [[rng.randrange(300) for _ in range(rng.randint(1, 6))] for _ in range(500)]
    valid += [[1, 264, 2], [35, 264], [1, 2]]
    edge_cases = [None, [], [None, -1, 32000]]
    input_df = table(
        spark, list(enumerate(valid + edge_cases)), "n int, ids array<int>"
    )
    decoded = sentence_pieces.decode(input_df, sentence_pieces.load_model())
    expected = [*reference.decode(valid), None, "", reference.decode([0, 0, 0])]
    assert sorted(rows(decoded, "n", "text")) == list(enumerate(expected))


def test_encode_handles_null_and_empty_input_and_flags_lossy_round_trip(spark):
    model = sentence_pieces.load_model()
    encoded = sentence_pieces.encode(
        documents(spark, [None, "", "a▁a"]), model, verify=True
    )
    assert sorted(rows(encoded, "doc_id", "ids", "round_trip")) == [
        (0, None, True),
        (1, [], True),
        (2, [264, 264], False),
    ]
    assert sentence_pieces.encode(documents(spark, []), model).isEmpty()
    assert rows(
        sentence_pieces.encode(documents(spark, ["a"]).select("text"), model)
    ) == [([264],)]


def test_normalization_preserves_nulls_and_breaks_round_trip_for_changed_text(spark):
    model = PieceModel.parse(variant(with_character_rules))
    encoded = sentence_pieces.encode(
        documents(spark, [None, "", "a", "ａ"]), model, verify=True
    )
    assert sorted(rows(encoded, "doc_id", "ids", "round_trip")) == [
        (0, None, True),
        (1, [], True),
        (2, [264], True),
        (3, [264], False),
    ]


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span words"):
        PieceModel.parse(variant(lambda model: model.pieces.add(piece="of▁the")))


def test_job_encodes_sample_documents_losslessly(spark, sample_dir):
    reference = sentencepiece.SentencePieceProcessor(model_proto=variant(as_given))
    texts = sorted(rows(read_table(spark, sample_dir, DOCUMENTS), "doc_id", "text"))
    assert sorted(rows(sentence_pieces.document_pieces(spark, sample_dir))) == [
        (id, token_ids := reference.encode(text), True, len(token_ids))
        for id, text in texts
    ]
