"""Spark expressions for bounded edit distance and a cheap lower-bound prefilter."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from sirenlake.llm.frames import let

MAX_EDITS = 30


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram toggles one bit.

    A single edit changes at most four bits.
    """

    def compute_parity(chars: Column) -> Column:
        def toggle_bit(acc: Column, position: Column) -> Column:
            bigram_hash = F.hash(F.get(chars, position - 1), F.get(chars, position))
            return acc.bitwiseXOR(
                F.call_function("shiftleft", _long_literal(1), bigram_hash)
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.size(chars)), _long_literal(0), toggle_bit
        )

    return let(F.split(text, ""), compute_parity)


def may_be_within_edits(parity_a: Column, parity_b: Column, max_edits: int) -> Column:
    """Prefilter on :func:`bigram_parity`: false only if the edit distance exceeds ``max_edits``."""
    return F.bit_count(parity_a.bitwiseXOR(parity_b)) <= 4 * max_edits


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"edits must be from 0 to {MAX_EDITS}")
    pair = F.struct(a.alias("a"), b.alias("b"))
    trimmed = let(let(pair, _strip_common_prefix), _strip_common_suffix)
    return let(trimmed, lambda texts: _banded_myers(texts["a"], texts["b"], max_edits))


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _common_affix_length(pair: Column, affix) -> Column:
    """Binary search for the common prefix (``F.left``) or suffix (``F.right``) length."""
    max_length = F.least(F.length(pair["a"]), F.length(pair["b"]))
    bits = F.sequence(F.length(F.bin(max_length)) - 1, F.lit(0))

    def try_extend(acc: Column, bit: Column) -> Column:
        length = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            affix(pair["a"], length) == affix(pair["b"], length), length
        ).otherwise(acc)

    return F.aggregate(bits, F.lit(0), try_extend)


def _strip_common_prefix(pair: Column) -> Column:
    return let(
        _common_affix_length(pair, F.left),
        lambda length: F.struct(
            *(F.substr(pair[side], length + 1).alias(side) for side in "ab")
        ),
    )


def _strip_common_suffix(pair: Column) -> Column:
    return let(
        _common_affix_length(pair, F.right),
        lambda length: F.struct(
            *(
                F.left(pair[side], F.length(pair[side]) - length).alias(side)
                for side in "ab"
            )
        ),
    )


def _banded_myers(a: Column, b: Column, max_edits: int) -> Column:
    """Check the edit distance bound with the banded Myers bit-vector algorithm (Hyyrö, 2003).

    Each step consumes one character of ``b``. Bit k represents diagonal k - ``max_edits``; ``up``
    and ``down`` are the positive and negative vertical delta vectors. The distance is tracked along
    the diagonal that ends in the last cell. It never decreases there, so the remaining steps are
    skipped once it exceeds ``max_edits``.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1

    def invert_in_band(bits: Column) -> Column:
        return F.bitwise_not(bits).bitwiseAND(band_mask)

    def make_state(
        up: Column, down: Column, distance: Column, position: Column
    ) -> Column:
        fields = {"up": up, "down": down, "distance": distance, "place": position}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def scan(pattern: Column) -> Column:
        def update_state(state: Column, diagonal_zero: Column) -> Column:
            h_pos = state["down"].bitwiseOR(
                invert_in_band(diagonal_zero.bitwiseOR(state["up"]))
            )
            h_neg = diagonal_zero.bitwiseAND(state["up"])
            shifted = F.shiftright(diagonal_zero, 1)
            return make_state(
                h_neg.bitwiseOR(invert_in_band(shifted.bitwiseOR(h_pos))),
                shifted.bitwiseAND(h_pos),
                state["distance"]
                + 1
                - F.getbit(diagonal_zero, pattern["excess"] + max_edits),
                state["place"] + 1,
            )

        def step(state: Column, char: Column) -> Column:
            def match_bit(bit: int) -> Column:
                a_char = F.get(pattern["chars"], state["place"] + (bit - max_edits))
                return F.when(a_char == char, _long_literal(1 << bit)).otherwise(
                    _long_literal(0)
                )

            def get_diagonal_zero(matches: Column) -> Column:
                carries = (matches.bitwiseAND(state["up"]) + state["up"]).bitwiseXOR(
                    state["up"]
                )
                return (
                    carries.bitwiseOR(matches)
                    .bitwiseOR(state["down"])
                    .bitwiseAND(band_mask)
                )

            matches = functools.reduce(
                operator.add, map(match_bit, range(2 * max_edits + 1))
            )
            updated = let(
                let(matches, get_diagonal_zero), lambda bits: update_state(state, bits)
            )
            return F.when(state["distance"] > max_edits, state).otherwise(updated)

        initial = make_state(
            _long_literal(band_mask - upper_mask),
            _long_literal(upper_mask),
            F.abs(pattern["excess"]),
            F.lit(0),
        )
        chars = F.slice(F.split(b, ""), 1, F.length(b))
        return F.aggregate(chars, initial, step)["distance"] <= max_edits

    length_diff = F.length(a) - F.length(b)
    return let(
        F.struct(F.split(a, "").alias("chars"), length_diff.alias("excess")), scan
    )
