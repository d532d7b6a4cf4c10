"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

Three transducers are composed lazily. The *normalizer* rewrites spaces. The *lexicon* is the closure
of a trie of the pieces, with byte-fallback arcs for out-of-vocabulary characters. The *grammar*
weights each piece given the previous one. In the tropical semiring, weights add along a path and
the minimum is selected, so a text's encoding is the shortest path through its composition with all
three. The normalizer's character rules are deterministic, so they are applied in preprocessing.

In a unigram model, a piece's weight is its negated score. BPE scores are merge ranks and cannot be
meaningfully summed. However, a sequence is a valid BPE output if and only if every adjacent pair is
the BPE output for its own text (Berglund and van der Merwe, 2023), so the BPE grammar rejects all
other pairs.
"""

import functools
import hashlib
import math
from array import array
from dataclasses import dataclass

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"

# (piece, length in characters, output ids)
Arc = tuple[str, int, tuple[int, ...]]

_PieceProto = model_format.ModelProto.SentencePiece
_PAIR_CACHE_SIZE = 1 << 18
_ARC_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """The parts of a SentencePiece model needed for encoding and decoding.

    ``ids`` and ``scores`` cover the normal pieces. ``surfaces`` maps each id to its decoded bytes,
    and ``byte_ids`` maps each byte to its id if the model has byte fallback. ``character_rules`` is
    the precompiled character map, which is empty if there are no rules.
    """

    digest: bytes
    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    character_rules: bytes

    def __hash__(self) -> int:
        return hash(self.digest)

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE or unigram model, raising ``ValueError`` if it uses unsupported features."""
        model = model_format.ModelProto.FromString(content)
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        pieces = list(model.pieces)
        ids = {
            p.piece: piece_id
            for piece_id, p in enumerate(pieces)
            if p.type == _PieceProto.NORMAL
        }
        unsupported = {
            "its kind": trainer_spec.model_type
            not in (trainer_spec.BPE, trainer_spec.UNIGRAM),
            "rules for decoded text": bool(
                model.denormalizer_spec.precompiled_charsmap
            ),
            "unescaped spaces": not normalizer_spec.escape_whitespaces,
            "trailing space marks": trainer_spec.treat_whitespace_as_suffix,
            "pieces that span words": any(
                SPACE in piece.lstrip(SPACE) for piece in ids
            ),
            "user-defined pieces": any(
                p.type == _PieceProto.USER_DEFINED for p in pieces
            ),
            "unused pieces": any(p.type == _PieceProto.UNUSED for p in pieces),
        }
        if reasons := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"this model is not supported because of {' and '.join(reasons)}"
            )

        def decode_piece(piece) -> bytes:
            if piece.type == _PieceProto.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            special = {
                _PieceProto.CONTROL: "",
                _PieceProto.UNKNOWN: trainer_spec.unk_surface,
            }
            return special.get(piece.type, piece.piece.replace(SPACE, " ")).encode()

        surfaces = list(map(decode_piece, pieces))
        byte_ids = [
            piece_id for piece_id, p in enumerate(pieces) if p.type == _PieceProto.BYTE
        ]
        return cls(
            digest=hashlib.sha256(content).digest(),
            ids=ids,
            scores={piece: pieces[piece_id].score for piece, piece_id in ids.items()},
            surfaces=surfaces,
            byte_ids=sorted(byte_ids, key=surfaces.__getitem__),
            unknown_id=next(
                i for i, p in enumerate(pieces) if p.type == _PieceProto.UNKNOWN
            ),
            is_bpe=trainer_spec.model_type == trainer_spec.BPE,
            adds_prefix=normalizer_spec.add_dummy_prefix,
            squeezes_spaces=normalizer_spec.remove_extra_whitespaces,
            character_rules=normalizer_spec.precompiled_charsmap,
        )


class Transducer:
    """The composed transducer. A state is the longest input suffix that is a prefix of a piece."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._trie = {
            piece[:end]
            for piece in (SPACE, *model.ids)
            for end in range(len(piece) + 1)
        }
        self._arcs = functools.lru_cache(_ARC_CACHE_SIZE)(self._expand)
        self._history = functools.lru_cache(_ARC_CACHE_SIZE)(self._merge_history)
        self._weight = functools.lru_cache(_PAIR_CACHE_SIZE)(
            self._bpe_weight if model.is_bpe else self._unigram_weight
        )
        self._fallback_weight = 10 - min(model.scores.values())

    def separable_pairs(self) -> np.ndarray:
        """Return a mask of the byte pairs that every path splits, indexed by their 16-bit value.

        A pair is separable if its second byte is ASCII and never follows the first in any piece.
        """
        separable = np.zeros((256, 256), bool)
        separable[:, :128] = True
        for piece in (SPACE * 2, *self._model.ids):
            for a, b in zip(piece, piece[1:].replace(SPACE, " ")):
                for variant in (a, a.replace(SPACE, " ")):
                    separable[variant.encode()[-1], b.encode()[0]] = False
        return separable.ravel()

    def _expand(self, state: str, char: str) -> tuple[str, tuple[Arc, ...]]:
        """Return the next state and its incoming arcs (none if the normalizer drops ``char``)."""
        if char == " " and self._model.squeezes_spaces and state.endswith(SPACE):
            return state, ()
        text = state + char.replace(" ", SPACE)
        suffixes = [
            text[start:] for start in range(len(text) + 1) if text[start:] in self._trie
        ]
        ids = self._model.ids
        byte_ids = self._model.byte_ids
        arcs = [
            (piece, len(piece), (ids[piece],)) for piece in suffixes if piece in ids
        ]
        if text[-1] not in ids:
            fallback_ids = [byte_ids[byte] for byte in text[-1].encode() if byte_ids]
            arcs.append((text[-1], 1, tuple(fallback_ids or [self._model.unknown_id])))
        return suffixes[0], tuple(arcs)

    def _unigram_weight(self, prev_piece: str, piece: str) -> float:
        return -self._model.scores.get(piece, -self._fallback_weight)

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a single piece and return its merge history.

        Records (best merge score, first symbol, last symbol) before each merge and at the end.
        """
        scores = self._model.scores
        symbols = list(piece)
        history = []
        while True:
            merge_scores = [
                scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(merge_scores, default=-math.inf)
            history.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return history
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _bpe_weight(self, prev_piece: str, piece: str) -> float:
        """Return 1, or inf if BPE never builds the piece or first merges across its left boundary."""
        if self._history(piece)[-1][1] != piece:
            return math.inf
        if not prev_piece:
            return 1.0
        left_history = iter(self._history(prev_piece))
        right_history = iter(self._history(piece))
        (left_score, _, last), (right_score, first, _) = next(left_history), next(
            right_history
        )
        while True:
            boundary_score = self._model.scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return math.inf
            if left_score == right_score == -math.inf:
                return 1.0
            if left_score >= right_score:
                left_score, _, last = next(left_history)
            else:
                right_score, first, _ = next(right_history)

    def shortest_paths(self, words: list[str]) -> list[list[int]]:
        """Return each word's shortest-path ids, reusing the prefix shared with the previous word.

        The composition is acyclic, so one best path per position is enough: unigram weights ignore
        the previous piece, and under the BPE grammar only one path reaches each position.
        """
        get_arcs, get_weight = self._arcs, self._weight
        # Per input character: the state and the number of positions in the normalized text so far.
        states, positions = [""], array("q", [1])
        # Per position: the total weight and last arc of the shortest path to it.
        path_weights = array("d", [0])
        last_arcs = [("", 0, ())]
        prev_word, results = "", []
        for word in words:
            prefix_length = 0
            for a, b in zip(prev_word, word):
                if a != b:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], positions[prefix_length + 1 :]
            del path_weights[positions[-1] :], last_arcs[positions[-1] :]
            for char in word[prefix_length:]:
                state, arcs = get_arcs(states[-1], char)
                min_weight, best_arc = math.inf, None
                for arc in arcs:
                    piece, length, _ = arc
                    weight = path_weights[-length] + get_weight(
                        last_arcs[-length][0], piece
                    )
                    if weight < min_weight:
                        min_weight, best_arc = weight, arc
                if best_arc:
                    path_weights.append(min_weight)
                    last_arcs.append(best_arc)
                states.append(state)
                positions.append(len(path_weights))
            results.append(_outputs(last_arcs))
            prev_word = word
        return results


def _outputs(last_arcs: list[Arc]) -> list[int]:
    reversed_ids, position = [], len(last_arcs) - 1
    while position:
        _, length, output_ids = last_arcs[position]
        reversed_ids += output_ids[::-1]
        position -= length
    return reversed_ids[::-1]
