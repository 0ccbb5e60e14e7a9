"""A SentencePiece model as weighted finite-state transducers: normalizer, lexicon with byte fallback, merge filter.

Weights are in the tropical semiring: they are summed along a path, the minimum sum is best, and an infinite weight
disallows the path. A text's encoding is the output of the shortest path through its composition with all three.
"""

import math
import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemap.llm.piece_model import BPE, BYTE, NORMAL, UNKNOWN, PieceModel

SPACE = "▁"

# Added to the maximum piece weight to get the weight of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0

# Score bonus for a user-defined symbol in a unigram model, per byte after the first.
_SYMBOL_BONUS = 0.1

_MAX_CACHED_ARCS = 400_000

# (input text, weight, output ids)
Arc = tuple[str, float, tuple[int, ...]]


def _compile_symbol_pattern(symbols: Iterable[str]) -> re.Pattern:
    """Compile a regex that tries the UTF-8 encoded ``symbols`` in order. It never matches if there are none."""
    return re.compile(
        b"|".join(re.escape(symbol.encode()) for symbol in symbols) or b"(?!)"
    )


class Normaliser:
    """Normalizes text with a cascade of unweighted deterministic transducers, so each input has exactly one output.

    The first is the model's character map, which leaves user-defined symbols unchanged; the rest are regex
    rewrite rules for spaces.
    """

    def __init__(self, model: PieceModel):
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(model.character_map[4:trie_end], "<u4").tolist()
        self._outputs = model.character_map[trie_end:]
        self._symbol = _compile_symbol_pattern(model.symbols)
        self._rules = (
            [("  +", " "), (f"^ |[ {SPACE}]+$", "")] if model.squeezes_spaces else []
        )
        self._rules += [("(?s)^(.)", r" \1")] if model.adds_leading_space else []

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._units:
            texts = pa.array(
                [self._mapped(text.encode()) for text in texts.to_pylist()],
                pa.large_string(),
            )
        for pattern, replacement in self._rules:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return pc.replace_substring(texts.cast(pa.large_string()), " ", SPACE)

    def _mapped(self, text: bytes) -> bytes:
        """Apply the character map, a byte-level double-array trie, using leftmost-longest matching."""
        units = self._units
        normalized = bytearray()
        start = 0

        def get_child_base(state: int) -> int:
            return state ^ (units[state] >> 10 << (units[state] >> 6 & 8))

        root = get_child_base(0)
        while start < len(text):
            if symbol_match := self._symbol.match(text, start):
                normalized += symbol_match[0]
                start = symbol_match.end()
                continue
            base = root
            end = start + 1
            output = text[start : start + 1]
            for position in range(start, len(text)):
                state = base ^ text[position]
                if units[state] & 0x800000FF != text[position]:
                    break
                base = get_child_base(state)
                if units[state] & 0x100:
                    output_start = units[base] & 0x7FFFFFFF
                    end = position + 1
                    output = self._outputs[
                        output_start : self._outputs.index(0, output_start)
                    ]
            normalized += output
            start = end
        return bytes(normalized)


class MergeFilter(dict):
    """An acceptor whose state is the previous piece: ``self[previous, piece]`` is 0 or infinity, computed lazily.

    BPE scores are merge priorities, so summing them is meaningless. However, a piece sequence is a valid BPE encoding
    if and only if each adjacent pair is the BPE encoding of its own text (Berglund and van der Merwe, 2023).
    Composed with this filter, the lexicon therefore has one finite-weight path per text: its BPE encoding.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores = scores
        steps_by_piece = {piece: self._merge(piece) for piece in scores}
        self._steps = {
            piece: steps
            for piece, steps in steps_by_piece.items()
            if steps[-1][1] == piece
        }

    def reaches(self, piece: str) -> bool:
        return piece in self._steps

    def __missing__(self, pair: tuple[str, str]) -> float:
        if len(self) >= _MAX_CACHED_ARCS:
            self.clear()
        weight = self[pair] = (
            math.inf if pair[0] and self._merges_across(*pair) else 0.0
        )
        return weight

    def _merge(self, text: str) -> list[tuple[float, str, str]]:
        """Run BPE on ``text``, recording (score, first symbol, last symbol) before each merge and at the end."""
        symbols, steps = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]

    def _merges_across(self, left: str, right: str) -> bool:
        """Check if BPE merges across the boundary by replaying both pieces' merges by score, leftmost first on ties."""
        left_steps, right_steps = (
            iter(self._steps.get(piece) or self._merge(piece))
            for piece in (left, right)
        )
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return True
            if left_score == right_score == -math.inf:
                return False
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_steps)
            else:
                right_score, right_symbol, _ = next(right_steps)


class Lexicon:
    """A transducer from pieces to ids. Arc weights are the negated score in a unigram model and 1 in a BPE model.

    A state is the longest input suffix that is a prefix of a piece, and lists its incoming arcs. An out-of-vocabulary
    character gets a fallback arc, which emits its UTF-8 byte pieces or else the unknown piece. User-defined symbols
    are very low-weight arcs in a unigram model; in a BPE model every path must use their leftmost-longest matches.
    """

    def __init__(self, model: PieceModel):
        piece_ids = {
            piece.text: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._filter = MergeFilter(scores if model.kind == BPE else {})
        if model.kind == BPE:
            arcs = {
                text: (text, 1.0, (piece_ids[text],))
                for text in scores
                if self._filter.reaches(text)
            }
        else:
            arcs = {
                text: (text, -score, (piece_ids[text],))
                for text, score in scores.items()
            }
            arcs |= {
                text: (
                    text,
                    _SYMBOL_BONUS * (1 - len(text.encode())),
                    (piece_ids[text],),
                )
                for text in model.symbols
            }
        self._forced = {
            text: piece_ids[text] for text in model.symbols if model.kind == BPE
        }
        self._arcs: dict[str, list[Arc]] = {
            state: [
                arcs[state[start:]]
                for start in range(len(state))
                if state[start:] in arcs
            ]
            for state in {
                text[:length] for text in arcs for length in range(len(text) + 1)
            }
        }
        self._characters = {text for text in arcs if len(text) == 1}
        self._bytes = {
            int(piece.text[3:5], 16): piece_ids[piece.text]
            for piece in model.pieces
            if piece.kind == BYTE
        }
        self._unknown = ([piece.kind for piece in model.pieces].index(UNKNOWN),)
        self._fallback_weight = (
            max(weight for _, weight, _ in arcs.values()) + _UNKNOWN_PENALTY
        )
        self._spans_words = (
            any(SPACE in text.lstrip(SPACE) for text in arcs) or SPACE not in arcs
        )
        # Without byte fallback, adjacent unknown characters share a piece, so no character is guaranteed standalone.
        multichar_lead_bytes = {
            character.encode()[0]
            for text in arcs
            if len(text) > 1
            for character in text
        }
        self._lone_leads = bytes(
            bool(self._bytes) and byte not in multichar_lead_bytes and byte >> 6 != 2
            for byte in range(256)
        )

    def sure_borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions in normalized UTF-8 that no arc crosses, which split it into independent segments.

        These are the text ``offsets``, word starts, and the boundaries of forced symbols and of characters that never
        occur in a multi-character piece, such as line breaks.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            first, second, third = SPACE.encode()
            space_starts = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_starts] = True
            is_boundary[space_starts + 3] = False
        standalone_starts = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._lone_leads), bool)
        )
        is_boundary[standalone_starts] = is_boundary[
            standalone_starts[data[standalone_starts] < 0x80] + 1
        ] = True
        if self._forced:
            pattern = _compile_symbol_pattern(self._forced)
            buffer = data.tobytes()
            for start, end in (
                match.span()
                for bounds in pairwise(offsets)
                for match in pattern.finditer(buffer, *bounds)
            ):
                is_boundary[start:end] = False
                is_boundary[start] = is_boundary[end] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def shortest_paths(self, inputs: Iterable[str]) -> pa.ListArray:
        """Return the piece ids on the shortest path for each normalized input, breaking ties by longest last piece.

        The lattice is acyclic and built one input position at a time, storing the lexicon state, shortest distance
        and best arc. Entries for the prefix shared with the previous input are reused, so sort the inputs for speed.
        """
        incoming_arcs = self._arcs
        known_chars = self._characters
        merge_filter = self._filter
        lattice = [("", 0.0, "", ())]
        prev_text = ""
        ids = []
        offsets = [0]
        for text in inputs:
            if text in self._forced:
                ids.append(self._forced[text])
                offsets.append(len(ids))
                continue
            prefix_length = 0
            for current_char, prev_char in zip(text, prev_text):
                if current_char != prev_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            state, prev_text = lattice[-1][0], text
            for character in text[prefix_length:]:
                state += character
                while state not in incoming_arcs:
                    state = state[1:]
                arcs = (
                    incoming_arcs[state]
                    if character in known_chars
                    else [*incoming_arcs[state], self._fallback(character)]
                )
                min_distance = math.inf
                for piece, weight, output_ids in arcs:
                    _, distance, prev_piece, _ = lattice[-len(piece)]
                    distance += weight
                    if (
                        distance < min_distance
                        and distance + merge_filter[prev_piece, piece] < min_distance
                    ):
                        min_distance = distance
                        best_entry = (state, distance, piece, output_ids)
                lattice.append(best_entry)
            ids += self._output(lattice)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _fallback(self, character: str) -> Arc:
        output_ids = (
            tuple(self._bytes[byte] for byte in character.encode())
            if self._bytes
            else self._unknown
        )
        return character, self._fallback_weight, output_ids

    def _output(self, lattice: list[tuple]) -> list[int]:
        """Backtrack to get the best path's ids, collapsing consecutive unknown characters into one unknown piece."""
        reversed_ids = []
        position = len(lattice) - 1
        next_ids = None
        while position:
            _, _, piece, output_ids = lattice[position]
            if not output_ids == next_ids == self._unknown:
                reversed_ids += output_ids[::-1]
            position = position - len(piece)
            next_ids = output_ids
        return reversed_ids[::-1]
