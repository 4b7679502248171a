"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

Three transducers are compiled from the model and composed lazily with each input:

- the *normaliser* applies the character map, escapes spaces and adds the dummy prefix;
- the *lexicon* is a trie that emits a piece and returns to its root, with a byte fallback arc for
  out-of-vocabulary characters;
- the *grammar* assigns a weight to each piece, given the previous piece.

The encoding is the shortest path in the tropical semiring (min, +). For a unigram model, a piece's
weight is its negated score. BPE scores are merge ranks, so summing them is meaningless. However, a
sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own text
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The BPE grammar
therefore gives all other pairs infinite weight, and the only finite path yields the standard ids.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, filterfalse, pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from orderlens.llm.piece_normaliser import SPACE, Normaliser
from orderlens.llm.words import run_offsets

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
# Size limits for the caches of encoded segments and transition weights.
CACHE_ENTRIES = 400_000
MAX_CACHED_SEGMENT_LENGTH = 48

_NUM_CODE_POINTS = 0x110000
_NO_PIECE = -1


@dataclass(frozen=True)
class PieceModel:
    """A parsed ``.model`` file. `surfaces` holds the bytes that each id decodes to."""

    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    rewrites: dict[str, str]
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialised ``.model`` file, raising ValueError if it uses unsupported features."""
    model = ModelProto.FromString(content)
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    type_by_id = [piece.type for piece in model.pieces]
    features = {
        "word or character pieces": trainer.model_type
        in (TrainerSpec.WORD, TrainerSpec.CHAR),
        "a character map for decoding": model.denormalizer_spec.precompiled_charsmap,
        "unescaped spaces": not normaliser.escape_whitespaces,
        "spaces as suffixes": trainer.treat_whitespace_as_suffix,
        "user-defined or unused pieces": {piece_types.USER_DEFINED, piece_types.UNUSED}
        & set(type_by_id),
    }
    if unsupported := [name for name, is_used in features.items() if is_used]:
        raise ValueError(f"Models with {' or '.join(unsupported)} are not supported")

    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = [b""] * len(type_by_id)
    for index, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            ids[piece.piece], scores[piece.piece] = index, piece.score
            surfaces[index] = piece.piece.encode()
        elif piece.type == piece_types.BYTE:
            byte = int(piece.piece.strip("<>"), 16)
            byte_ids[byte], surfaces[index] = index, bytes([byte])
        elif piece.type == piece_types.UNKNOWN:
            surfaces[index] = trainer.unk_surface.encode()
    has_map = bool(normaliser.precompiled_charsmap)
    return PieceModel(
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        adds_prefix=normaliser.add_dummy_prefix,
        squeezes_spaces=normaliser.remove_extra_whitespaces,
        rewrites=(
            dict(SentencePieceNormalizer(model_proto=content).decompile())
            if has_map
            else {}
        ),
        ids=ids,
        scores=scores,
        byte_ids=byte_ids,
        unknown_id=type_by_id.index(piece_types.UNKNOWN),
        surfaces=surfaces,
    )


class PieceTrie:
    """A trie of the pieces, stored as a transition table from (state, character) to next state.

    An arc's label is a piece id, or the vocabulary size plus a fallback character's code point.
    """

    def __init__(self, model: PieceModel):
        prefixes = sorted(
            {piece[:end] for piece in model.ids for end in range(1, len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(["", *prefixes])}
        self._transitions = pd.Index(
            [states[text[:-1]] << 21 | ord(text[-1]) for text in prefixes]
        )
        self._emits = np.array([model.ids.get(prefix, _NO_PIECE) for prefix in states])
        self._first_fallback = len(model.surfaces)

    def compose(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and label of every arc over the input, shortest arcs first."""
        start = np.flatnonzero(codes < _NUM_CODE_POINTS)
        state, arcs = np.zeros(len(start), np.int64), []
        while len(start):
            code = codes[start + len(arcs)]
            state = self._transitions.get_indexer(state << 21 | code) + 1
            label = self._emits[state]
            if not arcs:
                label = np.where(label == _NO_PIECE, self._first_fallback + code, label)
            emitting = np.flatnonzero(label != _NO_PIECE)
            active = np.flatnonzero(state)
            arcs.append(
                (start[emitting], start[emitting] + len(arcs) + 1, label[emitting])
            )
            start, state = start[active], state[active]
        return tuple(map(np.concatenate, zip(*arcs)))


class TransitionWeights(dict):
    """A cache of lazily computed weights for (previous label, label) pairs."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self._model = model
        self._unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY

    def weights(self, prev_label: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return the transition weights for a batch of label pairs."""
        pairs = (prev_label << 32 | label).tolist()
        return np.fromiter(map(self.__getitem__, pairs), float, len(pairs))

    def __missing__(self, pair: int) -> float:
        pieces = [
            self._text(label) for label in divmod(pair, 1 << 32) if label != _NO_PIECE
        ]
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        if self._model.is_bpe:
            self[pair] = 0.0 if self._merged("".join(pieces)) == pieces else math.inf
        else:
            self[pair] = -self._model.scores.get(pieces[-1], self._unknown_score)
        return self[pair]

    def _text(self, label: int) -> str:
        surfaces = self._model.surfaces
        return (
            surfaces[label].decode()
            if label < len(surfaces)
            else chr(label - len(surfaces))
        )

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to the text of a piece pair, highest score first, leftmost on ties."""
        symbols = list(text)
        get_score = self._model.scores.get
        while scores := [
            get_score(left + right, -math.inf) for left, right in pairwise(symbols)
        ]:
            best_score = max(scores)
            if best_score == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols


class PieceTransducer:
    """Encodes texts as the ids of a unigram or BPE model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normaliser = Normaliser(
            model.rewrites, model.adds_prefix, model.squeezes_spaces
        )
        self._lexicon = PieceTrie(model)
        self._grammar = TransitionWeights(model)
        self._segments = _build_segment_pattern(model.ids)
        self._solved: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the piece ids for each text, encoding each distinct segment only once."""
        cache = self._solved
        if len(cache) >= CACHE_ENTRIES:
            cache.clear()
        segmented = [
            self._segments.findall(self._normaliser.normalise(text)) for text in texts
        ]
        if uncached := list(
            set(filterfalse(cache.__contains__, chain.from_iterable(segmented)))
        ):
            cache.update(
                zip(uncached, self._packed_ids(*self._shortest_paths(uncached)))
            )
        paths = [b"".join(map(cache.__getitem__, segments)) for segments in segmented]
        for segment in uncached:
            if len(segment) > MAX_CACHED_SEGMENT_LENGTH:
                del cache[segment]
        return [
            self._one_unknown_per_run(np.frombuffer(path, np.int32)) for path in paths
        ]

    def _shortest_paths(self, segments: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shortest-path labels of all segments and each path's end offset.

        A state is an input position plus the last label. One state per position is enough: unigram
        weights ignore that label, and a BPE grammar lets only one path reach each position. Arcs
        are relaxed by end position, which is a topological order, vectorised across segments.
        """
        lengths = np.fromiter(map(len, segments), np.int64)
        codes = np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        start, end, label = self._lexicon.compose(
            np.insert(codes, lengths.cumsum(), _NUM_CODE_POINTS)
        )

        offsets = run_offsets(lengths + 1).astype(np.min_scalar_type(lengths.max()))
        distance = np.where(offsets == 0, 0.0, np.inf)
        last_label = np.full(len(offsets), _NO_PIECE)
        predecessor = np.zeros(len(offsets), np.int64)
        order = np.argsort(offsets[end], kind="stable")
        start = start[order]
        end = end[order]
        label = label[order]
        for low, high in pairwise(np.bincount(offsets[end]).cumsum().tolist()):
            sources = start[low:high]
            targets = end[low:high]
            labels = label[low:high]
            costs = distance[sources] + self._grammar.weights(
                last_label[sources], labels
            )
            np.minimum.at(distance, targets, costs)
            (best,) = (costs == distance[targets]).nonzero()
            last_label[targets[best]], predecessor[targets[best]] = (
                labels[best],
                sources[best],
            )

        is_on_path = np.zeros(len(offsets), bool)
        state = final_states = np.cumsum(lengths + 1) - 1
        while len(state):
            is_on_path[state] = True
            state = predecessor[state]
            state = state[offsets[state] > 0]
        return last_label[is_on_path], is_on_path.cumsum()[final_states]

    def _packed_ids(self, labels: np.ndarray, path_ends: np.ndarray) -> list[bytes]:
        """Pack each path as int32 ids, expanding fallback characters to UTF-8 byte ids."""
        model = self._model
        codes = labels - len(self._model.surfaces)
        fallback_bytes = [chr(code).encode() for code in codes[codes >= 0]]
        widths = np.ones(len(labels), np.int64)
        widths[codes >= 0] = list(map(len, fallback_bytes))
        ids = np.repeat(labels, widths).astype(np.int32)
        byte_ids = [
            model.byte_ids.get(byte, model.unknown_id)
            for byte in b"".join(fallback_bytes)
        ]
        ids[ids >= len(model.surfaces)] = byte_ids
        packed = ids.tobytes()
        end_offsets = ids.itemsize * widths.cumsum()[path_ends - 1]
        return [packed[low:high] for low, high in pairwise([0, *end_offsets.tolist()])]

    def _one_unknown_per_run(self, ids: np.ndarray) -> np.ndarray:
        if self._model.byte_ids:
            return ids
        return ids[
            (ids != self._model.unknown_id) | (np.diff(ids, prepend=_NO_PIECE) != 0)
        ]


def _build_segment_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that splits normalised text into segments that can be encoded independently.

    Characters that share a piece form an alphabet, such as Latin letters or punctuation. A segment
    is a run of spaces followed by a run from one alphabet, so no piece can span two segments.
    """
    alphabets: list[set[str]] = []
    for stem in {piece.lstrip(SPACE) for piece in pieces}:
        if SPACE in stem:
            return re.compile(".+", re.DOTALL)
        if len(stem) > 1 and not any(
            alphabet.issuperset(stem) for alphabet in alphabets
        ):
            merged = set(stem).union(
                *(chars for chars in alphabets if not chars.isdisjoint(stem))
            )
            alphabets = [
                merged,
                *(chars for chars in alphabets if chars.isdisjoint(stem)),
            ]
    run_patterns = sorted(
        f"[{re.escape(''.join(sorted(alphabet)))}]+" for alphabet in alphabets
    )
    return re.compile(f"{SPACE}*(?:{'|'.join([*run_patterns, '.'])})", re.DOTALL)
