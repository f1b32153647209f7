"""An array-backed SentencePiece vocabulary for matching pieces in text and decoding token ids."""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import to_binary_array, get_string_buffers

SPACE_MARK = "▁"

# Log probability penalty, in nats, for an out-of-vocabulary character relative to the rarest piece.
UNKNOWN_PENALTY = 10.0


class PieceVocabulary:
    """The pieces of one model, with their log probabilities and a byte-level trie."""

    def __init__(self, model: bytes):
        processor = self._processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = {
            i: processor.id_to_piece(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }

        self.unknown_id = processor.unk_id()
        byte_ids = [i for i in ids if processor.is_byte(i)]
        self.byte_ids = np.array(byte_ids, np.int32) if byte_ids else None
        scores = np.array([processor.get_score(i) for i in pieces])
        piece_log_probs = (
            scores if _is_unigram(processor) else _zipf_log_probabilities(scores)
        )
        self.log_probs = np.full(len(ids), piece_log_probs.min() - UNKNOWN_PENALTY)
        self.log_probs[list(pieces)] = piece_log_probs

        # joinable[a, b]: some piece has a character ending in byte a followed by one starting in b.
        self.joinable = np.zeros((256, 256), bool)
        for left, right in {
            pair for piece in pieces.values() for pair in pairwise(piece)
        }:
            self.joinable[left.encode()[-1], right.encode()[0]] = True

        self._arcs, self.piece_at = _build_trie(pieces)
        self._surfaces = pa.array([self._surface(i) for i in ids], pa.large_binary())
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._marks_space = np.array(
            [pieces.get(i, "").startswith(SPACE_MARK) for i in ids]
        )

    def __len__(self) -> int:
        return len(self.log_probs)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalization, which replaces spaces with `SPACE_MARK`."""
        return pa.array(map(self._processor.normalize, texts.to_pylist()), pa.string())

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte. State 0 means both the root and no match."""
        return self._arcs.get_indexer(states * 256 + next_bytes) + 1

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to bytes, stripping the leading space added by the model."""
        data, byte_offsets = get_string_buffers(self._surfaces.take(ids))
        decoded = to_binary_array(data, byte_offsets[row_offsets])
        strip_mask = np.diff(byte_offsets[row_offsets]) > 0
        first_nonempty = (
            np.searchsorted(
                byte_offsets, byte_offsets[row_offsets[:-1][strip_mask]], "right"
            )
            - 1
        )
        strip_mask[strip_mask] = (
            self._adds_space & self._marks_space[ids[first_nonempty]]
        )
        return pc.if_else(
            strip_mask, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )

    def _surface(self, piece_id: int) -> bytes:
        processor = self._processor
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> PieceVocabulary:
    """Load the vocabulary, cached per process so that successive tasks can reuse it."""
    return PieceVocabulary(model)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Return whether this is a unigram model, whose scores are log probabilities.

    Only unigram models support n-best encoding.
    """
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _zipf_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Assign log probabilities using Zipf's law, since BPE scores only rank the pieces."""
    weights = np.empty(len(scores))
    weights[np.argsort(-scores, kind="stable")] = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


def _build_trie(pieces: dict[int, str]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte-level trie and return its arcs and each state's piece id (-1 if none).

    Arcs are encoded as state * 256 + byte, and arc n leads to state n + 1.
    """
    arcs: dict[int, int] = {}
    terminal_states = []
    for piece in pieces.values():
        state = 0
        for byte in piece.encode():
            state = arcs.setdefault(state * 256 + byte, len(arcs) + 1)
        terminal_states.append(state)
    state_to_piece = np.full(len(arcs) + 1, -1, np.int32)
    state_to_piece[terminal_states] = list(pieces)
    return pd.Index(np.fromiter(arcs, np.int64)), state_to_piece
