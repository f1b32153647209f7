"""The segmentation lattice for a block of texts.

Texts are split into *chunks* (roughly words) at boundaries that no piece can span. Every path
passes through these boundaries, so a text's lattice is the concatenation of its chunks' lattices,
and each distinct chunk is computed only once. A node is a character position in a distinct chunk,
and an edge is a piece that starts at that position.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    lengths_to_offsets,
    get_string_buffers,
    mix64,
    concat_ranges,
)
from holdfast.llm.pieces import PieceVocabulary
from holdfast.llm.words import run_start_mask, split_texts, is_first_byte

_CHUNK_END = 0
_LONGEST_CHARACTER = 4


class Lattice:
    """A lattice of all segmentations of normalized `texts`.

    A path's probability is proportional to the product of its piece probabilities raised to the
    power `alpha`. `log_probs` holds each edge's log probability given its source node, so a path's
    log probability is the sum over its edges. The outgoing edges of node n range from
    `first_edges[n]` to `first_edges[n + 1]` (exclusive).
    """

    def __init__(self, pieces: PieceVocabulary, texts: pa.Array, alpha: float):
        self._pieces = pieces
        data, self._text_bounds = get_string_buffers(texts)
        is_chunk_start = is_first_byte(data)
        is_chunk_start[1:] &= ~pieces.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        self._chunks = split_texts(texts, is_chunk_start)
        self._data, chunk_offsets = get_string_buffers(self._chunks.vocabulary)
        self._chunk_places = chunk_offsets[self._chunks.codes]
        self._chunk_bounds = lengths_to_offsets(
            np.diff(chunk_offsets)[self._chunks.codes]
        )

        # Number nodes from 1 by the bytes remaining in their chunk, so edges point to lower ids.
        remaining_bytes = np.repeat(
            chunk_offsets[1:], np.diff(chunk_offsets)
        ) - np.arange(len(self._data))
        positions = np.flatnonzero(is_first_byte(self._data))
        sort_keys = remaining_bytes[positions].astype(
            np.min_scalar_type(remaining_bytes.max(initial=0))
        )
        positions = self._node_places = positions[np.argsort(sort_keys, kind="stable")]
        self._node_at = np.zeros(len(self._data) + 1, np.int32)
        self._node_at[positions] = np.arange(1, len(positions) + 1)
        self._find_edges(positions, remaining_bytes[positions])
        self._weigh_edges(remaining_bytes[positions], alpha * pieces.log_probs)

    def siblings(self, edge: int) -> np.ndarray:
        """Return all edges with the same source node as `edge`."""
        next_node = np.searchsorted(self.first_edges, edge, "right")
        return np.arange(self.first_edges[next_node - 1], self.first_edges[next_node])

    def complete(
        self, prefixes: list[np.ndarray], seeds: np.ndarray
    ) -> list[np.ndarray]:
        """Extend each prefix path to the end of its text, sampling edges by their probability.

        Each random draw depends only on the text's seed and the position within that text.
        """
        prefix_lengths = np.array(
            [self.lengths[prefix].sum() for prefix in prefixes], np.int64
        )
        text_indices = self._chunks.owners
        text_starts = self._text_bounds[:-1]
        chunk_starts = self._chunk_bounds[:-1]
        chunk_ends = self._chunk_bounds[1:]
        positions = np.maximum(
            chunk_starts, (text_starts + prefix_lengths)[text_indices]
        )
        is_incomplete = positions < chunk_ends
        nodes = self._node_at[
            (self._chunk_places + positions - chunk_starts)[is_incomplete]
        ]
        salts = (seeds - text_starts)[text_indices[is_incomplete]]
        positions = positions[is_incomplete]

        sampled_edges = np.full(self._text_bounds[-1], -1, np.int32)
        while len(nodes):
            edges = self._draw(nodes, mix64((salts + positions).view(np.uint64)))
            sampled_edges[positions] = edges
            nodes = self._targets[edges]
            active = np.flatnonzero(nodes != _CHUNK_END)
            positions = (positions + self.lengths[edges])[active]
            nodes, salts = nodes[active], salts[active]
        edge_starts = np.flatnonzero(sampled_edges >= 0)
        suffixes = np.split(
            sampled_edges[edge_starts],
            np.searchsorted(edge_starts, self._text_bounds[1:-1]),
        )
        return [np.concatenate(parts) for parts in zip(prefixes, suffixes, strict=True)]

    def ids(
        self, edges: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert paths to token ids and offsets. Unknown characters use byte fallback if enabled."""
        token_ids = self._edge_pieces[edges]
        unknown_indices = np.flatnonzero(token_ids == self._pieces.unknown_id)
        if self._pieces.byte_ids is None:
            return token_ids, offsets
        nodes = np.searchsorted(self.first_edges, edges[unknown_indices], "right") - 1
        positions = self._node_places[nodes - 1]
        continuation_counts = self.lengths[edges[unknown_indices]] - 1
        token_ids[unknown_indices] = self._pieces.byte_ids[self._data[positions]]
        continuation_ids = self._pieces.byte_ids[
            self._data[concat_ranges(positions + 1, continuation_counts)]
        ]
        insert_after = np.repeat(unknown_indices, continuation_counts)
        return np.insert(
            token_ids, insert_after + 1, continuation_ids
        ), offsets + np.searchsorted(insert_after, offsets)

    def _find_edges(self, positions: np.ndarray, remaining_bytes: np.ndarray) -> None:
        """Traverse the trie from all nodes at once, storing each node's edges longest first."""
        first_bytes = self._data[positions]
        char_widths = 1 + sum(
            (first_bytes >= threshold).astype(np.int16)
            for threshold in (0xC0, 0xE0, 0xF0)
        )
        single_char_ids = np.full(len(positions), self._pieces.unknown_id, np.int32)
        edge_counts = np.ones(len(positions), np.int64)
        multi_char_matches = []
        nodes = np.arange(len(positions))
        states = np.zeros(len(positions), np.int64)
        length = 0
        while len(nodes):
            states = self._pieces.advance(states, self._data[length:][positions[nodes]])
            length += 1
            piece_ids = self._pieces.piece_at[states]
            match_indices = np.flatnonzero(piece_ids >= 0)
            source_nodes = nodes[match_indices]
            piece_ids = piece_ids[match_indices]
            if length <= _LONGEST_CHARACTER:
                is_single_char = char_widths[source_nodes] == length
                single_char_ids[source_nodes[is_single_char]] = piece_ids[
                    is_single_char
                ]
                source_nodes = source_nodes[~is_single_char]
                piece_ids = piece_ids[~is_single_char]
            edge_counts[source_nodes] += 1
            multi_char_matches.append((source_nodes, piece_ids, length))
            active = np.flatnonzero(states > 0)
            active = active[
                np.searchsorted(
                    nodes[active], np.searchsorted(remaining_bytes, length, "right")
                ) :
            ]
            nodes, states = nodes[active], states[active]

        self.first_edges = np.r_[0, lengths_to_offsets(edge_counts)]
        self._edge_pieces, self._targets = np.empty((2, self.first_edges[-1]), np.int32)
        self.lengths = np.empty(self.first_edges[-1], np.int16)
        target_by_position = self._node_at.copy()
        target_by_position[positions + remaining_bytes] = _CHUNK_END
        next_slots = self.first_edges[1:-1].copy()
        for source_nodes, piece_ids, length in [
            *reversed(multi_char_matches),
            (slice(None), single_char_ids, char_widths),
        ]:
            slots = next_slots[source_nodes]
            self._edge_pieces[slots], self.lengths[slots] = piece_ids, length
            self._targets[slots] = target_by_position[positions[source_nodes] + length]
            next_slots[source_nodes] = slots + 1

    def _weigh_edges(
        self, remaining_bytes: np.ndarray, log_weights: np.ndarray
    ) -> None:
        """Run the backward algorithm, vectorized over nodes equally far from their chunk's end."""
        log_beta = np.zeros(len(remaining_bytes) + 1)
        self.log_probs = log_weights[self._edge_pieces]
        self._shares = np.empty(len(self.log_probs))
        for start, stop in pairwise(
            [*(1 + np.flatnonzero(run_start_mask(remaining_bytes))), len(log_beta)]
        ):
            edge_offsets = self.first_edges[start : stop + 1]
            edges = slice(edge_offsets[0], edge_offsets[-1])
            segment_starts = edge_offsets[:-1] - edge_offsets[0]
            edge_counts = np.diff(edge_offsets)
            scores = self.log_probs[edges] + log_beta[self._targets[edges]]
            max_scores = np.maximum.reduceat(scores, segment_starts)
            scores -= np.repeat(max_scores, edge_counts)
            exp_scores = np.exp(scores)
            totals = np.add.reduceat(exp_scores, segment_starts)
            log_totals = np.log(totals)
            log_beta[start:stop] = max_scores + log_totals
            self.log_probs[edges] = scores - np.repeat(log_totals, edge_counts)
            self._shares[edges] = exp_scores / np.repeat(totals, edge_counts)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._shares[self.first_edges[2:] - 1] = np.inf

    def _draw(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        edges = self.first_edges[nodes]
        residuals = (random_bits >> 11).view(np.int64) * 2.0**-53 - self._shares[edges]
        active = np.flatnonzero(residuals >= 0)
        residuals = residuals[active]
        while len(active):
            edges[active] = next_edges = edges[active] + 1
            residuals -= self._shares[next_edges]
            still_active = np.flatnonzero(residuals >= 0)
            active = active[still_active]
            residuals = residuals[still_active]
        return edges
