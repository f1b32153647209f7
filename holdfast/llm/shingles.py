"""Word shingle sets, bitmap signatures and the Jaccard similarity checks built on them."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import hash_windows
from holdfast.llm.words import run_start_mask, split

# Extend the minimum prefix by one shingle per this many in the set. Matching sets then share
# correspondingly more prefix shingles, which filters out sets that only have a phrase in common.
SHINGLES_PER_EXTRA = 40


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their `width`-word shingles is at least `percent`%."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the percentage must be 1 to 100"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as a sorted array of 64-bit hashes.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width`
        words yields a single shingle, and a text with no words yields an empty set.
        """
        words = split(pc.ascii_lower(texts))
        hashes = words.hashes()
        window_hashes, offsets = hash_windows(hashes, words.bounds, self.width)
        shingle_sets = [
            np.sort(window_hashes[start:stop]) for start, stop in pairwise(offsets)
        ]
        for row in np.flatnonzero((words.lengths > 0) & (words.lengths < self.width)):
            row_hashes = hashes[words.bounds[row] : words.bounds[row + 1]]
            shingle_sets[row], _ = hash_windows(
                row_hashes, np.array([0, len(row_hashes)]), len(row_hashes)
            )
        return [shingles[run_start_mask(shingles)] for shingles in shingle_sets]

    def overlap_needed(self, size, other_size):
        """Return the minimum intersection size for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def prefix_length(self, size: int) -> int:
        """Return a set's prefix length for prefix filtering, given a global shingle order."""
        return size - -(-self.percent * size // 100) + 1 + size // SHINGLES_PER_EXTRA

    def shared_by_chance(self, size):
        """Return a strict lower bound on a set's prefix overlap with any matching set."""
        return size * self.percent / (100 * SHINGLES_PER_EXTRA)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two sorted shingle arrays match, using their exact intersection."""
        candidates = right.take(np.searchsorted(right, left), mode="clip")
        return np.count_nonzero(candidates == left) >= self.overlap_needed(
            len(left), len(right)
        )

    def may_link(
        self, size: int, bitmap: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate sets that pass the bitmap filter against the given set.

        A bit differs only if some shingle is in exactly one of the two sets, so the Hamming
        distance gives an upper bound on the overlap (Sandes et al., "Bitmap Filter", 2020).
        """
        hamming_distances = np.bitwise_count(bitmaps ^ bitmap).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size + sizes - hamming_distances) // 2, np.minimum(size, sizes)
        )
        return max_overlap >= self.overlap_needed(size, sizes)


def bitmap_of(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature of two to four bits per shingle; each shingle flips one bit."""
    num_bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flip_counts = np.bincount(
        (shingles & (num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def stack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Stack signatures as matrix rows, XOR-folding wider ones to the narrowest width."""
    num_words = min(map(len, bitmaps)) // 8
    reshaped = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_words) for bitmap in bitmaps
    )
    return np.array([np.bitwise_xor.reduce(rows) for rows in reshaped])
