"""Tokenize a batch of texts into words without allocating a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    hash_strings,
    offsets_to_row_indices,
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words in text order, with `codes` indexing into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return offsets_to_row_indices(self.bounds)

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each vocabulary entry."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` (one per vocabulary entry) over the words in each text."""
        return np.bincount(
            self.owners, values[self.codes], len(self.bounds) - 1
        ).astype(float)


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def is_first_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def split_texts(
    texts: pa.Array, start_mask: np.ndarray, keep_mask: np.ndarray | None = None
) -> EncodedWords:
    """Split texts before each byte set in `start_mask` and dictionary-encode the tokens.

    If `keep_mask` is given, retain only tokens whose first byte is set in it.
    """
    data, text_offsets = get_string_buffers(texts)
    start_mask = np.append(start_mask, True)
    start_mask[text_offsets] = True
    token_offsets = np.flatnonzero(start_mask)
    tokens = to_binary_array(data, token_offsets)
    starts = token_offsets[:-1]
    if keep_mask is not None:
        token_mask = keep_mask[starts]
        tokens = tokens.filter(token_mask)
        starts = starts[token_mask]
    encoded = tokens.view(pa.string()).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return EncodedWords(
        encoded.dictionary, codes, np.searchsorted(starts, text_offsets)
    )


def split(texts: pa.Array, separators: str = string.whitespace) -> EncodedWords:
    """Split texts into non-empty tokens on ASCII separators (whitespace by default)."""
    is_word_byte = ~is_any_of(get_string_buffers(texts)[0], separators)
    return split_texts(texts, run_start_mask(is_word_byte), is_word_byte)
