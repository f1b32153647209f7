"""Word-based language identification with character n-gram backoff for unknown words.

Implements the method of Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word is scored by the mean over its longest n-grams found in the
model. A word or n-gram missing from a language scores `LOG_FREQUENCY_FLOOR` for that language, and
a text's score is the mean over its words.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log10, pmod, row_number, xxhash64

from holdfast.llm.arrays import (
    lengths_to_offsets,
    get_string_buffers,
    hash_strings,
    hash_windows,
    offsets_to_row_indices,
    concat_ranges,
)
from holdfast.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    iter_blocks,
    map_batches,
    sanitize_text,
    with_text_columns,
)
from holdfast.llm.words import EncodedWords, run_start_mask, split_texts, is_first_byte
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import scratch_scope

UNDETERMINED = "und"

# Default log10 frequency for a feature that is missing from a language.
LOG_FREQUENCY_FLOOR = -7.0

_WORD_LEVEL = 0
_LANGUAGES_PER_FULL_BLOCK = 32
_LETTER, _MARK = ord("L"), ord("M")


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram frequencies per language, sorted by feature hash.

    Each entry holds a language code and a gain: its log frequency minus `LOG_FREQUENCY_FLOOR`.
    """

    languages: list[str]
    longest_ngram: int
    features: np.ndarray
    language_codes: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and a confidence score from 0 to 1."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = letter_words(texts)
        gains, is_known = self._word_gains(words.vocabulary)
        word_counts = np.maximum(words.lengths, 1)
        mean_gains = (
            np.array([words.total(language_gains) for language_gains in gains])
            / word_counts
        )
        best_probs = 1 / np.sum(10 ** (mean_gains - mean_gains.max(axis=0)), axis=0)
        best_codes = np.where(
            words.lengths > 0, mean_gains.argmax(axis=0), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_codes),
            "score": best_probs * words.total(is_known) / word_counts,
        }

    def _word_gains(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the language-by-word gain matrix and a mask of the words known at any level."""
        num_words = len(vocabulary)
        gains, is_known = self._mean_gains(
            hash_strings(vocabulary), np.arange(num_words + 1)
        )
        for ngram_size in range(self.longest_ngram, 0, -1):
            unknown_indices = np.flatnonzero(~is_known)
            ngrams = character_ngrams(vocabulary.take(unknown_indices), ngram_size)
            gains[:, unknown_indices], is_known[unknown_indices] = self._mean_gains(
                *ngrams
            )
        return gains, is_known

    def _mean_gains(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(offsets) - 1
        word_indices = offsets_to_row_indices(offsets)
        unique_hashes, inverse = np.unique(hashes.view(np.int64), return_inverse=True)
        match_starts = np.searchsorted(self.features, unique_hashes)[inverse]
        match_counts = (
            np.searchsorted(self.features, unique_hashes, "right")[inverse]
            - match_starts
        )
        entry_indices = concat_ranges(match_starts, match_counts)
        flat_indices = self.language_codes[entry_indices] * num_words + np.repeat(
            word_indices, match_counts
        )
        totals = np.bincount(
            flat_indices, self.gains[entry_indices], len(self.languages) * num_words
        )
        known_counts = np.bincount(word_indices[match_counts > 0], minlength=num_words)
        return (
            totals.reshape(len(self.languages), num_words)
            / np.maximum(known_counts, 1),
            known_counts > 0,
        )


def fit_language_model(
    documents: DataFrame,
    *,
    documents_per_language: int = 3_000,
    longest_ngram: int = 4,
    model_entries: int = 300_000,
) -> LanguageModel:
    """Learn word and n-gram frequencies from the `text` and `lang` of labelled documents.

    Languages with more than `documents_per_language` documents are deterministically downsampled
    to about that many by hashing `doc_id`. To bound the broadcast size, the model keeps at most
    `model_entries` entries, taking the most frequent features round-robin across languages and
    levels. Rows with a null `lang` or no letters contribute no features. Other columns are ignored.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            for language in block["lang"].unique():
                words = letter_words(
                    block["text"].filter(pc.equal(block["lang"], language))
                )
                for level, features, counts in _feature_counts(words, longest_ngram):
                    yield {
                        "lang": pa.repeat(language, len(features)),
                        "level": np.full(len(features), level),
                        "feature": features.view(np.int64),
                        "count": counts,
                    }

    labelled = documents.select("doc_id", "lang", sanitize_text()).where(
        col("lang").isNotNull()
    )
    sample_bucket = pmod(xxhash64("doc_id"), col("count"))
    level_window = Window.partitionBy("lang", "level")
    with scratch_scope(documents.sparkSession):
        labelled_with_counts = skew_safe_join(
            labelled, labelled.groupBy("lang").count(), ["lang"]
        )
        sample = labelled_with_counts.where(
            sample_bucket < documents_per_language
        ).select("lang", "text")
        entries = (
            map_batches(
                sample,
                count_features,
                "lang string, level int, feature long, count long",
            )
            .groupBy("lang", "level", "feature")
            .agg(F.sum("count").alias("count"))
            .select(
                row_number()
                .over(level_window.orderBy(desc("count"), "feature"))
                .alias("rank"),
                "lang",
                "feature",
                (
                    log10(col("count") / F.sum("count").over(level_window))
                    - LOG_FREQUENCY_FLOOR
                ).alias("gain"),
            )
            .where(col("gain") > 0)
            .orderBy("rank", "lang", "feature")
            .limit(model_entries)
            .toArrow()
            .sort_by("feature")
        )
    languages = entries["lang"].unique().sort()
    return LanguageModel(
        languages=languages.to_pylist(),
        longest_ngram=longest_ngram,
        features=entries["feature"].to_numpy(),
        language_codes=pc.index_in(entries["lang"], languages)
        .to_numpy()
        .astype(np.int64),
        gains=entries["gain"].to_numpy(),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` columns, computed from each row's full text without a shuffle.

    `score` is the best language's normalized per-word likelihood, multiplied by the fraction of
    words the model recognises at any level, so text in an unknown script scores 0. Ties are broken
    by language sort order. A text that is null or has no letters gets `und` with score 0, as does
    every text if the model is empty. Duplicate rows and null ids are kept. Existing `lang_pred`
    and `score` columns are overwritten, and all other columns are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> Columns:
        return broadcast_model.value.predict(texts)

    # Memory scales with distinct words times languages, so use smaller blocks for more languages.
    block_bytes = BLOCK_BYTES // (1 + len(model.languages) // _LANGUAGES_PER_FULL_BLOCK)
    return with_text_columns(
        documents, predict_language, "lang_pred string, score double", block_bytes
    )


def letter_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase runs of Unicode letters and their combining marks."""
    texts = pc.utf8_lower(texts)
    data, offsets = get_string_buffers(texts)
    char_indices = np.cumsum(is_first_byte(data), dtype=np.int32) - 1
    categories = _general_categories()[_code_points(data)]
    in_word = categories == _LETTER
    if (is_mark := categories == _MARK).any():
        is_mark[char_indices[offsets[offsets < len(data)]]] = False
        in_word = in_word[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(categories))))
        ]
    in_word = in_word[char_indices]
    return split_texts(texts, run_start_mask(in_word), in_word)


def character_ngrams(words: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and per-word offsets. Words are space-padded when n > 1."""
    if ngram_size > 1:
        words = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = _code_points(get_string_buffers(words)[0]).astype(np.uint64)
    return hash_windows(
        code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy()), ngram_size
    )


def _feature_counts(
    words: EncodedWords, longest_ngram: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    frequencies = words.frequencies()
    yield _WORD_LEVEL, hash_strings(words.vocabulary), frequencies
    for ngram_size in range(1, longest_ngram + 1):
        hashes, offsets = character_ngrams(words.vocabulary, ngram_size)
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        yield ngram_size, unique_hashes, np.bincount(
            inverse, frequencies[offsets_to_row_indices(offsets)]
        )


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


@cache
def _general_categories() -> np.ndarray:
    """Build a lookup table from code point to the first letter of its Unicode general category."""
    major_categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.frombuffer("".join(major_categories).encode(), np.uint8)
