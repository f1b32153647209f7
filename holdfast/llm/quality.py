"""Score document quality by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets
is fitted to trusted documents and one to the whole corpus, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). A document's score is its log likelihood ratio
per n-gram, and a fixed threshold is used instead of resampling.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from holdfast.llm.arrays import get_string_buffers, hash_windows, offsets_to_row_indices
from holdfast.llm.samples import bounded_sample
from holdfast.llm.tallies import collect_counts, tally
from holdfast.llm.tasks import Columns, sanitize_text, with_text_columns
from holdfast.llm.words import (
    EncodedWords,
    run_start_mask,
    split_texts,
    is_any_of,
    split,
)

SYMBOLS = "#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket ln(trusted probability / raw probability) for hashed n-grams up to `order`."""

    log_ratios: np.ndarray
    order: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or 0 if it has none."""
        bucket_ids, row_indices = hashed_ngrams(texts, self.order, len(self.log_ratios))
        total = np.bincount(row_indices, self.log_ratios[bucket_ids], len(texts))
        return total / np.maximum(np.bincount(row_indices, minlength=len(texts)), 1)


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    order: int = 2,
    buckets: int = 1 << 18,
    pseudo_count: float = 5.0,
    max_trusted: int = 50_000,
) -> QualityModel:
    """Fit both multinomials in one pass over `documents`; `trusted` lists the trusted doc_ids.

    The raw multinomial uses every document. The trusted one uses a deterministic sample of at most
    `max_trusted` ids, which bounds the broadcast size. Both are smoothed with the same proportion
    of the uniform distribution (`pseudo_count` per bucket on the trusted side), so very rare
    n-grams score near 0. Null and duplicate ids in `trusted` are ignored. If there is no trusted
    text, every log ratio is 0.
    """
    ids_df = trusted.select("doc_id").dropna().distinct()
    sample_df = bounded_sample(
        ids_df, "doc_id", max_trusted, ids_df.count()
    ).selectExpr("*", "true trusted")
    flagged_df = documents.select("doc_id", sanitize_text()).join(
        broadcast(sample_df), "doc_id", "left"
    )

    def get_count_indices(batch: pa.RecordBatch) -> np.ndarray:
        bucket_ids, row_indices = hashed_ngrams(batch["text"], order, buckets)
        is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
        return bucket_ids + buckets * is_trusted[row_indices]

    counts = collect_counts(
        tally(flagged_df.drop("doc_id"), get_count_indices), 2 * buckets
    )
    target = counts[buckets:]
    raw = counts[:buckets] + counts[buckets:]
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return QualityModel(
        np.log((target + pseudo_count) / (expected + pseudo_count)), order
    )


def evaluate_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    threshold: float = -0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and filter flags to every row, without a shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - `n_words`: number of words.
    - `word_chars`: number of code points in words.
    - `n_symbols`: number of characters from `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that repeats within the text.
    - `base_failed`: true if there are fewer than `min_words` words, or more than
      `max_repeat_percent` percent of them are repeated.
    - `log_ratio`: the model's score.
    - `kept`: true if the base rules pass and the score is at least `threshold`.

    Null text is treated as empty and therefore fails. Texts are never truncated. Results depend
    only on the text, not the id, so identical texts get identical results. Other columns pass
    through, unless an added column of the same name overwrites them.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def measure_quality(texts: pa.Array) -> Columns:
        return {
            **_compute_text_metrics(texts),
            "log_ratio": model_bc.value.score(texts),
        }

    schema = ", ".join(
        [*(f"{name} long" for name in METRIC_COLUMNS), "log_ratio double"]
    )
    num_words = col("n_words")
    failed = (num_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * num_words
    )
    return with_text_columns(documents, measure_quality, schema).withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def hashed_ngrams(
    texts: pa.Array, order: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every n-gram of up to `order` tokens.

    Runs of ASCII punctuation are separate tokens and case is preserved, since both help identify
    low-quality text.
    """
    data, _ = get_string_buffers(texts)
    non_space = ~is_any_of(data, string.whitespace)
    tokens = split_texts(
        texts,
        run_start_mask(non_space) | run_start_mask(is_any_of(data, string.punctuation)),
        non_space,
    )
    token_hashes = tokens.hashes()
    ngrams = [
        hash_windows(token_hashes, tokens.bounds, width)
        for width in range(1, order + 1)
    ]
    return (
        np.concatenate([(hashes % buckets).view(np.int64) for hashes, _ in ngrams]),
        np.concatenate([offsets_to_row_indices(offsets) for _, offsets in ngrams]),
    )


def _compute_text_metrics(texts: pa.Array) -> Columns:
    data, offsets = get_string_buffers(texts)
    words = split(texts)
    return {
        "n_words": words.lengths,
        "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_any_of(data, SYMBOLS)), offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(split(texts, "\n")),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(lines: EncodedWords) -> np.ndarray:
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    vocab_size = max(len(lines.vocabulary), 1)
    keys = np.sort((lines.owners * vocab_size + lines.codes)[has_word[lines.codes]])
    return np.bincount(
        keys[~run_start_mask(keys)] // vocab_size, minlength=len(lines.lengths)
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    Trigrams are dictionary-encoded in two steps so their keys fit in 64 bits without collisions.
    """
    vocab_size = len(words.vocabulary)
    codes = words.codes
    row_indices = words.owners
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    bigrams = _dictionary_encode(
        (row_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    trigrams = _dictionary_encode(bigrams * vocab_size + codes[starts + 2])
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return np.bincount(row_indices[is_repeated], minlength=len(words.lengths))


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
