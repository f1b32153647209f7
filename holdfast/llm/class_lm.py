"""Score documents with a class-based n-gram language model (Brown et al., 1992).

    P(word | history) = P(class of word | classes of history) * P(word | its class)

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Frequent words
are clustered individually. The rest are hashed by suffix into buckets (`pools`) that are clustered
like words, so even out-of-vocabulary words have a class. Transitions use Witten-Bell
interpolation, and emissions use additive smoothing within each class.

Exact counts are kept for all training words. The vocabulary grows with the corpus, so it stays in a
DataFrame. Its head (the most frequent words) is broadcast, which removes the hot keys from the join
that looks up the tail.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from holdfast.llm import exchange
from holdfast.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
)
from holdfast.llm.exchange import BOUNDARY
from holdfast.llm.tallies import collect_counts, tally
from holdfast.llm.tasks import (
    BATCH_BYTES,
    BLOCK_BYTES,
    Columns,
    iter_blocks,
    map_batches,
    sanitize_text,
    with_text_columns,
)
from holdfast.llm.words import EncodedWords, split
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import materialize, scratch_scope

_SUFFIX_LENGTH = 3


@dataclass(frozen=True)
class ClusterUnits:
    """Clustering units: the text boundary, each of the frequent `words`, and `pools` buckets."""

    words: pa.Array
    pools: int

    def __len__(self) -> int:
        return 1 + len(self.words) + self.pools

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the unit ID of each word."""
        suffixes = pc.utf8_slice_codeunits(
            vocabulary, -_SUFFIX_LENGTH
        ).dictionary_encode()
        buckets = (hash_strings(suffixes.dictionary) % self.pools).view(np.int64)
        word_ids = _lookup_indices(vocabulary, self.words)
        return 1 + np.where(
            word_ids >= 0,
            word_ids,
            len(self.words) + buckets[suffixes.indices.to_numpy()],
        )


@dataclass(frozen=True)
class ClassTables:
    """Lookup tables broadcast to every task, with sizes bounded by the model's hyperparameters."""

    units: ClusterUnits
    unit_classes: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray
    pseudo_count: float
    head_words: pa.Array
    head_counts: np.ndarray

    def classes_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the class ID of each word."""
        return self.unit_classes[self.units.of(vocabulary)]

    def score(self, texts: pa.Array) -> Columns:
        """Compute partial scores per text, treating its `tail` (non-head words) as unseen."""
        words = _words(texts)
        classes = self.classes_of(words.vocabulary)
        ngrams = _label_ngrams(words, classes, self.transitions.ndim)
        row_indices = offsets_to_row_indices(lengths_to_offsets(words.lengths + 1))
        transition_scores = np.bincount(
            row_indices, self.transitions[ngrams], len(texts)
        )
        log_normalizers = np.log10(
            self.class_tokens + self.pseudo_count * (self.class_types + 1)
        )

        head_indices = _lookup_indices(words.vocabulary, self.head_words)
        in_head = head_indices >= 0
        counts = np.append(self.head_counts, 0)[head_indices]
        emissions = np.log10(counts + self.pseudo_count) - log_normalizers[classes]
        tail_indices = np.flatnonzero(~in_head[words.codes])
        return {
            "n_tokens": words.lengths + 1,
            "n_known": words.total(in_head),
            "base_score": words.total(np.log10(counts + 1)),
            "score": transition_scores + words.total(emissions),
            "tail": to_list_array(
                words.vocabulary.take(words.codes[tail_indices]),
                np.searchsorted(tail_indices, words.bounds),
            ),
        }


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: lookup tables plus a `vocabulary` of each training `word` and its `count`."""

    tables: ClassTables
    vocabulary: DataFrame


def fit_class_model(
    documents: DataFrame,
    *,
    classes: int = 48,
    order: int = 3,
    sweeps: int = 3,
    clustered_words: int = 4096,
    min_count: int = 10,
    pools: int = 4095,
    pseudo_count: float = 0.5,
    head_words: int = 1 << 18,
) -> ClassModel:
    """Fit a model on the full `text` of all `documents`, treating null text as empty.

    The `clustered_words` most frequent words are clustered individually if they occur at least
    `min_count` times; the rest are clustered in `pools` suffix buckets. Counts for the top
    `head_words` words are broadcast, which only affects performance. Rows are not deduplicated.
    With empty input, all classes are equally likely. Other columns are ignored.
    """
    if classes < 2 or classes**order > 1 << 24 or 1 + clustered_words + pools > 1 << 15:
        raise ValueError(
            "expected 2 or more classes, 2**24 class n-grams and 2**15 units at most"
        )
    spark = documents.sparkSession
    texts = documents.select(sanitize_text())
    vocabulary = materialize(_count_words(texts))
    head = _top_words(vocabulary, max(head_words, clustered_words))
    head_counts = head["count"].to_numpy()
    num_frequent = np.count_nonzero(head_counts[:clustered_words] >= min_count)
    units = ClusterUnits(_copy_head(head["word"], num_frequent), pools)

    def encode_unit_bigrams(block: pa.RecordBatch) -> np.ndarray:
        words = _words(block["text"])
        return exchange.bigram_cells(
            *_label_ngrams(words, units.of(words.vocabulary), 2), len(units)
        )

    with scratch_scope(spark):
        bigrams = materialize(
            tally(texts, encode_unit_bigrams, exchange.slice_cells(len(units)))
        )
        unit_classes = exchange.cluster_units(bigrams, len(units), classes, sweeps)

    def encode_class_ngrams(block: pa.RecordBatch) -> np.ndarray:
        words = _words(block["text"])
        ngrams = _label_ngrams(words, unit_classes[units.of(words.vocabulary)], order)
        return np.ravel_multi_index(ngrams, [classes] * order)

    def get_word_classes(block: pa.RecordBatch) -> np.ndarray:
        return unit_classes[units.of(block["text"])]

    ngram_counts = collect_counts(
        tally(texts, encode_class_ngrams), classes**order
    ).reshape([classes] * order)
    type_counts = tally(vocabulary.select(col("word").alias("text")), get_word_classes)
    tables = ClassTables(
        units=units,
        unit_classes=unit_classes,
        transitions=np.log10(witten_bell(ngram_counts)),
        class_tokens=ngram_counts.reshape(-1, classes).sum(axis=0),
        class_types=collect_counts(type_counts, classes),
        pseudo_count=pseudo_count,
        head_words=_copy_head(head["word"], head_words),
        head_counts=head_counts[:head_words],
    )
    return ClassModel(tables, vocabulary)


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score the full text of each document, returning one row per input row.

    - `doc_id`: the input document ID.
    - `n_tokens`: the number of tokens, including the end token.
    - `n_known`: the number of those tokens seen in training.
    - `train_tokens`: the number of tokens in the training corpus.
    - `base_score`: the log10 probability under an add-one unigram baseline.
    - `score`, `perplexity`: the log10 probability and per-token perplexity under the model.

    Null or empty text is scored as just the end token. Unseen words share one slot per class. Rows
    with a null or duplicate ID are scored independently. Other columns are ignored.
    """
    spark = documents.sparkSession
    tables = model.tables
    broadcast_tables = spark.sparkContext.broadcast(tables)

    def score_head(texts: pa.Array) -> Columns:
        return broadcast_tables.value.score(texts)

    schema = "n_tokens long, n_known long, base_score double, score double, tail array<string>"
    # Each block rehashes all head words, so use larger blocks to amortize the cost.
    texts = documents.select("doc_id", "text")
    scored = with_text_columns(texts, score_head, schema, 2 * BLOCK_BYTES)
    head_scores = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )
    tail_words = head_scores.select("row", explode("tail").alias("word"))
    tail_scores = (
        skew_safe_join(tail_words, model.vocabulary, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("tail_n_known"),
            F.sum(log10(col("count") + 1)).alias("tail_base_score"),
            F.sum(log10(col("count") / tables.pseudo_count + 1)).alias("tail_score"),
        )
    )

    def add_tail(name: str) -> Column:
        return col(name) + coalesce(f"tail_{name}", lit(0))

    num_eos = int(tables.class_tokens[BOUNDARY])
    num_tokens = int(tables.class_tokens.sum())
    num_types = int(tables.class_types.sum()) + (num_eos > 0)
    base_offset = math.log10(num_eos + 1) - col("n_tokens") * math.log10(
        num_tokens + num_types + 1
    )
    return head_scores.join(tail_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (add_tail("n_known") + int(num_eos > 0)).alias("n_known"),
        lit(num_tokens).cast("long").alias("train_tokens"),
        (add_tail("base_score") + base_offset).alias("base_score"),
        add_tail("score").alias("score"),
        F.pow(10.0, -add_tail("score") / col("n_tokens")).alias("perplexity"),
    )


def witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return P(last index | preceding indices), interpolated down to the uniform distribution."""
    lower_order = (
        witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    num_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_types * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_types
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Counting needs little memory, and larger blocks emit fewer duplicate words.
        for block in iter_blocks(batches, BATCH_BYTES):
            words = _words(block["text"])
            yield {"word": words.vocabulary, "count": words.frequencies()}

    partial_counts = map_batches(texts, count_words, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words.

    The sort ends in a single task, so candidates are first pruned with a log2 histogram of counts.
    """
    magnitude = floor(log2("count")).alias("magnitude")
    cutoff, num_candidates = 0, 0
    for cutoff, bin_count in sorted(
        vocabulary.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (num_candidates := num_candidates + bin_count) >= limit:
            break
    candidates = vocabulary.where(magnitude >= cutoff)
    return candidates.orderBy(desc("count"), "word").limit(limit).toArrow()


def _words(texts: pa.Array) -> EncodedWords:
    return split(pc.ascii_lower(texts))


def _copy_head(words: pa.ChunkedArray, count: int) -> pa.Array:
    """Copy the first `count` words, because pickling a slice would serialize the whole array."""
    return words.combine_chunks().take(np.arange(min(count, len(words))))


def _lookup_indices(vocabulary: pa.Array, known_words: pa.Array) -> np.ndarray:
    return (
        pc.index_in(vocabulary, known_words).fill_null(-1).to_numpy().astype(np.int64)
    )


def _label_ngrams(
    words: EncodedWords, labels: np.ndarray, order: int
) -> tuple[np.ndarray, ...]:
    """Return the labels of the n-gram ending at each word and end token, from left to right."""
    padded_offsets = lengths_to_offsets(words.lengths + order)
    padded_labels = np.full(padded_offsets[-1], BOUNDARY)
    padded_labels[concat_ranges(padded_offsets[:-1] + order - 1, words.lengths)] = (
        labels[words.codes]
    )
    starts = concat_ranges(padded_offsets[:-1], words.lengths + 1)
    return tuple(padded_labels[position:][starts] for position in range(order))
