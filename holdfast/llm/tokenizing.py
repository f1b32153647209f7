"""Encode texts using a tokenizer file from the `tokenizers` library.

Token ids are stored as one binary value of little-endian uint32s per text, which Spark can
measure, slice and checksum without unpacking it.
"""

import json
import os
import string
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from holdfast.llm.arrays import to_binary_array, lengths_to_offsets, get_string_buffers
from holdfast.llm.tasks import Columns, with_text_columns
from holdfast.llm.words import run_start_mask, split_texts, is_any_of

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 330_000

# Pipeline of a tokenizer that lowercases, drops whitespace and ends each word at its last letter.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Punctuation that such a tokenizer never merges with a preceding letter.
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
_STRINGS_PER_CALL = 4096
_MAX_CACHED_WORD_LENGTH = 32
_MOST_CHUNKS = 64


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents, so the file need not exist on the executors."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def with_token_ids(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Add or replace `ids` with each full text's token ids plus `end_id`; treat null as empty."""
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def encode_texts(texts: pa.Array) -> Columns:
        return {
            "ids": to_binary_array(
                *load_encoder(tokenizer_broadcast.value).encode(texts, end_id)
            )
        }

    return with_text_columns(documents, encode_texts, "ids binary")


class Encoder:
    """Produces exactly the same ids as the `tokenizers` library, without adding special tokens.

    When a word's ids are independent of context, each distinct word is tokenized once and the
    result is cached, which is several times faster on prose. The cache is an Arrow table, which
    uses a fraction of the memory of a dict of Python strings.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._remembered = self._entries(pa.array([], pa.string()))

    @cached_property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_id` after each text, and per-text offsets."""
        ids, offsets = (
            self._by_word(texts) if self._wordwise else self._ask(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ask(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for start in range(0, len(strings), _STRINGS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_offsets(
            lengths
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, _ = get_string_buffers(texts)
        is_non_space = ~is_any_of(data, string.whitespace)
        is_start = run_start_mask(is_non_space)
        is_letter = is_any_of(data, string.ascii_letters)
        is_punct = is_any_of(data, _TRAILING_PUNCTUATION)
        is_start[1:] |= is_letter[:-1] & is_punct[1:]
        words = split_texts(texts, is_start, is_non_space)
        vocab = words.vocabulary
        lowercased = pc.if_else(pc.ascii_is_alpha(vocab), pc.ascii_lower(vocab), vocab)
        ids, offsets = get_string_buffers(self._look_up(lowercased).take(words.codes))
        return ids.view(ID_TYPE), offsets[words.bounds] // ID_TYPE.itemsize

    def _look_up(self, vocab: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value, tokenizing any cache misses."""
        dict_encoded = vocab.dictionary_encode()
        words = dict_encoded.dictionary
        # Build the hash table on the block's words rather than on the much larger cache.
        cache_hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        new_entries = self._entries(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        self._remember(new_entries)
        lookup_table = pa.concat_tables([cache_hits, new_entries])
        indices = pc.index_in(words, lookup_table["word"]).take(dict_encoded.indices)
        return lookup_table["ids"].combine_chunks().take(indices)

    def _entries(self, words: pa.Array) -> pa.Table:
        ids = to_binary_array(*self._ask(words.to_numpy(zero_copy_only=False).tolist()))
        return pa.table({"word": words, "ids": ids.cast(pa.large_binary())})

    def _remember(self, entries: pa.Table) -> None:
        cache = self._remembered
        if len(cache) > REMEMBERED_WORDS:
            # Frequent words tend to appear early, so evict the newest entries.
            cache = cache[: REMEMBERED_WORDS * 3 // 4]
        is_short = pc.less_equal(
            pc.utf8_length(entries["word"]), _MAX_CACHED_WORD_LENGTH
        )
        cache = pa.concat_tables([cache, entries.filter(is_short)])
        self._remembered = (
            cache.combine_chunks() if cache["word"].num_chunks > _MOST_CHUNKS else cache
        )


@lru_cache(maxsize=1)
def load_encoder(tokenizer_json: bytes) -> Encoder:
    """Return the cached encoder for this worker process, which runs tasks serially on one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


def _is_wordwise(config: dict) -> bool:
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        (config.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and pre_tokenizers[:1] == [_WORDWISE_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not config["model"].get("dropout")
        and all(
            _is_split_safe(token["content"]) for token in config.get("added_tokens", [])
        )
    )


def _is_split_safe(added_token: str) -> bool:
    """Check that word splitting and lowercasing can neither create nor break this token."""
    return not added_token.isalpha() and set(added_token).isdisjoint(
        _TRAILING_PUNCTUATION + string.whitespace
    )
