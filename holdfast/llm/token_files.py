"""Store a tokenized corpus as flat files that a training job can memory-map.

A directory holds shards range-partitioned by doc_id. Each shard consists of three headerless
little-endian files, so `numpy.memmap` can open them directly:

- `<shard>.tokens`: all token ids, as uint16 if the vocabulary fits, otherwise uint32;
- `<shard>.offsets`: uint64; each document's start offset in the shard, then the total token count;
- `<shard>.docs`: int64; the doc_id of each document.

The directory's manifest records each shard's `base`, the number of tokens in all preceding shards.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.filesystem import unique_name
from holdfast.llm import files
from holdfast.llm.arrays import to_binary_array
from holdfast.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    iter_blocks,
    map_batches,
    iter_row_ranges,
    sanitize_text,
)
from holdfast.llm.tokenizing import ID_TYPE, load_encoder, broadcast_tokenizer
from holdfast.plans.ordered import RANGE_ID_COLUMN, GroupOrder, RunningSum
from holdfast.plans.scratch import materialize, scratch_scope

OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")

_MANIFEST_SCHEMA = "shard string, dtype string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, in ascending doc_id order.

    `output_dir` must be new. Writes at most `shards` shards, defaulting to the number of shuffle
    partitions. Each text is encoded once, by the task that streams it to its shard; base offsets
    are computed as prefix sums of the shards' token counts. Returns the manifest.

    A null or empty text yields only `end_id`, and long texts are never truncated. Rows with
    duplicate doc_ids are all written, ordered by text. Rows with a null doc_id cannot be ordered
    and are dropped. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    output_dir = files.resolve_new_folder(spark, output_dir)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = iter_blocks(batches)
        if (first_block := next(blocks, None)) is None:
            return
        encoder = load_encoder(tokenizer_broadcast.value)
        dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
        encoded = (
            (block["doc_id"].to_numpy(), *encoder.encode(block["text"], end_id))
            for block in chain([first_block], blocks)
        )
        yield {
            name: [value]
            for name, value in _write_shard(output_dir, dtype, encoded).items()
        }

    valid_df = documents.select("doc_id", sanitize_text()).dropna()
    partitioned_df = valid_df.repartitionByRange(
        *([shards] if shards else []), "doc_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    with scratch_scope(spark):
        shards_df = materialize(map_batches(sorted_df, write_shard, _MANIFEST_SCHEMA))
        ordering = GroupOrder(keys=["dtype"], order=["first_doc_id"])
        cumsum_df = ordering.scan(
            ordering.split(shards_df), base=RunningSum("n_tokens")
        ).drop(RANGE_ID_COLUMN)
        manifest_df = cumsum_df.withColumn("base", col("base") - col("n_tokens"))
        return files.commit_manifest(manifest_df, output_dir)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values, regardless of the dtype on disk.
    """
    input_dir = files.qualify_path(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{input_dir}/{entry['shard']}", entry["dtype"], entry["base"]
            )

    manifest_df = files.repartition_file_list(files.read_manifest(spark, input_dir))
    return map_batches(
        manifest_df, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    output_dir: str,
    dtype: str,
    encoded: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> dict:
    entry = {"shard": unique_name("shard"), "dtype": dtype, "n_docs": 0, "n_tokens": 0}
    path_prefix = f"{output_dir}/{entry['shard']}"
    with (
        files.create_file(f"{path_prefix}.tokens") as tokens_file,
        files.create_file(f"{path_prefix}.offsets") as offsets_file,
        files.create_file(f"{path_prefix}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, OFFSET_TYPE))
        for doc_ids, ids, offsets in encoded:
            tokens_file.write(ids.astype(dtype))
            offsets_file.write((offsets[1:] + entry["n_tokens"]).astype(OFFSET_TYPE))
            docs_file.write(doc_ids.astype(DOC_ID_TYPE))
            entry.setdefault("first_doc_id", int(doc_ids[0]))
            entry["last_doc_id"] = int(doc_ids[-1])
            entry["n_docs"] += len(doc_ids)
            entry["n_tokens"] += len(ids)
    return entry


def _read_shard(path_prefix: str, dtype: str, base_offset: int) -> Iterator[Columns]:
    with (
        files.open_file(f"{path_prefix}.tokens") as tokens_file,
        files.open_file(f"{path_prefix}.offsets") as offsets_file,
        files.open_file(f"{path_prefix}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), OFFSET_TYPE).astype(
            np.int64
        )
        doc_ids = np.frombuffer(docs_file.read_buffer(), DOC_ID_TYPE)
        itemsize = np.dtype(dtype).itemsize
        if (
            len(offsets) != len(doc_ids) + 1
            or offsets[-1] * itemsize != tokens_file.size()
        ):
            raise ValueError(f"the files of {path_prefix} do not fit each other")
        for start, stop in iter_row_ranges(offsets, BLOCK_BYTES // itemsize):
            block_offsets = offsets[start : stop + 1] - offsets[start]
            ids = np.frombuffer(
                tokens_file.read_buffer(block_offsets[-1] * itemsize), dtype
            )
            yield {
                "doc_id": doc_ids[start:stop],
                "start": base_offset + offsets[start:stop],
                "n_tokens": np.diff(block_offsets),
                "ids": to_binary_array(ids.astype(ID_TYPE), block_offsets),
            }
