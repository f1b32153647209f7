"""Read and write WARC archives, and convert them to a splittable format.

An archive compressed as a single gzip stream must be read sequentially by one task.
`normalize_archives` does this once, rewriting each record as a separate gzip member and listing
the members in a sidecar index. `read_archives` partitions the index rather than the files, so
multiple tasks can read an archive in parallel and records filtered out of the index are not read.
"""

import base64
import gzip
import io
import json
import posixpath
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    regexp_extract,
    sha1,
    unhex,
)

from holdfast.filesystem import unique_name
from holdfast.llm import files, warc_records
from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.fetching import KeyBloomFilter, bloom_filter_join
from holdfast.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    iter_blocks,
    map_batches,
    iter_row_ranges,
    text_digest,
    sanitize_text,
)
from holdfast.llm.warc_records import RECORD_END
from holdfast.plans.joins import skew_safe_join
from holdfast.plans.scratch import materialize, scratch_scope

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset long, length long, inflated_length long, "
    "record_type string, record_id string, target_uri string"
)
RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary"
)

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_PAGE_URN = "urn:holdfast:page"


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `path` of every gzipped WARC file in a directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(directory).select("path")


def normalize_archives(
    archives: DataFrame, output_dir: str, level: int = 4
) -> DataFrame:
    """Rewrite the archive at each `path` to a new `output_dir`, with one gzip member per record.

    Each file is decompressed in a single streaming pass, buffering one compressed record at a
    time. Record bytes and order are preserved, and source files are not modified. Multi-member
    input is also supported. Each `archive` gets a sidecar file ending in `INDEX_SUFFIX`, with one
    JSON line per record matching `INDEX_SCHEMA`.

    Returns the manifest: `source`, `archive`, `n_records` and `error`. For a corrupt file, records
    before the corruption are retained and `error` describes the failure. An empty file produces an
    empty archive. Null paths, duplicate paths and other columns are ignored.
    """
    output_dir = files.resolve_new_folder(archives.sparkSession, output_dir)

    def normalize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _rows(batches):
            yield _rows_to_columns([_normalize_archive(row["path"], output_dir, level)])

    paths = files.repartition_file_list(archives.select("path").dropna().distinct())
    schema = "source string, archive string, n_records long, error string"
    return files.commit_manifest(
        map_batches(paths, normalize_partition, schema), output_dir
    )


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read a normalized directory's index: one row per record, with its archive's `path`."""
    directory = files.qualify_path(spark, directory)
    entries = spark.read.schema(INDEX_SCHEMA).json(
        directory, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    committed_archives = files.read_manifest(spark, directory).select("archive")
    committed_entries = skew_safe_join(
        entries, committed_archives, ["archive"], "left_semi"
    )
    return committed_entries.withColumn("path", concat(lit(f"{directory}/"), "archive"))


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index` into a DataFrame with `RECORD_SCHEMA`.

    `payload` is the body for HTTP messages and the entire content block otherwise. Its size and
    digest are computed from the bytes. Revisit records have a null payload and use the size and
    digest declared in their headers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, stop in iter_row_ranges(
                lengths_to_offsets(batch["inflated_length"].to_numpy()), BLOCK_BYTES
            ):
                yield _rows_to_columns(
                    list(_fetch_records(_rows([batch.slice(start, stop - start)])))
                )

    members = index.select("path", "offset", "length", "inflated_length")
    return map_batches(members, read_partition, RECORD_SCHEMA)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 1,
) -> DataFrame:
    """Archive (`page_id`, `url`, `html`) rows to a new `output_dir`, one gzip stream per task.

    Payloads are deduplicated: the page with the largest ID is written as a response and its
    duplicates as revisit records. Use `page_id_of` to recover the IDs. A null `html` becomes an
    empty payload and a null `url` becomes `about:blank`. Pages without an ID cannot be referenced
    and are always written as responses. Duplicate rows produce duplicate records, and other
    columns are ignored. Returns each file's `path`.
    """
    spark = pages.sparkSession
    output_dir = files.resolve_new_folder(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = _rows(iter_blocks(batches))
        if (first_row := next(rows, None)) is None:
            return
        path = f"{output_dir}/{unique_name('pages')}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        with files.create_file(path) as output:
            for page in chain([first_row], rows):
                output.write(compressor.compress(_format_page_record(page, date)))
            output.write(compressor.flush())
        yield {"path": [path]}

    with scratch_scope(spark):
        manifest = map_batches(
            _deduplicate_payloads(pages), write_partition, "path string"
        )
        return files.commit_manifest(manifest, output_dir)


def page_id_of(record_id_col: str) -> Column:
    """Extract the page ID from a record ID generated by `write_archives`; null for other IDs."""
    return regexp_extract(record_id_col, rf"^<{_PAGE_URN}:(-?\d+):", 1).try_cast("long")


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Return all pages, replacing duplicate `text` with a reference (`original`, `size`, `sha1`).

    Revisits need no HTML, and responses ruled out by a Bloom filter of revisit IDs bypass the
    join, so HTML is shuffled only for the few remaining pages.
    """
    join_keys = ["page_id", "digest"]
    hashed = pages.select(
        "page_id", "url", sanitize_text("html").alias("text"), text_digest("html")
    )
    enriched = hashed.withColumns(
        {"size": octet_length("text"), "sha1": unhex(sha1("text"))}
    )
    metadata = materialize(enriched.drop("text").where(col("page_id").isNotNull()))
    duplicates = (
        metadata.groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    revisits = materialize(
        skew_safe_join(metadata, duplicates, ["digest"]).where("page_id < original")
    )
    revisit_filter = KeyBloomFilter(revisits, ["page_id"])
    false_positives = (
        revisit_filter.passing(metadata)
        .select(join_keys)
        .subtract(revisits.select(join_keys))
    )
    verified_responses = bloom_filter_join(
        materialize(false_positives), revisit_filter.passing(hashed), join_keys
    )
    return (
        revisit_filter.failing(hashed)
        .unionByName(verified_responses)
        .unionByName(revisits.withColumn("text", lit("")), allowMissingColumns=True)
        .drop("digest")
    )


def _normalize_archive(source: str, output_dir: str, level: int) -> dict:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    name = f"{unique_name('members')}-{re.sub(r'[^A-Za-z0-9_.-]', '_', stem)[:100]}.warc.gz"
    manifest_entry = {"source": source, "archive": name, "n_records": 0, "error": None}
    with (
        files.open_file(source) as source_file,
        gzip.GzipFile(fileobj=source_file, mode="rb") as stream,
        files.create_file(f"{output_dir}/{name}") as output,
        files.create_file(f"{output_dir}/{name}{INDEX_SUFFIX}") as index_file,
    ):
        try:
            for member, metadata in _iter_gzip_members(stream, level):
                location = {
                    "archive": name,
                    "offset": output.tell(),
                    "length": len(member),
                }
                output.write(member)
                index_file.write(f"{json.dumps(location | metadata)}\n".encode())
                manifest_entry["n_records"] += 1
        except (
            warc_records.MalformedRecord,
            gzip.BadGzipFile,
            EOFError,
            zlib.error,
        ) as error:
            manifest_entry["error"] = str(error)
    return manifest_entry


def _iter_gzip_members(
    stream: gzip.GzipFile, level: int
) -> Iterator[tuple[bytes, dict]]:
    """Yield a gzip member and its index metadata for each record in a decompressed stream."""
    while header := warc_records.read_header(stream):
        fields = warc_records.parse_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        parts, size = [], 0
        for chunk in chain(
            [header], warc_records.read_block(stream, fields), [RECORD_END]
        ):
            parts.append(compressor.compress(chunk))
            size += len(chunk)
        yield b"".join([*parts, compressor.flush()]), {
            "inflated_length": size,
            **_record_metadata(fields),
        }


def _record_metadata(fields: dict[str, str]) -> dict:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
    }


def _fetch_records(members: Iterable[dict]) -> Iterator[dict]:
    for path, archive_members in groupby(members, itemgetter("path")):
        with files.open_file(path) as archive:
            for member in archive_members:
                compressed = archive.read_at(member["length"], member["offset"])
                record = _parse_record(zlib.decompress(compressed, _GZIP_FORMAT))
                yield {"path": path, "offset": member["offset"], **record}


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = warc_records.parse_fields(warc_records.read_header(stream))
    http_header = b""
    payload = b"".join(warc_records.read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, payload = [*re.split(rb"\r?\n\r?\n", payload, maxsplit=1), b""][:2]
    if fields.get("warc-type") == "revisit":
        size = warc_records.declared_length(warc_records.parse_fields(http_header))
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = warc_records.payload_digest(payload)
    return {
        **_record_metadata(fields),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["text"].encode()
    if page["original"] is None:
        size = len(payload)
        digest = warc_records.payload_digest(payload)
    else:
        size = page["size"]
        digest = base64.b32encode(page["sha1"]).decode()
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {size}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN}:{page['page_id']}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None:
        return warc_records.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc_records.IDENTICAL_PAYLOAD,
        "WARC-Refers-To": f"<{_PAGE_URN}:{page['original']}:{digest}>",
    }
    return warc_records.format_record(fields | revisit_fields, http_header)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
