"""WARC normalization preserves record bytes. All records, including corrupt ones, are synthetic."""

import gzip
import json
import random
import zlib
from collections import Counter

import pytest

from holdfast.llm import queries, queries_sql, warc
from holdfast.llm.tasks import BLOCK_BYTES
from holdfast.llm.warc_records import format_record
from tests.compare import assert_same_rows, collect_records, run_sql, table
from tests.llm.corpora import make_df, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

RANDOM_BYTES = random.Random(0).randbytes(BLOCK_BYTES + 1)
BLOCKS = [b"", b"WARC/1.1\r\nContent-Length: 1\r\n\r\n", RANDOM_BYTES]
RECORDS = [
    format_record({"warc-type": "resource", "WARC-Target-URI": f"\r\n urn:{i}"}, block)
    for i, block in enumerate(BLOCKS)
]


def test_archived_pages_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.PAGE_RECORDS)
    assert any(row["record_type"] == "revisit" for row in expected)
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)


def test_normalization_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    single_stream = gzip.compress(b"".join(RECORDS), 1)
    sources = {
        "one stream%20.warc.gz": (single_stream, 3, False),
        "members.warc.gz": (b"".join(map(gzip.compress, RECORDS[:2])), 2, False),
        "empty.warc.gz": (gzip.compress(b""), 0, False),
        "cut.warc.gz": (single_stream[: len(single_stream) // 2], 2, True),
        "noise.warc.gz": (gzip.compress(RECORDS[0] + b"noise"), 1, True),
        "plain.warc.gz": (RECORDS[0], 0, True),
    }
    (input_dir := tmp_path / "in").mkdir()
    for name, (content, *_) in sources.items():
        (input_dir / name).write_bytes(content)
    archives_df = warc.list_archives(spark, str(input_dir))
    output_dir = tmp_path / "out put"
    paths_df = archives_df.union(archives_df).union(
        make_df(spark, [(None,)], "path string")
    )
    manifest = collect_records(
        warc.normalize_archives(
            add_conflicting_columns(paths_df, "source"), str(output_dir)
        )
    )

    assert len(manifest) == len(sources)
    for entry in manifest:
        _, valid_count, is_corrupt = sources[entry["source"].rpartition("/")[2]]
        assert (entry["n_records"], bool(entry["error"])) == (valid_count, is_corrupt)
        archive = (output_dir / entry["archive"]).read_bytes()
        index = (
            (output_dir / f"{entry['archive']}{warc.INDEX_SUFFIX}")
            .read_text()
            .splitlines()
        )
        members = [
            archive[line["offset"] :][: line["length"]]
            for line in map(json.loads, index)
        ]
        assert b"".join(members) == archive
        assert [zlib.decompress(member, 31) for member in members] == RECORDS[
            :valid_count
        ]

    # Orphaned output from a failed task is not in the manifest, so it must be ignored.
    (output_dir / f"lost.warc.gz{warc.INDEX_SUFFIX}").write_text(
        '{"archive": "lost.warc.gz"}\n{"arc'
    )
    index = warc.read_index(spark, str(output_dir))
    assert index.count() == 8
    records_df = warc.read_archives(index.where("target_uri = 'urn:2'"))
    assert table(records_df, "record_type", "payload") == [("resource", BLOCKS[2])]


def test_salted_deduplication_handles_edge_case_pages(spark, tmp_path, as_if_large):
    duplicates = [(page_id, "u", "same") for page_id in range(10, 40)]
    edge_cases = [
        (None, "u", "same"),
        (1, None, None),
        (1, None, None),
        (2, "a\r\nb: c", ""),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, edge_cases + duplicates, PAGE_SCHEMA),
        "text",
        "original",
        "content",
    )
    warc.normalize_archives(
        warc.write_archives(pages_df, f"{tmp_path}/raw"), f"{tmp_path}/split"
    )
    records_df = warc.read_archives(
        warc.read_index(spark, f"{tmp_path}/split")
    ).withColumns(
        {"page": warc.page_id_of("record_id"), "original": warc.page_id_of("refers_to")}
    )
    assert table(
        records_df, "page", "original", "target_uri", "payload_bytes", "payload"
    ) == [
        (None, None, "u", 4, b"same"),
        *[(1, 2, "about:blank", 0, None)] * 2,
        (2, None, "a%0D%0Ab:%20c", 0, b""),
        *((page_id, 39, "u", 4, None) for page_id in range(10, 39)),
        (39, None, "u", 4, b"same"),
    ]


def test_empty_input_produces_no_records_and_existing_output_is_rejected(
    spark, tmp_path
):
    archives_df = warc.write_archives(
        make_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/raw"
    )
    warc.normalize_archives(archives_df, f"{tmp_path}/split")
    assert (
        warc.read_archives(warc.read_index(spark, f"{tmp_path}/split")).collect() == []
    )
    with pytest.raises(FileExistsError):
        warc.normalize_archives(archives_df, f"{tmp_path}/split")


def test_duplicate_filter_false_positive_keeps_payload(spark, tmp_path, either_filter):
    rows = [(page_id, None, f"<p>{page_id % 100}é") for page_id in range(300)]
    rows += [rows[0], rows[-1], (0, None, "<p>other"), (None, None, "<p>0é")]
    archives_df = warc.write_archives(
        make_df(spark, rows, PAGE_SCHEMA), f"{tmp_path}/streams"
    )
    warc.normalize_archives(archives_df, f"{tmp_path}/members")
    records_df = warc.read_archives(
        warc.read_index(spark, f"{tmp_path}/members")
    ).select(
        warc.page_id_of("record_id"),
        warc.page_id_of("refers_to"),
        "payload_bytes",
        "payload",
    )

    def build_expected_row(page_id, html):
        canonical_id = max(
            row_id
            for row_id, _, row_html in rows
            if row_html == html and row_id is not None
        )
        payload = html.encode()
        if page_id in (None, canonical_id):
            return page_id, None, len(payload), payload
        return page_id, canonical_id, len(payload), None

    assert Counter(map(tuple, records_df.collect())) == Counter(
        build_expected_row(i, html) for i, _, html in rows
    )
