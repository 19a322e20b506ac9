"""Test that WARC archives round-trip exactly and that only corrupted records are lost.

All pages are synthetic, and all corruption is injected deliberately.
"""

import gzip
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_text, run_sql, table
from voxarch.llm import queries, warc
from voxarch.llm.warc import read_warc, resolve_revisits, write_warc
from voxarch.llm.warc_format import Gap, Record, encode_record, recover_records

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [generate_text(n, 30).encode() for n in range(5)]


def make_warc_record(block: bytes) -> bytes:
    return encode_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:test>",
            "WARC-Date": "2025-01-01",
        },
        block,
    )


def read(archive: bytes, **limits: int) -> tuple[list[bytes], list[Gap]]:
    items = list(recover_records(pa.BufferReader(archive), **limits))
    spans = list(
        dict.fromkeys((item.offset, item.offset + item.length) for item in items)
    )
    assert [0, *(stop for _, stop in spans)] == [
        *(start for start, _ in spans),
        len(archive),
    ]
    return [item.block for item in items if isinstance(item, Record)], [
        item for item in items if isinstance(item, Gap)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    victim=st.integers(0, 4),
    place=st.floats(0, 0.99),
    lost=st.integers(0, 600),
    junk=st.binary(max_size=40),
)
def test_corrupt_record_does_not_affect_other_records(pack, victim, place, lost, junk):
    members = [pack(make_warc_record(block)) for block in BLOCKS]
    offset = int(place * len(members[victim]))
    members[victim] = members[victim][:offset] + junk + members[victim][offset + lost :]
    blocks, gaps = read(b"".join(members))
    assert blocks in (BLOCKS, BLOCKS[:victim] + BLOCKS[victim + 1 :])
    assert blocks == BLOCKS or sum(gap.length for gap in gaps) == len(members[victim])


def test_recovery_skips_false_record_markers_within_gap():
    junk = b"\x00" * 8190 + b"WARC/1.0\r\nno field\r\n\r\n\x1f\x8b\x08\x00 no member"
    first_record = make_warc_record(BLOCKS[0])
    assert read(first_record + junk + gzip.compress(make_warc_record(BLOCKS[1]))) == (
        BLOCKS[:2],
        [Gap(len(first_record), len(junk), "no version line")],
    )


def test_reads_multi_record_gzip_member_without_parsing_nested_archive():
    nested_archive = make_warc_record(BLOCKS[0]) + gzip.compress(
        make_warc_record(BLOCKS[1])
    )
    assert read(
        gzip.compress(make_warc_record(nested_archive) + make_warc_record(b""))
    ) == ([nested_archive, b""], [])


def test_oversized_gzip_member_is_reported_as_gap():
    blocks, (gap,) = read(
        zlib.compress(make_warc_record(bytes(10**6)), wbits=31)
        + make_warc_record(b"small"),
        max_bytes=1000,
    )
    assert blocks == [b"small"] and "inflates" in gap.reason


@pytest.mark.parametrize("compress", [True, False])
def test_warc_round_trips_edge_case_pages(spark, tmp_path, compress):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        *["é" * 50] * 3,
        *["a" * 99] * 2,
        "\r\n\r\nWARC/1.1\r\n",
    ]
    rows = [
        (-n, [None, "http://example.com/a b\r\nWARC-Type: é"][n % 2], html)
        for n, html in enumerate(html_bodies)
    ]
    rows += [rows[10], rows[12], (None, "", "é" * 50)]
    output_dir = str(tmp_path / "odd [folder]")
    assert (
        write_warc(
            make_df(spark, PAGES_SCHEMA, rows),
            output_dir,
            compress=compress,
            shard_bytes=1000,
        ).count()
        > 2
    )
    read_result = read_warc(spark, output_dir)
    pages = resolve_revisits(read_result.records).toArrow()
    assert read_result.gaps.isEmpty()
    assert_rows_equal(
        pages.drop_columns(["url", "payload"]),
        run_sql(queries.ARCHIVED_PAGES_SQL, pages=table(PAGES_SCHEMA, rows)),
    )
    payloads = dict(zip(pages["page_id"].to_pylist(), pages["payload"].to_pylist()))
    assert payloads == {page_id: (html or "").encode() for page_id, _, html in rows}
    assert set(pages["url"].to_pylist()) == {
        "about:blank",
        "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9",
    }


def test_gaps_are_logged_and_orphaned_revisit_has_null_payload(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, "http://example.com/", generate_text(n % 2, 100)) for n in range(3)],
    )
    write_warc(pages.coalesce(1), str(tmp_path / "written"))
    (archive,) = (tmp_path / "written").glob("*.warc.gz")
    (tmp_path / "copied").mkdir()
    (tmp_path / "copied/damaged.warc.gz").write_bytes(
        archive.read_bytes()[:60] + archive.read_bytes()[70:]
    )

    read_result = read_warc(
        spark, str(tmp_path / "copied"), quarantine_dir=str(tmp_path / "log")
    )
    actual = resolve_revisits(read_result.records).select(
        "page_id", "record_type", "payload"
    )
    assert_rows_equal(
        actual, [(1, "response", generate_text(1, 100).encode()), (2, "revisit", None)]
    )
    (gap,) = pq.read_table(tmp_path / "log").to_pylist()
    assert (gap["offset"], gap["length"]) == (
        0,
        min(row.offset for row in read_result.records.collect()),
    )
    assert gap["path"].endswith("damaged.warc.gz") and "gzip" in gap["reason"]


def test_revisit_join_is_prefiltered_to_referenced_payloads(
    spark, tmp_path, monkeypatch
):
    write_warc(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(n, None, generate_text(max(n, 1), 100)) for n in range(6)],
        ),
        str(tmp_path),
    )
    original_join, right_dfs = warc.salted_join, []
    monkeypatch.setattr(
        warc,
        "salted_join",
        lambda *args: right_dfs.append(args[1]) or original_join(*args),
    )
    resolve_revisits(read_warc(spark, str(tmp_path)).records)
    assert [row.refers_to for row in right_dfs[0].collect()] == [0]
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(right_dfs[0])


def test_report_matches_reference_sql_without_broadcasts(
    spark, sample_archive, no_broadcasts
):
    expected = run_sql(
        queries.ARCHIVED_PAGES_SQL,
        pages=pq.read_table(f"{sample_archive}/pages.parquet"),
    )
    assert_rows_equal(queries.archived_pages(spark, sample_archive), expected)


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    pages = make_df(spark, PAGES_SCHEMA, [])
    assert write_warc(pages, str(tmp_path)).isEmpty()
    assert resolve_revisits(read_warc(spark, str(tmp_path)).records).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))
