"""Tests for WARC reading and writing. Corrupt archives and pages outside the sample dataset are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import pytest

from keyscout.llm import reports
from keyscout.llm.tables import SCHEMAS, read_table
from keyscout.llm.warc import list_archives, read_warc, resolve_revisits, write_warc
from keyscout.llm.warc_records import encode_record, labelled_digest, read_records
from tests.support import row_multiset, collect_rows

PAGES_SCHEMA = SCHEMAS["pages"]
RESPONSE_HEADERS = {
    "WARC-Type": "response",
    "Content-Type": "application/http; msgtype=response",
}
VALID_RECORD = encode_record(
    RESPONSE_HEADERS | {"WARC-Payload-Digest": labelled_digest(b"body")},
    b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody",
)


class ShortReadStream(io.BytesIO):
    def read(self, size):
        return super().read(3)


def mutate_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize("stream", [io.BytesIO, ShortReadStream])
def test_records_are_framed_by_content_length(stream):
    random_bytes = random.Random(0).randbytes(70_000)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        VALID_RECORD,
        random_bytes,
        bytes(10**6),
    ]
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(stream(b"".join(members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:index])) for index in range(len(blocks))
    ]


def test_parses_header_variants_from_other_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type: metadata\r\nNote: two\r\n lines\r\nwarc-block-digest: SHA-256:{digest}\r\n"
    (record,) = read_records(
        io.BytesIO(
            gzip.compress(f"{header}content-length: 3\r\n\r\nabc\r\n\r\n".encode())
        )
    )
    assert (record.fields["note"], record.payload) == ("two lines", b"abc")


CORRUPT_RECORDS = {
    "cut off": VALID_RECORD[:-5],
    "incorrect data check": VALID_RECORD[:-8] + bytes(4) + VALID_RECORD[-4:],
    "incorrect header check": b"plain text",
    "warc-block-digest does not match": mutate_record(b"body", b"bodY"),
    "warc-payload-digest does not match": mutate_record(
        labelled_digest(b"body").encode(), labelled_digest(b"").encode()
    ),
    "does not end where": mutate_record(b"Content-Length: 29", b"Content-Length: 28"),
    "where Content-Length says": gzip.compress(gzip.decompress(VALID_RECORD) * 2),
    "not a WARC record": mutate_record(b"Content-Length", b"Length"),
    "header has no end": gzip.compress(b"WARC/1.1"),
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_corrupt_record_error_includes_offset(complaint):
    records = read_records(io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[complaint]))
    assert next(records).http_fields == {"a": "b"}
    with pytest.raises(ValueError, match=f"byte {len(VALID_RECORD)}: .*{complaint}"):
        next(records)


def test_edge_case_pages_round_trip_with_revisits_resolved(
    cluttered, either_join, tmp_path
):
    large_html = "é" * 3_000_000
    pages = [
        (7, "u\r\nWARC-Type: x", "é"),
        (2, None, "é"),
        (2, "v", "é"),
        (None, "w", "é"),
    ]
    pages += [(4, "a", None), (-1, "b", ""), (5, "c", large_html), (5, "c", large_html)]
    archives_df = write_warc(
        cluttered(pages, PAGES_SCHEMA).repartition(3), str(tmp_path)
    )
    assert row_multiset(
        resolve_revisits(read_warc(archives_df)).drop("payload_digest")
    ) == Counter(
        [
            (2, "about:blank", "response", 2, None),
            (2, "v", "revisit", 2, 2),
            (7, "u%0D%0AWARC-Type:%20x", "revisit", 2, 2),
            (None, "w", "revisit", 2, 2),
            (-1, "b", "response", 0, None),
            (4, "a", "revisit", 0, -1),
            *[(5, "c", "response", 6_000_000, None)] * 2,
        ]
    )


def test_small_payloads_are_not_deduplicated_and_files_roll_over(
    spark, frame, tmp_path
):
    output_dir = tmp_path / "a folder"
    pages_df = frame(
        [(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")], PAGES_SCHEMA
    ).coalesce(1)
    assert (
        write_warc(
            pages_df, str(output_dir), min_revisit_bytes=3, archive_bytes=500
        ).count()
        == 2
    )
    records_df = read_warc(list_archives(spark, str(output_dir))).select(
        "page_id", "record_type", "payload"
    )
    expected = [
        (1, "response", b"xy"),
        (2, "response", b"xy"),
        (3, "response", b"xyz"),
        (4, "revisit", b""),
    ]
    assert sorted(collect_rows(records_df)) == expected
    for archive in output_dir.iterdir():
        assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 2
        assert (
            zlib.decompressobj(31)
            .decompress(archive.read_bytes())
            .count(b"WARC/1.1\r\n")
            == 1
        )


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "torn.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:40])
    with pytest.raises(Exception, match="damaged archive .*torn.warc.gz"):
        read_warc(list_archives(spark, str(tmp_path))).count()


def test_empty_table_writes_no_archives(frame, tmp_path):
    assert resolve_revisits(
        read_warc(write_warc(frame([], PAGES_SCHEMA), str(tmp_path)))
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_round_trip_report_recovers_all_payloads(spark, sample):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(
        collect_rows(read_table(spark, sample, "pages").select("page_id", "html"))
    ):
        payload = (html or "").encode()
        first_id = first_id_by_html.setdefault(html or "", page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert row_multiset(reports.warc_round_trip(spark, sample)) == Counter(expected)
