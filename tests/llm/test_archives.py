import gzip
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from fundloom.llm import archives
from fundloom.llm.archive_formats import (
    arc_records,
    parse_archive,
    warc_bytes,
    warc_records,
)
from tests.support import collect_sorted_rows

# All records in this module are synthetic, including the corrupt ones.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
FAKE_HEADER_PAYLOAD = (
    b"\nhttp://trap.example/ 0.0.0.0 19960101000000 text/html 3\nWARC/1.1\r\n\r\n"
)
FAKE_HEADER_PAYLOAD += bytes(range(256))
HTTP_CONTENT_TYPE = "application/http; msgtype=response"


def make_arc_record(header_line: str, block: bytes) -> bytes:
    return f"{header_line} {len(block)}\n".encode() + block + b"\n"


def make_page_record(name: str, date: str, payload: bytes) -> bytes:
    return make_arc_record(
        f"http://{name}.example/ 192.0.2.1 {date} text/html", HTTP_HEADER + payload
    )


ARC_V1_HEADER = make_arc_record(
    "filedesc://a.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Tests\nURL ...\n"
)
ARC_V2_HEADER = make_arc_record(
    "filedesc://b.arc 0 19960923142103 text/plain 200 - - 0 b.arc", b"2 0 Tests\n"
)


def parse_arc(content: bytes):
    return list(parse_archive("test.arc", content, arc_records))


def test_parses_arc_v1_and_v2_header_lines():
    records = parse_arc(
        ARC_V1_HEADER
        + make_arc_record(
            "http://a.example/a b 192.0.2.1 19961104142103 text/html; charset=x",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
        )
        + make_arc_record(
            "dns:a.example 192.0.2.2 199611041421 text/dns", b"a.example. IN A"
        )
        + ARC_V2_HEADER
        + make_arc_record(
            "ftp://b.example/f - 19969999000000 image/gif 200 fac0 - 209 b.arc", b"GIF"
        )
    )
    assert [row[1:6] for row in records] == [
        ("warcinfo", "1996-09-23T14:21:03Z", None, None, "text/plain"),
        (
            "response",
            "1996-11-04T14:21:03Z",
            "http://a.example/a%20b",
            "192.0.2.1",
            HTTP_CONTENT_TYPE,
        ),
        ("response", "1996-11-04T14:21:00Z", "dns:a.example", "192.0.2.2", "text/dns"),
        ("warcinfo", "1996-09-23T14:21:03Z", None, None, "text/plain"),
        ("resource", "1970-01-01T00:00:00Z", "ftp://b.example/f", None, "image/gif"),
    ]
    assert records[1][-3:] == (
        hashlib.sha256(FAKE_HEADER_PAYLOAD).hexdigest(),
        HTTP_HEADER,
        FAKE_HEADER_PAYLOAD,
    )
    assert (
        list(parse_archive("", b"".join(map(warc_bytes, records)), warc_records))
        == records
    )


def test_record_ids_are_unique_and_deterministic():
    content = ARC_V1_HEADER + make_page_record("a", "20000101000000", b"x") * 2
    record_ids = [row.record_id for row in parse_arc(content)]
    assert len(set(record_ids)) == 3 and re.fullmatch(
        r"<urn:uuid:[0-9a-f-]{36}>", record_ids[0]
    )
    assert record_ids == [row.record_id for row in parse_arc(gzip.compress(content))]


def test_corrupt_input_is_recorded_without_aborting_parsing():
    valid_record = make_page_record("a", "20000101000000", b"whole")
    records = parse_arc(
        ARC_V1_HEADER + b"stray\nlines\n" + valid_record + valid_record[:-4]
    )
    assert [(row.record_type, row.payload, row.truncated) for row in records[1:]] == [
        ("metadata", b"stray\nlines\n", None),
        ("response", b"whole", None),
        ("response", b"wh", "unspecified"),
    ]
    truncated_gzip_records = parse_arc(
        gzip.compress(ARC_V1_HEADER + valid_record) + gzip.compress(valid_record)[:20]
    )
    assert [row.record_type for row in truncated_gzip_records] == [
        "warcinfo",
        "response",
        "metadata",
    ]


def test_duplicate_payloads_become_revisits_of_earliest_record(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    (source_dir := tmp_path / "arc").mkdir()
    duplicates = b"".join(
        make_page_record(f"copy{n}", "20020101000000", FAKE_HEADER_PAYLOAD)
        for n in range(600)
    )
    small_records = make_page_record(
        "small", "20000101000000", b"x" * 99
    ) * 2 + make_page_record("empty", "20000101000000", b"")
    (source_dir / "a.arc").write_bytes(ARC_V1_HEADER + duplicates + small_records)
    (source_dir / "b.arc.gz").write_bytes(
        gzip.compress(
            ARC_V1_HEADER
            + make_page_record("first", "20010101000000", FAKE_HEADER_PAYLOAD)
        )
    )
    (source_dir / "c.arc").write_bytes(b"")
    records_df = archives.convert_arc_to_warc(
        spark, str(source_dir), str(tmp_path / "warc")
    )

    counts_by_type = dict(
        collect_sorted_rows(records_df.groupBy("record_type").count())
    )
    assert counts_by_type == {"response": 4, "revisit": 600, "warcinfo": 2}
    (original,) = records_df.filter("payload_bytes > 100").collect()
    assert (original.target_uri, original.payload) == (
        "http://first.example/",
        FAKE_HEADER_PAYLOAD,
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    references = collect_sorted_rows(
        revisits_df, "refers_to", "refers_to_date", "payload_digest", "payload_bytes"
    )
    assert set(references) == {
        (original.record_id, original.date, original.payload_digest, 0)
    }
    assert set(
        collect_sorted_rows(
            revisits_df.select(archives.get_http_header("content-type"))
        )
    ) == {("text/html",)}


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    payloads = [b"short", b"long" * 4_300_000, b"after"]
    (tmp_path / "a.arc").write_bytes(
        b"".join(make_page_record("a", "20000101", body) for body in payloads)
    )
    archives.write_warc(
        archives.read_arc(spark, str(tmp_path / "a.arc")), str(tmp_path / "warc")
    )
    content = b"".join(
        path.read_bytes() for path in (tmp_path / "warc").glob("*.warc.gz")
    )
    members = []
    while content:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(content))
        assert decompressor.eof
        content = decompressor.unused_data
    for member, payload in zip(filter(None, members), payloads, strict=True):
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            HTTP_HEADER + payload + b"\r\n\r\n"
        )


def test_empty_input_directory_returns_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    records_df = archives.convert_arc_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc")
    )
    assert records_df.isEmpty()


@pytest.mark.parametrize("spot", [0, 2, 3, 20, 60, -7, -1])
@pytest.mark.parametrize("damaged", [0, 3, 100])
def test_corrupt_gzip_member_does_not_affect_other_records(damaged, spot):
    header_template = (
        "http://p{}.example/ 192.0.2.1 20000101000000 text/html 200 - - 123456789 b.arc"
    )
    records = [
        ARC_V2_HEADER,
        *(
            make_arc_record(
                header_template.format(n), HTTP_HEADER + FAKE_HEADER_PAYLOAD
            )
            for n in range(100)
        ),
    ]
    members = [bytearray(gzip.compress(record)) for record in records]
    members[damaged][spot] ^= 0xF0
    actual = list(parse_archive("test.arc.gz", b"".join(members), arc_records))
    expected = [row[1:] for row in parse_arc(b"".join(records))]
    assert [row[1:] for row in actual if not row.truncated] == [
        *expected[:damaged],
        *expected[damaged + 1 :],
    ]
    assert sum(row.payload.startswith(b"test.arc.gz is damaged") for row in actual) == 1


def test_checksum_mismatch_marks_records_as_truncated():
    content = bytearray(
        gzip.compress(
            ARC_V1_HEADER + make_page_record("a", "20000101", FAKE_HEADER_PAYLOAD) * 3
        )
    )
    content[-6] ^= 1
    assert [row.truncated for row in parse_arc(bytes(content))] == ["unspecified"] * 5


def test_output_rolls_over_and_large_files_are_read_in_ranges(
    spark, tmp_path, monkeypatch, configure
):
    rng = random.Random(1)
    payloads = [rng.randbytes(rng.choice([20, 3000])) for _ in range(40)]
    pages = dict(enumerate(rng.choices(payloads, k=200)))
    members = [
        gzip.compress(make_page_record(f"p{n}", "20000101", body))
        for n, body in pages.items()
    ]
    (source_dir := tmp_path / "a rc").mkdir()
    (source_dir / "large%41.arc.gz").write_bytes(b"".join(members[:150]))
    (source_dir / "plain.arc").write_bytes(gzip.decompress(b"".join(members[150:198])))
    (source_dir / "small.arc.gz").write_bytes(b"".join(members[198:]))
    monkeypatch.setattr(archives, "WHOLE_FILE_BYTES", 20_000)
    configure("spark.sql.sources.binaryFile.maxLength", "20000")

    page_id_col = F.regexp_extract("target_uri", r"\d+", 0).cast("int")
    marked_df = archives.mark_revisits(
        archives.read_arc(spark, str(source_dir)), [page_id_col]
    )
    archives.write_warc(marked_df, str(tmp_path / "warc"), file_bytes=10_000)
    assert max(path.stat().st_size for path in (tmp_path / "warc").iterdir()) < 15_000
    first_id_by_payload, expected = {}, []
    for n, body in pages.items():
        first_id = first_id_by_payload.setdefault(body, n) if len(body) >= 100 else n
        record_type, refers_to = (
            ("response", None) if first_id == n else ("revisit", first_id)
        )
        expected.append(
            (n, record_type, len(body), hashlib.sha256(body).hexdigest(), refers_to)
        )
    warc_df = archives.read_warc(spark, str(tmp_path / "warc"))
    assert (
        collect_sorted_rows(archives.resolve_revisits(warc_df, page_id_col)) == expected
    )
