"""Web archives: round trips, and recovery from damage."""

from __future__ import annotations

import gzip
import io

import pytest

from edgeloom.llm.warc import Archive, page_record, payload_digest, read_archives, write_archives

DATE = "2020-01-01T00:00:00Z"


def test_pages_come_back(spark, folder):
    rows = [
        (1, "http://a.example/", "<p>ü</p>"),
        (2, None, "<p>ü</p>"),
        (3, "http://c.example/\r\nX: y", None),
        (4, "http://d.example/", ""),
        (None, "http://e.example/", "<p>ü</p>"),
        (5, "http://f.example/", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 3),
        (6, "http://g.example/", "long " * 400_000),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")
    read = read_archives(write_archives(pages, folder)).where("record_type != 'warcinfo'").collect()
    assert all(r.damage is None for r in read) and len(read) == len(rows)
    told = {r.record_id: r for r in read}
    payload = lambda text: (text or "").encode()
    for page, _, html in rows[:4] + rows[5:]:
        found = told[f"<urn:page:{page}>"]
        assert (found.payload_digest, found.payload_bytes) == (payload_digest(payload(html)), len(payload(html)))
        assert found.refers_to == {2: "<urn:page:1>", 4: "<urn:page:3>"}.get(page)
        assert found.payload == (None if found.refers_to else payload(html))


def test_short_payloads_are_never_revisits(spark, folder):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id bigint, url string, html string")
    read = read_archives(write_archives(pages, folder, least_revisit_bytes=3)).collect()
    assert [r.record_type for r in read].count("response") == 2


def test_no_pages_give_no_archive(spark, folder):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_archives(write_archives(pages, folder)).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_reader_goes_on_after_damage(packed):
    records = [page_record(k, "http://a.example/", b"page %d " % k * 50, None, DATE) for k in range(6)]
    if not packed:
        records = [gzip.decompress(x) for x in records]
    starts = [sum(map(len, records[:k])) for k in range(7)]
    damaged = bytearray(b"".join(records))
    # Damage made up for the test: a changed payload, a lost header, and a cut at the end.
    damaged[starts[1] + len(records[1]) - 30] ^= 0xFF
    damaged[starts[3] : starts[3] + 12] = b"?" * 12
    del damaged[starts[5] + 40 :]
    found = list(Archive(io.BytesIO(bytes(damaged))).records())
    gaps = [(at, n) for at, n, record in found if isinstance(record, str)]
    assert gaps == [(starts[1], len(records[1])), (starts[3], len(records[3])), (starts[5], 40)]
    kept = [r.fields["warc-record-id"] for _, _, r in found if not isinstance(r, str)]
    assert kept == [f"<urn:page:{k}>" for k in (0, 2, 4)]
    assert sum(n for _, n, _ in found) == len(damaged)
