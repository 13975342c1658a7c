"""Web archives: exact round trips, and records that were damaged on purpose."""

from __future__ import annotations

import hashlib

from linework.llm.warc import archive_bytes, archive_pages, frames, read_archives, record_bytes

BIG = "<p>héllo\r\n\r\nWARC/1.1\r\n</p>" * 8
PAGES = [(5, "http://a.example/x y?é=1", BIG), (3, "http://b.example/", BIG), (9, None, BIG), (9, None, BIG), (1, "u", None), (2, "", ""),
         (4, "u", "z" * 99), (6, "u", "z" * 99), (7, "u", "z" * 100), (8, "u", "z" * 100), (10, "u", "long " * 200_000), (None, "u", BIG)]


def test_pages_come_back_as_they_were(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    rows = archive_pages(pages.repartition(3)).collect()
    assert all(r.problem is None for r in rows)
    expect = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min((i for i, _, h in PAGES if i is not None and h == html), default=page_id)
        to = first if len(data) >= 100 and first != page_id and page_id is not None else None
        if page_id is not None:
            expect.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if to is None else "revisit", to,
                           data if to is None else None))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)
              if r.payload is not None else None) for r in rows if r.page_id is not None]
    assert sorted(found, key=repr) == sorted(expect, key=repr)
    assert sum(r.page_id is None for r in rows) == 1
    assert archive_pages(pages.limit(0)).count() == 0


def records(n: int) -> list[bytes]:
    made = []
    for i in range(n):
        payload = (f"<html><body>page {i} " + "some text of the page " * 20).encode()
        made.append(record_bytes(str(i), f"http://a.example/{i}", payload, hashlib.sha256(payload).hexdigest(), None, "2025-01-01T00:00:00Z"))
    return made


def test_one_frame_a_record_with_the_dictionary_in_front():
    made = records(300)
    data = archive_bytes(made)
    assert data[:4] == (0x184D2A5D).to_bytes(4, "little")
    assert list(frames(data)) == made


def test_damaged_records_are_reported(spark, tmp_path):
    good, made = records(3), {}
    made["length"] = [good[0], good[1].replace(b"Content-Length: ", b"Content-Length: 1", 1), good[2]]
    made["digest"] = [good[0].replace(b"page 0", b"page X"), good[1]]
    made["header"] = [good[0].replace(b"WARC-Date", b"WARC-Day"), b"no record at all"]
    for name, some in made.items():
        (tmp_path / name).write_bytes(archive_bytes(some))
    (tmp_path / "cut").write_bytes(archive_bytes(good)[:-9])
    found = {n: sorted((r.problem is None for r in read_archives(spark, str(tmp_path / n)).collect()), reverse=True) for n in (*made, "cut")}
    assert found == {"length": [True, True, False], "digest": [True, False], "header": [False, False], "cut": [True, True, False]}
