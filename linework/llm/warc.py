"""Web archives of Zstandard frames: one frame per record, the dictionary in a leading skippable frame.

Spark's text writer puts the archives on any file system that Spark knows.  Each archive is one row, and
the writer's line separator is set to an empty skippable frame, so the files are valid Zstandard
throughout and no record passes through the driver.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

FRAME, SKIPPED, DICTIONARY = 0xFD2FB528, range(0x184D2A50, 0x184D2A60), 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", SKIPPED[0], 0).decode("ascii")
BREAK = b"\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELD = re.compile(rb"([!#-'*+.^_`|~0-9A-Za-z-]+):[ \t]*([^\r\n]*)")
RECORD_COLUMNS = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
                  "payload_digest string, payload binary, problem string")


def revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 100) -> DataFrame:
    """``pages`` with ``payload``, ``payload_digest`` and ``refers_to``: for each page whose payload of at
    least ``least_bytes`` also stands under a smaller id, the smallest such id."""
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    full = pages.withColumn("payload", payload).withColumn("payload_digest", F.sha2("payload", 256))
    spark = pages.sparkSession
    path = scratch_path(spark, "first-pages")
    # One row per payload and task reaches the shuffle, however many copies there are.
    (full.where(F.length("payload") >= least_bytes).groupBy("payload_digest")
     .agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
     .drop("_copies").write.parquet(path))
    # Written out first, the table has a known size: Spark broadcasts it if it is small, and can split
    # the copies of one page over tasks if it is not.
    joined = full.join(spark.read.parquet(path), "payload_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("_first") != F.col(id_col), F.col("_first"))).drop("_first")


def record_bytes(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's HTTP header but not its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + BREAK + block + BREAK + BREAK


def archive_bytes(records: list[bytes], dictionary_bytes: int = 32_768) -> bytes:
    """An archive with a dictionary trained on its own records; a few short records get none."""
    dictionary, parts = None, []
    try:
        samples = [r[:16_384] for r in records[::max(1, len(records) // 200)]]
        dictionary = zstandard.train_dictionary(dictionary_bytes, samples, k=256, d=8)
        data = dictionary.as_bytes()
        parts.append(struct.pack("<II", DICTIONARY, len(data)) + data)
    except (zstandard.ZstdError, ValueError):
        dictionary = None
    press = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    return b"".join([*parts, *map(press.compress, records)])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z", archive_size: int = 16 << 20) -> None:
    """Write one record per page into archives of about ``archive_size`` uncompressed bytes below ``path``."""
    rows = revisits(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))) \
        .select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "payload",
                "payload_digest", F.col("refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0
        for batch in batches:
            for page_id, url, payload, digest, refers_to in batch.itertuples(index=False, name=None):
                records.append(record_bytes(page_id, url, payload, digest, refers_to, date))
                size += len(records[-1])
                if size >= archive_size:
                    yield pd.DataFrame({"archive": [archive_bytes(records)]})
                    records, size = [], 0
        if records:
            yield pd.DataFrame({"archive": [archive_bytes(records)]})

    archives = rows.mapInPandas(write, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path)


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary of a leading skippable frame."""
    view, at, dictionary, open_frame = memoryview(data), 0, None, zstandard.ZstdDecompressor()
    while at < len(view):
        if at + 8 > len(view):
            raise ValueError(f"cut off at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPED:
            if at + 8 + size > len(view):
                raise ValueError(f"skippable frame at byte {at} is cut off")
            if magic == DICTIONARY and at == 0:
                content = bytes(view[8:8 + size])
                if content[:4] == struct.pack("<I", FRAME):  # a dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
                open_frame = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"no Zstandard frame at byte {at}")
        frame, out, step = open_frame.decompressobj(), [], 1 << 14
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last frame is cut off")
            part = view[at:at + step]
            out.append(frame.decompress(part))
            at, step = at + len(part), 2 * step
        at -= len(frame.unused_data)
        yield b"".join(out)


def _fields(lines: list[bytes]) -> dict[str, str]:
    found = {}
    for line in lines:
        m = FIELD.fullmatch(line)
        if not m:
            raise ValueError(f"bad header line {line[:80]!r}")
        found[m[1].decode().lower()] = m[2].decode("utf-8")
    return found


def _urn(value: str) -> str:
    return value.removeprefix("<urn:page:").removesuffix(">")


def parse_record(record: bytes) -> tuple:
    """A record's columns (:data:`RECORD_COLUMNS` without ``problem``), after checking its version line,
    headers, block and payload lengths and, for a response, its payload's digest."""
    head, mark, rest = record.partition(BREAK + BREAK)
    version, *lines = head.split(BREAK)
    if not mark or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("no WARC header")
    fields = _fields(lines)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != BREAK + BREAK:
        raise ValueError(f"block of {len(rest) - 4} bytes, not {size}")
    http, mark, payload = rest[:size].partition(BREAK + BREAK)
    status, *lines = http.split(BREAK)
    if not mark or not status.startswith(b"HTTP/"):
        raise ValueError("no HTTP header")
    length = int(_fields(lines).get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if fields["warc-type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of {len(payload)} bytes, not the {length} announced, or of another digest")
    refers_to = fields.get("warc-refers-to")
    return (_urn(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
            refers_to and _urn(refers_to), length, digest, payload)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record below ``path``: :data:`RECORD_COLUMNS`.

    A revisit has no ``payload``, but the length and digest of the one it refers to.  A record that fails
    a check is a row with its ``problem`` and nulls; damage that hides where the next frame starts ends
    its archive with such a row.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, size, rows = [c.split()[0] for c in RECORD_COLUMNS.split(", ")], 0, []
        for batch in batches:
            for data in batch["content"]:
                found = frames(data)
                while True:
                    try:
                        record = next(found)
                    except StopIteration:
                        break
                    except (ValueError, zstandard.ZstdError) as e:
                        rows.append((None,) * 7 + (str(e),))
                        break
                    try:
                        *row, payload = parse_record(record)
                        rows.append((*row, payload if with_payload and row[2] == "response" else None, None))
                        size += len(payload) if with_payload else 0
                    except ValueError as e:
                        rows.append((None,) * 7 + (str(e),))
                    if size > 8 << 20 or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=names)
                        size, rows = 0, []
        yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(read, RECORD_COLUMNS)


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  with_payload: bool = True) -> DataFrame:
    """Write ``pages`` as archives in the shared scratch folder and read every record back.

    Pages of equal payload of at least 100 bytes are stored once, under their smallest id; the others are
    ``revisit`` records that refer to it.  Rows that repeat the smallest id are responses themselves, and
    so are pages without an id if all copies lack one.  Null pages have an empty payload.  An empty table
    gives no records; other columns are ignored.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "archives")
    write_archives(pages, path, id_col, url_col, html_col)
    kind = pages.schema[id_col].dataType
    back = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind).alias(c)
    return read_archives(spark, path, with_payload).select(
        back("page_id"), "url", "record_type", back("refers_to"), "payload_bytes", "payload_digest",
        "payload", "problem").withColumnRenamed("page_id", id_col)
