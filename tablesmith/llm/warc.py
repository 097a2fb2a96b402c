"""WARC archives compressed with Zstandard: one frame per record, dictionary in front.

An archive starts with a skippable frame that holds the compression dictionary, followed by a
frame per record. The writer trains a dictionary per archive on its first records, starts a new archive
at a set size and leaves the files to Spark's own text writer, so they are committed as a whole, to any
file system, even when executors are lost. The text writer ends each archive with an empty skippable
frame, which every decoder passes over.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.words import column
from tablesmith.session import run_dir
from tablesmith.sources import read_table

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_MAGICS = tuple(bytes([0x50 + i]) + b"\x2a\x4d\x18" for i in range(16))
_END = "P*M\x18" + "\0" * 4
#: Compressed bytes at which an archive is complete.
ARCHIVE_BYTES = 32_000_000
#: Records, and bytes of them, that a dictionary is trained on; and the dictionary's size.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 2_000_000, 16_384

_RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, problem string"
)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or the revisit of another record with the same payload, which is left out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": uri and "".join(uri.split()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _train(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few or too small records to learn from
        return None


def _archives(records: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Whole archives. Each is complete with the record that takes it to ``size`` bytes, but holds at least
    those that its dictionary was trained on."""
    while True:
        sample: list[bytes] = []
        for record in records:
            sample.append(record)
            if len(sample) == SAMPLE_RECORDS or sum(map(len, sample)) > SAMPLE_BYTES:
                break
        if not sample:
            return
        known = _train(sample)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        front = known.as_bytes() if known else b""
        archive = bytearray(DICTIONARY_MAGIC + len(front).to_bytes(4, "little") + front)
        for record in sample:
            archive += compressor.compress(record)
        while len(archive) < size and (record := next(records, None)):
            archive += compressor.compress(record)
        yield bytes(archive)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write columns ``page_id, url, html`` as archives of about ``archive_bytes`` below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with the largest id keeps the
    payload and the others revisit it. A null html is an empty payload, a null url is left out; rows
    with the same id each give a record, and pages without an id keep theirs.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    key = F.sha1("payload")
    large = pages.where(F.length("payload") >= min_revisit_bytes)
    repeated = large.groupBy(key.alias("_key")).agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("_n"))
    repeated = repeated.where("_n > 1").drop("_n")
    rows = pages.join(repeated, (key == F.col("_key")) & (F.length("payload") >= min_revisit_bytes), "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown"))).alias("id"), "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.concat(F.lit("urn:page:"), "first")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(r["id"], r["url"], r["payload"], r["refers_to"], date)
                   for batch in batches for row in range(batch.num_rows) for r in batch.slice(row, 1).to_pylist())
        for archive in _archives(records, archive_bytes):
            yield pa.RecordBatch.from_pydict({"archive": pa.array([archive], pa.binary())})

    archives = rows.mapInArrow(write, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", _END).option("compression", "none").option("maxRecordsPerFile", 1).text(path)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary of an archive, which may itself be compressed."""
    if content[:4] == zstandard.FRAME_HEADER:
        frame = zstandard.ZstdDecompressor().decompressobj()
        content = frame.decompress(content)
        if not frame.eof:
            raise zstandard.ZstdError("its frame is cut off")
    return zstandard.ZstdCompressionDict(content)


def _frames(archive: memoryview) -> Iterator[bytes | str]:
    """The decoded frames of an archive; a text says why the rest can't be decoded."""
    known, at = None, 0
    while at < len(archive):
        if bytes(archive[at:at + 4]) in SKIPPABLE_MAGICS:
            size = int.from_bytes(archive[at + 4:at + 8], "little")
            content = bytes(archive[at + 8:at + 8 + size])
            if len(archive) < at + 8 + size:
                yield "archive ends within a skippable frame"
                return
            if at == 0 and size and bytes(archive[:4]) == DICTIONARY_MAGIC:
                try:
                    known = _dictionary(content)
                except zstandard.ZstdError as error:
                    yield f"dictionary can't be decoded: {error}"
                    return
            at += 8 + size
            continue
        parts: list[bytes] = []
        try:
            frame = zstandard.ZstdDecompressor(dict_data=known).decompressobj()
            while not frame.eof and at < len(archive):
                piece = archive[at:at + 65_536]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield f"frame can't be decoded: {error}"
            return
        yield b"".join(parts) if frame.eof else "archive ends within a frame"


def _parse(record: bytes | str) -> dict:
    """The columns of a record. ``problem`` says what is wrong with it, if anything is."""
    if isinstance(record, str):
        return {"problem": record}
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    row = {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None, "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if name not in headers]
    if not version.startswith("WARC/1.") or not blank:
        return row | {"problem": "not a WARC record"}
    if missing:
        return row | {"problem": f"header missing: {', '.join(missing)}"}
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "block length differs from Content-Length"}
    if not headers.get("content-type", "").startswith("application/http"):
        return row | {"payload": rest[:-4], "payload_bytes": int(length)}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    sizes = [line[15:].strip() for line in http.split(b"\r\n") if line[:15].lower() == b"content-length:"]
    row["payload_bytes"] = int(sizes[0]) if sizes and sizes[0].isdigit() else len(payload)
    if row["record_type"] == "revisit":
        return row
    if row["payload_bytes"] != len(payload) or row["payload_digest"] not in (None, digest(payload)):
        return row | {"problem": "payload differs from its length or digest"}
    return row | {"payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ``.warc.zst`` archives below ``path``, decoded a frame at a time.

    Headers, lengths and digests are checked; a record that fails keeps its row with ``problem`` set,
    and an archive that can't be decoded further ends with such a row, also if its dictionary is damaged.
    A revisit has no payload. An archive is read into memory as a whole, so keep archives to some hundred
    MB at most.
    """
    names = [field.split()[0] for field in _RECORD.split(", ")]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {name: pa.array([row.get(name) for row in rows], types.get(name, pa.string())) for name in names})

        for batch in batches:
            for archive in batch.column("content"):
                rows: list[dict] = []
                for row in map(_parse, _frames(memoryview(archive.as_buffer()))):
                    rows.append(row)
                    if sum(len(r.get("payload") or b"") for r in rows[-1:]) > 1_000_000 or len(rows) == 500:
                        yield out(rows)
                        rows = []
                yield out(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, _RECORD)


def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page is stored."""
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    number = lambda name: F.try_element_at(F.split(column(name), ":"), F.lit(3)).try_cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "problem")
