"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into independent Zstandard frames. A bundle ends with two frames that decompressors
skip: a record map (record id -> frame number, offset inside the frame, length) and the seek table of the
seekable Zstandard format (sizes of all frames). So one record can be read by decompressing one frame,
and the whole file is still plain Zstandard. Repeated payloads are stored once; the other pages with that
payload become revisit records.

Bundles are written by Spark's own file writer, one bundle a file, so any storage Spark can reach will do
and a retried task leaves no half-written or doubled files.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import table
from spendlens.session import checkpoint_dir

#: Payloads below this many bytes are stored as often as they occur.
LEAST_SHARED = 1000
#: Tasks over which the pages with one payload are spread.
SALTS = 32
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 8 << 20
SKIPPED_FRAME, SEEK_TABLE_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record if the payload stands in another page's record."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:] if line)


class Bundle:
    """Collects records; done() gives the file's bytes."""

    def __init__(self) -> None:
        import zstandard

        self.compress = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: dict[str, tuple[int, int, int]] = {}
        self.open, self.bytes = bytearray(), 0

    def add(self, record_id: str, record: bytes) -> None:
        self.places[record_id] = len(self.frames), len(self.open), len(record)
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compress(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.bytes += len(self.frames[-1])
            self.open = bytearray()

    def done(self) -> bytes:
        self._close_frame()
        places = self.compress(json.dumps(self.places).encode())
        entries = [*self.sizes, (len(places) + 8, 0)]
        seek = b"".join(struct.pack("<II", *x) for x in entries) + struct.pack("<IBI", len(entries), 0, SEEKABLE)
        return b"".join([*self.frames, struct.pack("<II", SKIPPED_FRAME, len(places)), places,
                         struct.pack("<II", SEEK_TABLE_FRAME, len(seek)), seek])


class BundleReader:
    """Reads single records or all of them from a bundle's bytes."""

    def __init__(self, data: bytes) -> None:
        import zstandard

        self.data, self.decompress = data, zstandard.ZstdDecompressor().decompress
        count, _, magic = struct.unpack("<IBI", data[-9:])
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the bundle")
        sizes = list(struct.iter_unpack("<II", data[-9 - 8 * count : -9]))
        self.starts = [0]
        for compressed, _ in sizes:
            self.starts.append(self.starts[-1] + compressed)
        self.places = json.loads(self.decompress(data[self.starts[-2] + 8 : self.starts[-1]]))

    def frame(self, number: int) -> bytes:
        return self.decompress(self.data[self.starts[number] : self.starts[number + 1]])

    def record(self, record_id: str) -> bytes:
        frame, offset, length = self.places[record_id]
        return self.frame(frame)[offset : offset + length]

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        """WARC fields and block of every record, in file order."""
        for number in range(len(self.starts) - 2):
            frame, at = self.frame(number), 0
            while at < len(frame):
                body = frame.index(b"\r\n\r\n", at) + 4
                fields = _fields(frame[at : body - 4])
                end = body + int(fields["Content-Length"])
                yield fields, frame[body:end]
                at = end + 4


def with_revisits(pages: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """page_id, url, html, digest, and refers_to: the page whose record holds the same payload.

    Of equal payloads of at least `least_shared` bytes the one with the largest page_id is stored. Only
    ids and digests travel to find them, those of a very common payload to many tasks. Rows without
    page_id are stored in full.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    keys = pages.where((F.octet_length("html") >= least_shared) & F.col("page_id").isNotNull()).select("page_id", "digest")
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("other"))
    shared = stored.where("other < refers_to").select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = keys.distinct().withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS)))
    revisits = salted.join(shared, ["digest", "salt"]).where("page_id < refers_to").drop("salt")
    return pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")


def write_archive(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Writes pages (page_id, url, html) as bundles into a new folder. date: when they were fetched."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = Bundle()
        for batch in batches:
            for page_id, url, html, digest, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                page_id, refers_to = (None if x is None else int(x) for x in (page_id, refers_to))
                key = _record_id(page_id)
                while key in bundle.places:  # rows that repeat an id are kept, each under its own key
                    key += "+"
                bundle.add(key, warc_record(page_id, url, html, digest, refers_to, stamp))
                if bundle.bytes >= BUNDLE_BYTES:
                    yield pd.DataFrame({"bundle": [bundle.done()]})
                    bundle = Bundle()
        if bundle.places:
            yield pd.DataFrame({"bundle": [bundle.done()]})

    # The text writer puts its separator after every row. Here that is the number all bundles end with.
    end = struct.pack("<I", SEEKABLE)
    # Ids go through pandas as text, since a null would turn a column of longs into doubles.
    records = with_revisits(pages).withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    rows = records.mapInPandas(bundles, "bundle binary").selectExpr(
        f"CAST(substring(bundle, 1, octet_length(bundle) - {len(end)}) AS STRING) AS value")
    rows.write.options(lineSep=end.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=1).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: page_id, size and SHA-1 of its full payload, record_type, refers_to.

    Stored payloads are measured and hashed anew; for revisits the record's own fields tell both.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for fields, block in BundleReader(data).records():
                    http = block.index(b"\r\n\r\n") + 4
                    kind, payload = fields["WARC-Type"], block[http:]
                    known = kind == "revisit"
                    rows.append((
                        _page_id(fields["WARC-Record-ID"]),
                        int(_fields(block[: http - 4])["Content-Length"]) if known else len(payload),
                        fields["WARC-Payload-Digest"].removeprefix("sha1:") if known else hashlib.sha1(payload).hexdigest(),
                        kind,
                        _page_id(fields["WARC-Refers-To"]) if known else None,
                    ))
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)
                yield frame.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in a new folder beside the session's checkpoints and reads every record back."""
    path = f"{checkpoint_dir(spark)}/archive-{uuid4().hex}"
    write_archive(table(spark, folder, "pages"), path)
    return read_archive(spark, path)
