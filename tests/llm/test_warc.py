"""Archives read back exactly, record by record and as plain Zstandard. All pages are made up."""

import hashlib
import io

import pytest
import zstandard

from spendlens.llm.warc import Bundle, BundleReader, read_archive, write_archive

BIG = "<p>é\r\n\r\nWARC/1.1\r\n" * 100


def test_single_records_can_be_read():
    bundle, records = Bundle(), {f"r{i}": f"record {i} ".encode() * 5000 for i in range(30)}
    for key, record in records.items():
        bundle.add(key, record)
    data = bundle.done()
    reader = BundleReader(data)
    assert all(reader.record(key) == record for key, record in records.items()) and len(reader.starts) > 4
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(records.values())
    with pytest.raises(ValueError):
        BundleReader(data[:-1])


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a", BIG), (2, None, BIG), (3, "http://c\r\nX: y", BIG), (4, "d", ""), (5, "e", None),
            (6, "f", "x"), (7, "g", "x"), (None, "h", BIG), (9, "i", "y" * 999), (10, "j", "y" * 999), (10, "j", "y" * 999),
            (2**60 + 1, "k", "z" * 1000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int").repartition(3)
    write_archive(pages, str(tmp_path / "out"))
    got = sorted(map(tuple, read_archive(spark, str(tmp_path / "out")).collect()), key=str)
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = 3 if html == BIG and page in (1, 2) else None
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers))
    assert got == sorted(want, key=str)


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "out"))
    assert read_archive(spark, str(tmp_path / "out")).count() == 0
