"""Archives written and read back, record by record."""

from __future__ import annotations

import hashlib
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from alertlake.llm import web_archive as wa

# Made up for the test: pages that repeat, small and empty ones, odd addresses and a page without an id.
LONG = "<p>é" + "x" * 200
PAGES = [(5, "http://a.example/5", LONG), (3, "http://a.example/3", LONG), (9, None, LONG), (7, "http://a.example/7", "small"),
         (8, "http://a.example/8", "small"), (1, "http://a.example/ä b\r\nWARC-Type: x", None), (2, "", ""),
         (None, "http://a.example/none", LONG), (4, "http://a.example/4", "\r\n\r\nP*M\x18\0\0\0\0" + "y" * 100), (6, "u", "z" * 300_000)]
SCHEMA = "page_id long, url string, html string, refers_to string"


def archived(spark, rows, folder):
    pages = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    wa.write_archives(pages.repartition(3), str(folder), "2026-01-01T00:00:00Z")
    return wa.read_archives(spark, str(folder))


def test_every_payload_comes_back(spark, tmp_path):
    got = {r.page_id: r for r in archived(spark, PAGES, tmp_path / "out").collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = 3 if page_id in (5, 9) else None
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert row.payload == (None if refers_to else payload)
    assert got[5].url == "http://a.example/5" and "\n" not in got[1].url


def test_repeated_rows_and_no_rows(spark, tmp_path):
    rows = [(1, "u", LONG), (1, "u", LONG), (2, "u", LONG), (2, "u", LONG)]
    got = sorted((r.page_id, r.record_type, r.refers_to) for r in archived(spark, rows, tmp_path / "a").collect())
    assert got == [(1, "response", None)] * 2 + [(2, "revisit", 1)] * 2
    assert archived(spark, [], tmp_path / "b").count() == 0


def test_files_start_with_their_dictionary_and_stay_plain_zstandard(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(300)]
    rows = [(i, f"http://a.example/{i}", "<html>" + " ".join(rng.choices(words, k=60))) for i in range(600)]
    archived(spark, rows, tmp_path / "out").count()
    files = [f for f in (tmp_path / "out").iterdir() if f.name.startswith("part-") and f.stat().st_size]
    raw = files[0].read_bytes()
    assert int.from_bytes(raw[:4], "little") == wa.DICTIONARY_MAGIC
    shared = zstandard.ZstdCompressionDict(raw[8:8 + int.from_bytes(raw[4:8], "little")])
    # Any reader that knows the dictionary passes over the skippable frames.
    with zstandard.ZstdDecompressor(dict_data=shared).stream_reader(raw, read_across_frames=True) as records:
        assert records.read().startswith(b"WARC/1.1\r\n")


def test_damage_is_noticed(spark):
    record = wa.warc_record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert wa.parsed(record)["payload"] == b"payload"
    with pytest.raises(ValueError):
        wa.parsed(record.replace(b"payload\r\n\r\n", b"payl0ad\r\n\r\n"))
    with pytest.raises(ValueError):
        list(wa.unpacked(b"".join(wa.frames([record]))[:-5]))


def test_originals_have_the_smallest_id(spark):
    pages = spark.createDataFrame([(i, "u", LONG) for i in range(50, 0, -1)], "page_id long, url string, html string")
    assert wa.with_originals(pages).where("refers_to = 1").count() == 49
    assert wa.with_originals(pages).where(F.col("refers_to").isNull()).first().page_id == 1
