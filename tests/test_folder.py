"""Loading a folder of message files.  All files are made up for the tests, broken ones on purpose."""

from __future__ import annotations

import gzip
import json

import pytest

from tradesift.plans import build, ingest
from tradesift.sources.files import UNREADABLE, gzip_lines, list_inbox, read_lines
from tradesift.sources.store import TableStore

MARK = b"\xef\xbb\xbf"
GOOD = b'{"trade_id":"A","version":1}\r\n\n{"trade_id":"B","version":1}'
FILES = {
    "plain.jsonl": GOOD,
    "marked + spaced.jsonl": MARK + GOOD + b"\n",
    "packed.jsonl.gz": gzip.compress(MARK + GOOD + b"\n"),
    "two_members.jsonl.gz": gzip.compress(GOOD + b"\n") + gzip.compress(GOOD),
    "large.jsonl": b"".join(b'{"trade_id":"%d"}\n' % i for i in range(1, 60_001)),
    "empty.jsonl": b"",
    "latin.jsonl": GOOD + b'\n{"counterparty":"Soci\xe9t\xe9"}\n',
    "cut.jsonl.gz": gzip.compress(b"".join(b"%d\n" % (i * i) for i in range(50_000)))[:20_000],
    "broken.jsonl": GOOD + b"\n{oops\n",
    "notes.txt": b"not json\n",
    "other.jsonl.part": GOOD,
}
BROKEN = {"latin.jsonl", "cut.jsonl.gz", "broken.jsonl"}


@pytest.fixture
def folder(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    for name, content in FILES.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    return str(tmp_path / "inbox")


def test_folder_is_loaded_once_and_broken_files_are_quarantined(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), schemas=ingest.STORE_SCHEMAS)
    first = ingest.load_folder(store, folder, "2027-01-01 07:00:00")
    assert set(first.quarantined) == BROKEN
    taken = {name for name in FILES if name.endswith((".jsonl", ".jsonl.gz"))}
    assert {r.file_name for r in first.report.collect()} == taken
    assert ingest.load_folder(store, folder, "2027-01-01 08:00:00").report.count() == 0
    rows = store.read(ingest.RAW_TABLE).selectExpr("source_file_name", "line_no", "to_json(raw_payload) AS j", "loaded_at").collect()
    got = {(r.source_file_name, r.line_no): json.loads(r.j) for r in rows}
    want = {}
    for name in taken - BROKEN:
        text = gzip.decompress(FILES[name]) if name.endswith(".gz") else FILES[name]
        for k, line in enumerate(text.decode("utf-8-sig").split("\n"), 1):
            if line.strip():
                want[name, k] = json.loads(line)
    assert got == want and len(rows) == len(want)
    assert {str(r.loaded_at) for r in rows} == {"2027-01-01 07:00:00"}


def test_a_large_file_is_read_by_several_tasks(spark, folder):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        path = list_inbox(spark, folder).where("file_name = 'large.jsonl'").first().file_path
        assert spark.read.text(path).rdd.getNumPartitions() > 3
        wrong = read_lines(spark, [path]).where("line_text <> concat('{\"trade_id\":\"', line_no, '\"}')")
        assert wrong.count() == 0 and read_lines(spark, [path]).count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_gzip_data_ends_properly_or_is_marked():
    text = b"one\n\ntwo" + b"x" * 3_000_000 + b"\nthree"
    data = gzip.compress(text)
    assert [line for lines in gzip_lines(data) for line in lines] == text.split(b"\n")
    assert list(gzip_lines(b"")) == []
    for damaged in (data[:-4], data[:20], data + b"junk", b"no gzip"):
        assert [line for lines in gzip_lines(damaged) for line in lines][-1] == UNREADABLE.encode()


def test_daily_run_over_a_folder(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), schemas=build.STORE_SCHEMAS)
    with pytest.raises(build.DailyRunFailed, match="cut.jsonl.gz"):
        build.daily_folder_run(store, folder, "2027-01-01 07:00:00", "2027-01-01")
    assert store.read(build.CURRENT_TABLE).where("trade_id IN ('A', 'B')").count() == 2
