"""Web archives: what is written is read back, and damage is noticed."""

import gzip
import hashlib

import pytest

from tillroll.llm.warc import read_archives, read_records, write_archives, write_record
from tillroll.session import new_work_dir


def sha(payload: bytes) -> str:
    return hashlib.sha256(payload).hexdigest()


def test_pages_and_revisits(spark):
    long, path = "é" * 60, new_work_dir(spark, "warc-test")
    rows = [(5, "u", long), (3, None, long), (9, "u\r\nX: y", long), (3, None, long), (4, "u", "short"), (6, "u", "short"),
            (7, "u", None), (None, "u", long), (8, "u", "x" * 300_000)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = sorted(map(tuple, read_archives(spark, path).collect()), key=str)
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == long and page_id != 3
        want.append((page_id, len(payload), sha(payload), "revisit" if revisit else "response", 3 if revisit else None))
    assert got == sorted(want, key=str)


def test_empty_table(spark):
    path = new_work_dir(spark, "warc-test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def test_damage_is_noticed():
    good = write_record(1, "u", b"payload", 7, sha(b"payload"), None, "2024-01-01T00:00:00Z")
    assert [r.verified for r in read_records(good * 2)] == [True, True]
    changed = gzip.compress(gzip.decompress(good).replace(b"payload\r\n", b"pAyload\r\n"))
    assert not next(read_records(changed)).verified
    with pytest.raises(ValueError):
        list(read_records(good[:-9]))
