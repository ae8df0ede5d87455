from __future__ import annotations

import gzip
import hashlib
import re
from pathlib import Path

from cinestat.llm import warc


def test_archives_give_back_every_payload(spark, tmp_path):
    mark = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"  # made up to look like the start of a record
    long, exact = "é<p>\r\n\r\n</p>" * 900, "x" * 100
    rows = [
        (1, "http://a/1", None), (2, None, ""), (3, "http://a/3 \r\nX: y", long), (4, "u", long), (2**60 + 1, "u", long), (5, "u", "x" * 99),
        (6, "u", "x" * 99), (7, "u", exact), (8, "u", exact), (8, "u", exact), (None, "u", exact), (9, "u", mark * 60),
        (10, "u", "WARC/1.1\r\n"), (11, "u", "\r\n\r\n"), (12, "u", "\r\n\r\nWARC/1.1"), (13, "u", "y" * 1400), (None, None, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = tmp_path / "archives"
    warc.write_archives(pages, str(path), chunk_chars=700)
    got = warc.read_archives(spark, str(path)).collect()
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = min(i for i, _, h in rows if (h or "") == (html or "") and i is not None)
        again = len(data) >= 100 and page_id != first
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    for file in path.glob("*.gz"):
        text = gzip.decompress(file.read_bytes()).decode()
        while text:  # the files are valid for any reader that goes by Content-Length
            head, _, rest = text.partition("\r\n\r\n")
            assert head.startswith("WARC/1.1\r\n")
            names = [line.split(": ")[0] for line in head.split("\r\n")[1:]]
            assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length"} <= set(names) and len(names) == len(set(names))
            assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", head)
            size = int(head.rpartition("Content-Length: ")[2].split("\r\n")[0])
            data = rest.encode()
            assert data[size : size + 4] == b"\r\n\r\n"
            text = data[size + 4 :].decode()


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
