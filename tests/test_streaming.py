"""Text folder scans and the streaming jobs, on small feed files the tests write.

The feed lines are made up for the test; they include a blank line, a
header, a trailing carriage return, a resent line, a late line and a
timestamp in milliseconds.
"""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cinestat.session import fresh_dir
from cinestat.sources.text import scan_text_folder

from row_bags import bag

HOUR = 3600
T0 = 1_700_000_000 - 1_700_000_000 % HOUR

FILES = {
    "ratings/a.tsv": (T0 + 60, ["user_id\tmovie_id\trating\ttimestamp", f"1\t1\t5\t{T0 - 10}", f"2\t1\t3\t{T0 - 20}", ""]),
    "ratings/b.tsv": (T0 + HOUR + 60, [f"1\t1\t2\t{T0 + 100}", f"2\t1\t3\t{T0 - 20}", f"3\t2\t4\t{T0 - 5 * 86400}\r"]),
    "ratings/c.tsv": (T0 + 2 * HOUR + 60, [f"3\t2\t4\t{T0 - 3 * 86400}", f"4\t2\t1\t{(T0 + 2 * HOUR) * 1000}", "junk"]),
}


@pytest.mark.parametrize("splits", [800_000, 1])
def test_scan_text_folder_keeps_every_line(spark, monkeypatch, splits):
    monkeypatch.setattr("cinestat.sources.text.BROADCAST_SPLITS", splits)
    folder = fresh_dir(spark, "text-test")
    for name, (_, values) in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(v + "\n" for v in values))
    scanned = scan_text_folder(spark, folder)
    want = bag((v, name, i + 1) for name, (_, values) in FILES.items() for i, v in enumerate(values))
    assert bag(scanned.collect()) == want
    # Only split counts move, never a line.
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_scan_text_folder_names_odd_files(spark):
    folder = fresh_dir(spark, "text-names")
    names = ["a b.tsv", "a+b.tsv", "a%20b.tsv", "sub/\u00e9.tsv", "plain.tsv"]
    os.makedirs(os.path.join(folder, "sub"))
    for name in [*names, "empty.tsv"]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write("" if name == "empty.tsv" else "x\n\nx")
    scanned = scan_text_folder(spark, folder)
    assert bag(scanned.collect()) == bag((v, name, i) for name in names for i, v in ((1, "x"), (2, ""), (3, "x")))
    # The path is taken apart once per split, not for every line.
    assert "regexp_replace" not in scanned._jdf.queryExecution().executedPlan().toString()


def _land(folder, names):
    for name in names:
        arrival, values = FILES[name]
        table = pa.table({
            "value": values, "file_name": [name] * len(values),
            "line_no": pa.array(range(1, len(values) + 1), pa.int32()),
            "file_time": pa.array([arrival * 1_000_000] * len(values), pa.int64()).cast(pa.timestamp("us", tz="UTC")),
        })
        path = os.path.join(folder, name.replace("/", "_") + ".parquet")
        pq.write_table(table, path)
        os.utime(path, (arrival, arrival))
