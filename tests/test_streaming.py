"""The foldable store and the streaming jobs on small landed batches."""

from __future__ import annotations

import datetime
import re
from itertools import combinations

import pytest
from builders import LINES_SCHEMA
from cofriends.streaming import (
    start_malformed_lines_stream,
    start_request_sessions_stream,
)
from cofriends.streaming.streams import PAIR_REQUESTS_SCHEMA

DAY = datetime.datetime(2026, 11, 1)


def batch(spark, name, lines):
    rows = [(name, i + 1, v, DAY) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


FIRST = ["1, 7 8", "2, 7", "", "3, 9"]
SECOND = ["4, 7 9", "2, 8", "5", "3, 7"]


def stored_files(folder):
    return {f: f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_malformed_stream_reports_each_row_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    batch(spark, "a.txt", FIRST).write.parquet(landing, mode="append")
    start_malformed_lines_stream(spark, landing, out, ckpt).awaitTermination()
    batch(spark, "b.txt", SECOND).write.parquet(landing, mode="append")
    start_malformed_lines_stream(spark, landing, out, ckpt).awaitTermination()
    start_malformed_lines_stream(spark, landing, out, ckpt).awaitTermination()
    got = sorted((r["file_name"], r["line_no"], r["reason"]) for r in spark.read.parquet(out).collect())
    assert got == [("a.txt", 3, "empty"), ("b.txt", 3, "no_list")]


def test_sessions_close_once_later_requests_have_come(spark, tmp_path):
    def asked(minute, late=0, client="web"):
        return (minute, "a", "b", DAY + datetime.timedelta(minutes=minute), DAY + datetime.timedelta(minutes=minute + late), client)

    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))
    day = 24 * 60
    waves = [
        [asked(0), asked(20), asked(70), asked(5, client=None)],
        [asked(45, late=300), asked(10, client="ios"), (None, None, None, None, None, "web")],
        [asked(9 * day)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, PAIR_REQUESTS_SCHEMA).write.mode("append").parquet(landing)
        start_request_sessions_stream(spark, landing, out, progress).awaitTermination()
    rows = spark.read.parquet(out).collect()
    got = {(r["client"], (r["started_at"] - DAY).seconds // 60, (r["last_asked_at"] - DAY).seconds // 60, r["n_requests"], r["n_late"]) for r in rows}
    assert len(rows) == 3 and got == {("web", 0, 70, 4, 1), (None, 5, 5, 1, 0), ("ios", 10, 10, 1, 0)}
