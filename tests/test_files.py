"""Text sources and sinks: line numbering, index round trip, result order, overwrite guard."""

from __future__ import annotations

import pytest
from builders import SAMPLE_ANSWER, SAMPLE_FILES, write_text_files

from cofriends import operators as ops
from cofriends.sources import (
    parse_friend_lines,
    read_friend_files,
)


def read_lines(spark, folder) -> list[str]:
    return [r["value"] for r in spark.read.text(str(folder)).collect()]


def test_line_numbers_hold_across_file_splits(spark, tmp_path):
    lines = [f"{i}, {i + 1} {i + 2}" for i in range(200)]
    write_text_files(tmp_path / "in", {"big.txt": lines})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        df = read_friend_files(spark, str(tmp_path / "in"))
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["value"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, v) for i, v in enumerate(lines)]


def test_command_line_runs_the_jobs(spark, tmp_path):
    from cofriends.__main__ import main

    write_text_files(tmp_path / "in", SAMPLE_FILES)
    out, index, again = tmp_path / "out", tmp_path / "index", tmp_path / "again"
    assert main(["all-pairs", str(tmp_path / "in"), str(out), "--index", str(index), "--files", "2"]) == 0
    assert main(["from-index", str(index), str(again)]) == 0
    first = read_lines(spark, out)
    assert len(first) == len(SAMPLE_ANSWER)
    assert sorted(first) == sorted(read_lines(spark, again))
    assert first[0] == "([100,200],[300,400])"
    roster_out = tmp_path / "roster"
    assert main(["roster", str(tmp_path / "in"), str(roster_out), "--members", "100,200,600"]) == 0
    assert sorted(read_lines(spark, roster_out)) == ["([100,200],[300,400])", "([200,600],[100])"]
