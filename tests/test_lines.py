"""Deliveries are judged as one unit, however their lines are split over files and tasks."""

import gzip

import pytest

from demandcast.plans.jobs import validate_deliveries, validate_delivery
from demandcast.sources.delimited import delivery_text

HEADER = "semana;pdv;produto;quantidade"

# Deliveries made up for the test: file contents, failed checks, data lines.
DELIVERIES = {
    "clean parts": ([f"{HEADER}\n1;1;10;3\n", f"{HEADER}\r\n2;1;10;4\r\n", f"{HEADER}\n3;1;10;5"], [], 3),
    "header+only": ([f"{HEADER}\n"], [], 0),
    "repeated_key": ([f"{HEADER}\n1;1;10;3\n", f"{HEADER}\n01;1;10;4\n"], ["duplicate_keys"], 2),
    "second_header": ([f"{HEADER}\n{HEADER}\n1;1;10;3\n"], ["integers"], 2),
    "one_wrong_header": ([f"{HEADER}\n1;1;10;x\n", "1;1;10;3\n2;1;10;3\n"], ["header"], 2),
    "blank_line": ([f"{HEADER}\n\n1;1;10;3\n"], ["integers", "nulls"], 2),
    "marked": ([f"﻿{HEADER}\n1;1;10;3\n"], [], 1),
    "zero_bytes": ([""], ["file"], 0),
    "part_without_bytes": ([f"{HEADER}\n1;1;10;3\n", ""], [], 1),
}


@pytest.fixture
def inbox(tmp_path):
    for name, (texts, *_) in DELIVERIES.items():
        (tmp_path / "inbox" / name).mkdir(parents=True)
        for i, text in enumerate(texts):
            (tmp_path / "inbox" / name / f"{i}.csv").write_bytes(text.encode("utf-8"))
    (tmp_path / "inbox" / "no_files").mkdir()
    (tmp_path / "inbox" / "unreadable").mkdir()
    packed = gzip.compress(f"{HEADER}\n1;1;10;3\n".encode() * 50)
    (tmp_path / "inbox" / "unreadable" / "broken.csv.gz").write_bytes(packed[:20])
    return str(tmp_path / "inbox")


@pytest.mark.parametrize("block", ["16", "1g"])
def test_verdicts_on_many_deliveries(spark, inbox, block):
    wanted = {name: (checks, n) for name, (_, checks, n) in DELIVERIES.items()}
    wanted |= {name: (["file"], 0) for name in ("no_files", "missing", "unreadable")}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        expected = spark.createDataFrame([("no_files",), ("missing",), ("zero_bytes",)], "delivery string")
        got = validate_deliveries(spark, inbox, expected).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.delivery: (list(r.failed_checks), r.n_rows) for r in got} == wanted
    assert all(r.passed == (not r.failed_checks) for r in got)


@pytest.mark.parametrize("name, checks", [("clean parts", []), ("clean parts/1.csv", []), ("repeated_key", ["duplicate_keys"]),
                                          ("zero_bytes/0.csv", ["file"]), ("no_files", ["file"]), ("absent", ["file"])])
def test_verdict_on_one_delivery(spark, inbox, name, checks):
    [row] = validate_delivery(spark, f"{inbox}/{name}").collect()
    assert (row.passed, list(row.failed_checks)) == (not checks, checks)


def test_absent_delivery_has_no_text(spark, tmp_path):
    assert [frame.count() for frame in delivery_text(spark, str(tmp_path / "absent"))] == [0, 0]
