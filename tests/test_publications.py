"""Deliveries are published whole or not at all; the texts of the submissions are made up for the test."""

import pytest
from pyspark.sql import functions as F

from demandcast.plans import jobs
from demandcast.sources import publications

HEADER = "semana;pdv;produto;quantidade"


def submissions(spark, texts):
    lines = [(number, n, line) for number, text in texts.items() for n, line in enumerate([HEADER, *text])]
    return spark.createDataFrame(lines, "submission_id long, line_no int, line string")


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_valid_submissions_are_published_as_plain_integers(spark, tmp_path):
    big = 2**63 - 1
    lines = submissions(spark, {1: [f" 01;{big};3.0;7", "2;1;1;0"], 2: ["9;1;1;1"], 3: []})
    expected = [(1, 1, big, 3, 7), (1, 2, 1, 1, 0)]
    assert rows(jobs.publish_submissions(spark, lines, str(tmp_path))) == expected
    assert rows(jobs.publish_submissions(spark, lines, str(tmp_path))) == expected
    newest = publications.texts_path(str(tmp_path), publications.publications(spark, str(tmp_path))[-1])
    for number, n_rows in ((1, 2), (3, 0)):
        verdict = jobs.validate_delivery(spark, f"{newest}/submission_id={number}").first()
        assert (verdict["passed"], verdict["n_rows"]) == (True, n_rows)
    assert not jobs.validate_delivery(spark, f"{newest}/submission_id=2").first()["passed"]


def test_a_failed_publication_leaves_the_earlier_deliveries(spark, tmp_path, monkeypatch):
    root, write = str(tmp_path), publications.write_texts
    first = rows(jobs.publish_submissions(spark, submissions(spark, {1: ["1;1;1;5"]}), root))

    def fails_midway(frame, valid, path):
        write(frame.where("submission_id = 1"), valid.where("submission_id = 1"), path)
        raise OSError("made up: the disk is full")

    changed = submissions(spark, {1: ["1;1;1;6"], 2: ["1;1;1;1"]})
    monkeypatch.setattr(publications, "write_texts", fails_midway)
    with pytest.raises(OSError):
        jobs.publish_submissions(spark, changed, root)
    assert rows(publications.read_published(spark, root)) == first
    # A text that was damaged on its way is found before it is published.
    monkeypatch.setattr(publications, "write_texts", lambda frame, valid, path: write(frame.withColumn("quantidade", F.lit(-1)), valid, path))
    with pytest.raises(jobs.ValidationFailed, match="sign"):
        jobs.publish_submissions(spark, changed, root)
    assert rows(publications.read_published(spark, root)) == first
    monkeypatch.undo()
    assert rows(jobs.publish_submissions(spark, changed, root)) == [(1, 1, 1, 1, 6), (2, 1, 1, 1, 1)]


def test_nothing_valid_publishes_nothing(spark, tmp_path):
    assert rows(publications.read_published(spark, str(tmp_path))) == []
    assert rows(jobs.publish_submissions(spark, submissions(spark, {5: ["x"]}), str(tmp_path))) == []
