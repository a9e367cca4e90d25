"""Which existing paths a job may write over."""

import pytest

from demandcast.sources.outputs import check_replaceable


def test_output_of_a_failed_write_is_replaced(spark, tmp_path):
    path = tmp_path / "out"
    failing = spark.range(10).selectExpr("IF(id = 7, raise_error('made up for the test'), id) AS id")
    with pytest.raises(Exception, match="made up for the test"):
        failing.write.mode("overwrite").parquet(str(path))
    (path / "_temporary").mkdir(parents=True, exist_ok=True)
    check_replaceable(spark, str(path))
    spark.range(10).write.mode("overwrite").parquet(str(path))
    assert spark.read.parquet(str(path)).count() == 10


def test_foreign_files_are_left_alone(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            check_replaceable(spark, str(path))
