"""Publishing many forecast deliveries at once, so that readers see all of them or none.

Every publication is written to a folder of its own below ``root``, with one folder of delivery text
per submission.  It counts from the moment an empty marker file with its name exists, which is made
after everything else is written and checked.  Making a file is a single step on every file system,
object stores included.  Readers take the newest marked publication, so an earlier one stays readable
until then, and what a failed run wrote is never read.  Nothing is deleted.

    root/texts/<publication>/submission_id=<id>/part-*    the delivery texts
    root/published/<publication>                          the markers
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.delimited import FORECAST_COLUMNS, FORECAST_SEPARATOR

SUBMISSION = "submission_id"
DELIVERY_SCHEMA = f"semana int, pdv bigint, produto bigint, quantidade bigint, {SUBMISSION} bigint"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publications(spark: SparkSession, root: str) -> list[str]:
    """Names of the finished publications, oldest first."""
    folder, system = _file_system(spark, f"{root}/published")
    return sorted(entry.getPath().getName() for entry in system.listStatus(folder)) if system.exists(folder) else []


def next_publication(spark: SparkSession, root: str) -> str:
    """A name that sorts after all finished publications and that no other run uses."""
    done = publications(spark, root)
    number = int(done[-1].split("-")[0]) + 1 if done else 1
    return f"{number:08d}-{uuid.uuid4().hex}"


def texts_path(root: str, publication: str) -> str:
    return f"{root}/texts/{publication}"


def write_texts(rows: DataFrame, submissions: DataFrame, path: str) -> None:
    """One folder of delivery text for each of ``submissions``, those without ``rows`` holding a header alone.

    A submission's rows go to few files; adaptive execution splits one that is too large for a task.
    """
    out = rows.select(SUBMISSION, *FORECAST_COLUMNS).hint("rebalance", SUBMISSION)
    (out.write.partitionBy(SUBMISSION).option("header", True).option("sep", FORECAST_SEPARATOR).option("encoding", "UTF-8")
     .csv(path))
    header = F.lit(FORECAST_SEPARATOR.join(FORECAST_COLUMNS)).alias("value")
    empty = submissions.join(rows.select(SUBMISSION).distinct(), SUBMISSION, "left_anti").select(SUBMISSION, header)
    empty.write.mode("append").partitionBy(SUBMISSION).text(path)


def mark_published(spark: SparkSession, root: str, publication: str) -> None:
    """Let readers see the publication."""
    marker, system = _file_system(spark, f"{root}/published/{publication}")
    system.create(marker, False).close()


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest finished publication: ``submission_id`` and the delivery's columns."""
    done = publications(spark, root)
    if not done:
        return spark.createDataFrame([], DELIVERY_SCHEMA).select(SUBMISSION, *FORECAST_COLUMNS)
    reader = spark.read.schema(DELIVERY_SCHEMA).option("header", True).option("sep", FORECAST_SEPARATOR)
    return reader.option("mode", "FAILFAST").csv(texts_path(root, done[-1])).select(SUBMISSION, *FORECAST_COLUMNS)
