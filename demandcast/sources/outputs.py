"""Guarding output paths before a job replaces them.

Jobs write with overwrite mode so that a rerun replaces its previous result.
Before that, ``check_replaceable`` makes sure the target is either absent or a
Spark output: a folder with nothing but what a Spark write leaves, finished or
not.  So a failed write can be rerun, and foreign files are never deleted.  The check uses the
Hadoop file system of the session, so it works for every scheme Spark reads.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

#: Names that a Spark write gives to part files, partition folders, markers and work folders.
WRITTEN = re.compile(r"\.?(part-\d+|_SUCCESS|_temporary|_committed_|_started_|\.spark-staging|[^/=]+=)")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` when ``path`` exists and holds anything but Spark output."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return
    names = [entry.getPath().getName() for entry in fs.listStatus(target)]
    foreign = [n for n in names if not WRITTEN.match(n)]
    if foreign or not fs.getFileStatus(target).isDirectory():
        raise FileExistsError(f"{path} holds files that no Spark job wrote ({', '.join(foreign[:3])}); not replacing it")
