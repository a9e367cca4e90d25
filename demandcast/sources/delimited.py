"""Delimited text files: forecast deliveries and backtest reports.

Forecast files are ';'-separated UTF-8 text with the header
``semana;pdv;produto;quantidade`` and integer fields only.  Spark writes a
folder of part files, each with its own header; ``single_file`` asks for one
part.

IDs are 64-bit integers and never pass through a double: they are written
from ``bigint`` columns and parsed back from text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.text import parse_integer
from demandcast.sources.outputs import check_replaceable

FORECAST_COLUMNS = ["semana", "pdv", "produto", "quantidade"]
FORECAST_SEPARATOR = ";"
FILES_SCHEMA = "file string, length bigint, ended boolean"
#: Names of files that Spark unpacks while it reads them.
PACKED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
READERS = 8
LINES_SCHEMA = "file string, block_start bigint, position bigint, n_bytes int, line string"


def write_forecast_csv(forecast: DataFrame, path: str, single_file: bool = False,
                       sep: str = FORECAST_SEPARATOR) -> None:
    """Write a forecast as delimited text with a header, replacing what ``path`` held.

    ``single_file`` writes one part sorted by step, store and product (one task
    writes it, so keep it for deliveries that must be a single file).
    """
    check_replaceable(forecast.sparkSession, path)
    out = forecast.select(*[F.col(c).cast("long" if c != "semana" else "int") for c in FORECAST_COLUMNS])
    if single_file:
        out = out.orderBy(*FORECAST_COLUMNS[:3]).coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("sep", sep).option("encoding", "UTF-8")
     .csv(path))


def read_forecast_csv(spark: SparkSession, path: str, sep: str = FORECAST_SEPARATOR) -> DataFrame:
    """Read a forecast folder back as ``(semana int, pdv, produto, quantidade bigint)``.

    Fields are read as text and parsed as integers, so IDs keep all 64 bits.
    """
    schema = ", ".join(f"{c} string" for c in FORECAST_COLUMNS)
    raw = spark.read.option("header", True).option("sep", sep).option("enforceSchema", False).schema(schema).csv(path)
    return raw.select(parse_integer(F.col("semana")).cast("int").alias("semana"),
                      *[parse_integer(F.col(c)).alias(c) for c in FORECAST_COLUMNS[1:]])


def write_report_csv(frame: DataFrame, path: str) -> None:
    """Write a small report as comma-separated text with a header, as one part."""
    check_replaceable(frame.sparkSession, path)
    frame.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def cut_off_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of the compressed files ``paths`` whose text can't be unpacked to the end.

    All are read in one pass; only if that fails is each file read alone.
    """
    def fails(*some: str) -> bool:
        try:
            spark.read.option("ignoreCorruptFiles", False).text(list(some)).count()
        except (Py4JJavaError, PySparkException):
            return True
        return False

    if not paths or not fails(*paths):
        return []
    with ThreadPoolExecutor(READERS) as pool:
        return [path for path, bad in zip(paths, pool.map(fails, paths), strict=True) if bad]


def delivery_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The files below ``path`` (a file or a folder) and their lines; both empty if it is absent.

    Files are ``(file, length, ended)``; ``ended`` says of a compressed file whether its text could be
    unpacked to the end, and is null for plain text.  Lines are ``(file, block_start, position, n_bytes, line)``: Spark
    splits large files over many tasks, so a file's first line is the one with the smallest
    ``position`` among those whose block starts at 0.  ``n_bytes`` counts the line with its line
    end, which shows whether a file was read whole: an unreadable one gives no lines, not an error.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("ignoreCorruptFiles", True)
    try:
        files = reader.format("binaryFile").load(path)
        lines = reader.option("lineSep", "\n").format("text").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FILES_SCHEMA), spark.createDataFrame([], LINES_SCHEMA)
    listed = files.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("length"), "path")
    packed = [row["path"] for row in listed.where(F.lower("path").rlike(PACKED) & (F.col("length") > 0)).select("path").collect()]
    cut_off = cut_off_files(spark, packed)
    ended = F.when(F.col("path").isin(packed), ~F.col("path").isin(cut_off))
    return (listed.select("file", "length", ended.alias("ended")),
            lines.select(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("block_start"),
                         F.monotonically_increasing_id().alias("position"),
                         (F.octet_length("value") + 1).alias("n_bytes"),
                         F.rtrim("value", F.lit("\r")).alias("line")))


def folder_below(spark: SparkSession, folder: str, file: Column) -> Column:
    """The name of the folder directly below ``folder`` in which ``file`` (a file address) lies."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    above = system.makeQualified(root).toUri().getPath().rstrip("/")
    plain = F.url_decode(F.replace(F.regexp_replace(file, "^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return F.substring_index(F.substr(plain, F.lit(len(above) + 2)), "/", 1)
