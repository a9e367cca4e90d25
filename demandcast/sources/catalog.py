"""File catalog: recognise the Parquet files of a landing folder by their column names.

A file's kind is the first signature whose columns it contains (names compared
exactly, order irrelevant):

1. ``transacoes`` - transaction_date, internal_store_id, internal_product_id, quantity
2. ``dim_pdv`` - pdv and zipcode, or pdv and categoria_pdv
3. ``dim_produto`` - internal_product_id and category, or product and categoria
4. otherwise ``desconhecido`` (also for files without a readable schema)

The classifier works on a listing DataFrame ``(path, columns)``: either a
manifest table, or the listing built here from the tables of a real folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.transactions import TRANSACTION_COLUMNS

log = logging.getLogger(__name__)

TRANSACTIONS = "transacoes"
STORE_DIM = "dim_pdv"
PRODUCT_DIM = "dim_produto"
UNKNOWN = "desconhecido"

# Kind signatures in priority order: each kind lists alternative column sets.
SIGNATURES: list[tuple[str, list[list[str]]]] = [
    (TRANSACTIONS, [["transaction_date", "internal_store_id", "internal_product_id", "quantity"]]),
    (STORE_DIM, [["pdv", "zipcode"], ["pdv", "categoria_pdv"]]),
    (PRODUCT_DIM, [["internal_product_id", "category"], ["product", "categoria"]]),
]

PARQUET_SUFFIX = ".parquet"
SCHEMA_READERS = 8


def _has_all(columns: Column, names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.coalesce(F.array_contains(columns, F.lit(name)), F.lit(False))
    return cond


def kind_of(columns: Column, signatures: Sequence[tuple[str, list[list[str]]]] = SIGNATURES) -> Column:
    """The kind of a file from its column-name array (first matching signature)."""
    expr = None
    for kind, alternatives in signatures:
        cond = F.lit(False)
        for names in alternatives:
            cond = cond | _has_all(columns, names)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit(UNKNOWN))


def classify(listing: DataFrame, signatures: Sequence[tuple[str, list[list[str]]]] = SIGNATURES) -> DataFrame:
    """``(path, kind)`` for every listed path ending exactly in '.parquet' (case matters)."""
    listed = listing.where(F.col("path").endswith(PARQUET_SUFFIX))
    return listed.select("path", kind_of(F.col("columns"), signatures).alias("kind"))


def resolve(classified: DataFrame, listing: DataFrame,
            required: Sequence[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """``(path, kind, missing, usable)`` for every recognised file (every file of a kind is used).

    ``missing`` lists, sorted, the required transaction columns a transaction file
    lacks; it is empty for other kinds.
    """
    known = classified.where(F.col("kind") != F.lit(UNKNOWN)).join(
        listing.select("path", "columns"), "path")
    need = F.array(*[F.lit(c) for c in required])
    empty = F.array().cast("array<string>")
    missing = F.when(F.col("kind") == F.lit(TRANSACTIONS),
                     F.array_sort(F.array_except(need, F.coalesce(F.col("columns"), empty)))).otherwise(empty)
    return known.select("path", "kind", missing.alias("missing"), (F.size(missing) == 0).alias("usable"))


def require_transactions(resolved: DataFrame) -> list[str]:
    """Paths of the transaction files; fails when there is none or one lacks a column.

    The listing has one row per file, so its transaction rows are small enough
    to bring to the driver, which needs the paths to plan the scan anyway.
    """
    rows = resolved.where(F.col("kind") == F.lit(TRANSACTIONS)).select("path", "missing").collect()
    if not rows:
        raise FileNotFoundError("no transaction file found")
    broken = [(r["path"], r["missing"]) for r in rows if r["missing"]]
    if broken:
        path, cols = broken[0]
        raise ValueError(f"transaction file {path} lacks column(s): {', '.join(cols)}")
    return sorted(r["path"] for r in rows)


def _read_schema(spark: SparkSession, path: str) -> tuple[str, list[str] | None, str | None]:
    try:
        types = dict(spark.read.parquet(path).dtypes)
        return path, list(types), types.get("transaction_date")
    except (Py4JJavaError, PySparkException) as error:
        log.warning("cannot read the columns of %s: %s", path, str(getattr(error, "java_exception", error)).splitlines()[0])
        return path, None, None


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, columns, date_type)`` for the Parquet tables directly in a folder.

    A table is an entry ending in '.parquet': one file, or a folder of part files.  Other folders
    are not looked into, so a copy kept in a subfolder counts nowhere.  Spark reads one footer per table,
    from any storage that it can read.  ``date_type`` is the type of ``transaction_date`` when the table has one.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = [entry.getPath() for entry in system.listStatus(root)]
    paths = sorted(e.toString() for e in entries if e.getName().endswith(PARQUET_SUFFIX) and not e.getName().startswith(("_", ".")))
    with ThreadPoolExecutor(SCHEMA_READERS) as pool:
        rows = list(pool.map(lambda path: _read_schema(spark, path), paths))
    return spark.createDataFrame(rows, "path string, columns array<string>, date_type string")


def transaction_tables(spark: SparkSession, folder: str, text_dates: bool = False) -> list[str]:
    """The transaction tables of a folder, single files and folders of part files alike.

    Tables whose sale date is text are read only with ``text_dates``; otherwise they are left to
    the ingest job, which quarantines what it cannot parse, and a warning names each of them.
    """
    listing = list_folder(spark, folder)
    resolved = resolve(listing.select("path", kind_of(F.col("columns")).alias("kind")), listing)
    found = set(require_transactions(resolved))
    if text_dates:
        return sorted(found)
    # One row per table.
    typed = listing.where(F.col("date_type").startswith("date") | F.col("date_type").startswith("timestamp"))
    chosen = found & {r["path"] for r in typed.select("path").collect()}
    for path in sorted(found - chosen):
        log.warning("left out %s: its sale date is text", path)
    if not chosen:
        raise FileNotFoundError("no transaction file with a typed sale date found")
    return sorted(chosen)
