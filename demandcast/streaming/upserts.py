"""Upsert-by-key tables fed by streaming micro-batches.

``write_batch`` stores one micro-batch's changed rows under ``changes/batch_id=<n>``;
rerunning the same batch overwrites exactly that partition.  ``read_latest``
resolves the current table: per key, the values of the highest batch id.
``read_totals`` does so for tables whose batches hold what they add: per key, the sums over all batches.

``compact`` writes the resolved table as ``snapshots/upto=<n>`` (n = the last
batch it covers).  Readers then take the newest snapshot and only the batches
after it, both selected by partition pruning, so reading stays proportional to
the table plus recent changes however many batches have run.  Nothing is
deleted; older snapshots and batches can be removed by retention outside the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
UPTO = "upto"


def write_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Store a micro-batch's rows under its batch id (idempotent on replay)."""
    (batch.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(f"{table_path}/changes"))


def read_changes(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """All rows that batches wrote; with a ``schema``, a table without a row yet is empty, not an error."""
    reader = spark.read.schema(f"{schema}, {BATCH} bigint") if schema else spark.read
    return reader.parquet(f"{table_path}/changes")


def read_stored(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """The newest snapshot and the batches after it, which make up the current table; a key can have several rows."""
    changes = read_changes(spark, table_path, schema)
    try:
        snapshots = spark.read.parquet(f"{table_path}/snapshots")
        newest = snapshots.agg(F.max(UPTO)).scalar()
        snapshot = snapshots.where(F.col(UPTO) == newest).drop(UPTO)
        changes = changes.where(F.col(BATCH) > newest).unionByName(snapshot)
    except AnalysisException:
        pass
    return changes


def _resolved(spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str],
              schema: str | None = None, added: bool = False) -> DataFrame:
    """Per key, the latest ``values`` (with ``added`` their sums) and the last batch that wrote some."""
    changes = read_stored(spark, table_path, schema)
    if added:
        return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values], F.max(BATCH).alias(BATCH))
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in [*values, BATCH]])


def read_latest(spark: SparkSession, table_path: str, keys: Sequence[str],
                values: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current table: for every key, the values written by the latest batch."""
    return _resolved(spark, table_path, keys, values, schema).drop(BATCH)


def read_totals(spark: SparkSession, table_path: str, keys: Sequence[str],
                values: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current table of batches that hold increments: for every key, the sums of the values."""
    return _resolved(spark, table_path, keys, values, schema, added=True).drop(BATCH)


def compact(spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str],
            upto: int, schema: str | None = None, added: bool = False) -> None:
    """Write the table resolved through batch ``upto`` as a new snapshot partition."""
    resolved = _resolved(spark, table_path, keys, values, schema, added).where(F.col(BATCH) <= upto)
    (resolved.withColumn(UPTO, F.lit(int(upto)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(UPTO).parquet(f"{table_path}/snapshots"))


def batch_writer(table_path: str, keys: Sequence[str] | None = None, values: Sequence[str] | None = None,
                 compact_every: int | None = None, schema: str | None = None, added: bool = False):
    """A ``foreachBatch`` function: store the batch, and compact every ``compact_every`` batches.

    ``added`` says that batches hold increments, to be read with ``read_totals``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table_path)
        if compact_every and keys and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table_path, keys, values or [], batch_id, schema, added)
    return write
