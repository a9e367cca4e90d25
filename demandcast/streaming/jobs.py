"""Streaming jobs: weekly sales, EWMA levels, weekly loads, feed ingest and alerts for silent series.

Each job reads the files landing in a folder, keeps its progress in a
checkpoint folder and upserts what changed into a table folder (see
``upserts``).  With ``available_now`` the query processes everything that has
landed and stops, which suits scheduled runs; otherwise it keeps running.

State sizes: the weekly aggregations keep one state row per store-product-week
key.  For large state use the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
The EWMA levels need no state: each batch stores the weekly sums that it adds, and the levels of the
series it touches are recomputed from the stored sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.functions.calendar import HISTORY_YEAR
from demandcast.operators.ingest import classify_feeds, kept_rows, quarantined_rows
from demandcast.operators.models import level_ewma
from demandcast.operators.silences import SILENCE_SCHEMA, SILENCE_VALUES, SILENT_DAYS, due_alerts, series_silences
from demandcast.operators.weekly import WEEKLY_COLUMNS, WEEKLY_KEYS, merge_weekly, weekly_sales
from demandcast.sources.transactions import POS_SCHEMA, TEXT_FEED_SCHEMA, select_transactions
from demandcast.streaming.upserts import BATCH, batch_writer, read_changes, read_latest, read_stored, read_totals

WEEKLY_LOADS_SCHEMA = ("load_id bigint, pdv bigint, produto bigint, ano_iso int, semana_iso int, "
                       "quantidade double, faturamento double, loaded_at timestamp_ntz")
WEEKLY_SCHEMA = "pdv bigint, produto bigint, ano_iso int, semana_iso int, quantidade double, faturamento double"
QUANTITY_SCHEMA = "pdv bigint, produto bigint, ano_iso int, semana_iso int, quantidade double"
LEVEL_KEYS = ["pdv", "produto"]
LEVEL_SCHEMA = "pdv bigint, produto bigint, q_hat double"
WEEKLY_VALUES = WEEKLY_COLUMNS[len(WEEKLY_KEYS):]
# Batches between snapshots of an upserted table.
COMPACT_EVERY = 20


def _read_stream(spark: SparkSession, folder: str, schema, max_files: int | None) -> DataFrame:
    """Files landing anywhere under ``folder`` (nested batch or date folders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(frame: DataFrame, write, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
    return query


def weekly_sales_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        year: int = HISTORY_YEAR, max_files: int | None = None,
                        available_now: bool = True, allowed_lateness: str | None = None,
                        compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the weekly sales table current from transaction files, late rows included.

    By default the weekly sums are a streaming aggregation without a watermark,
    so a row arriving any time after its sale still updates its week; each
    micro-batch upserts the weeks it changed.  With ``allowed_lateness`` (for
    example ``"90 days"``) the aggregation also groups on the Monday-aligned
    event-time week and keeps a watermark, so the state of weeks older than
    the lateness bound is dropped; rows later than that bound are then ignored.
    """
    rows = select_transactions(_read_stream(spark, source, POS_SCHEMA, max_files))
    extra = []
    if allowed_lateness:
        # Midnight UTC of the sale date, whatever the session time zone, so windows align with ISO weeks.
        rows = rows.withColumn("event_time", F.timestamp_seconds(F.unix_date("transaction_date") * 86400))
        rows = rows.withWatermark("event_time", allowed_lateness)
        # 1970-01-01 is a Thursday, so a four-day offset starts the windows on Mondays.
        extra = [F.window("event_time", "7 days", "7 days", "4 days")]
    weekly = weekly_sales(rows, year, extra_keys=extra)
    write = batch_writer(table_path, WEEKLY_KEYS, WEEKLY_VALUES, compact_every, WEEKLY_SCHEMA)
    return _finish(_start(weekly, write, checkpoint, "update", available_now), available_now)


def weekly_loads_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True,
                        compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Merge weekly reports into the weekly table as each load lands."""
    loads = _read_stream(spark, source, WEEKLY_LOADS_SCHEMA, max_files)
    write = batch_writer(table_path, WEEKLY_KEYS, WEEKLY_VALUES, compact_every, WEEKLY_SCHEMA)
    return _finish(_start(merge_weekly(loads), write, checkpoint, "update", available_now), available_now)


def read_weekly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current weekly table written by a weekly stream."""
    return read_latest(spark, table_path, WEEKLY_KEYS, WEEKLY_VALUES, WEEKLY_SCHEMA).select(*WEEKLY_COLUMNS)


def _level_writer(table_path: str, alpha: float, year: int, compact_every: int | None):
    """A ``foreachBatch`` function: store the weekly sums that a batch of transactions adds, then the levels of its series.

    Levels are recomputed from all weeks of a changed series, so a late row revises its level.
    """
    weekly_path, levels_path = f"{table_path}/weekly", f"{table_path}/levels"
    store_weeks = batch_writer(weekly_path, WEEKLY_KEYS, ["quantidade"], compact_every, QUANTITY_SCHEMA, added=True)
    store_levels = batch_writer(levels_path, LEVEL_KEYS, ["q_hat"], compact_every, LEVEL_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_weeks(weekly_sales(batch, year).drop("faturamento"), batch_id)
        spark = batch.sparkSession
        changed = read_changes(spark, weekly_path, QUANTITY_SCHEMA).where(F.col(BATCH) == batch_id).select(*LEVEL_KEYS)
        weekly = read_totals(spark, weekly_path, WEEKLY_KEYS, ["quantidade"], QUANTITY_SCHEMA)
        store_levels(level_ewma(weekly.join(changed.distinct(), LEVEL_KEYS, "left_semi"), alpha), batch_id)
    return write


def ewma_level_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      alpha: float = 0.5, year: int = HISTORY_YEAR, max_files: int | None = None,
                      available_now: bool = True, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep each series' EWMA level current as transactions land, late rows revising it."""
    rows = select_transactions(_read_stream(spark, source, POS_SCHEMA, max_files))
    return _finish(_start(rows, _level_writer(table_path, alpha, year, compact_every), checkpoint, "append", available_now),
                   available_now)


def read_level_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, f"{table_path}/levels", LEVEL_KEYS, ["q_hat"], LEVEL_SCHEMA)


def silent_series_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str, days: int = SILENT_DAYS,
                         max_files: int | None = None, available_now: bool = True,
                         compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Keep the silences of every store-product series current as transactions land.

    A late row can end, move or split a silence, so a batch rewrites the silences of the series it
    touches.  Read the alerts with ``read_silence_alerts`` and the same ``days``.
    """
    silences = series_silences(select_transactions(_read_stream(spark, source, POS_SCHEMA, max_files)), days)
    write = batch_writer(table_path, LEVEL_KEYS, SILENCE_VALUES, compact_every, SILENCE_SCHEMA)
    return _finish(_start(silences, write, checkpoint, "update", available_now), available_now)


def read_silence_alerts(spark: SparkSession, table_path: str, days: int = SILENT_DAYS) -> DataFrame:
    """The alerts due by now, which is the latest sale date that has arrived from any series.

    Alerts fall due by reading, so a series that sends no more rows gets its alert without any work
    in the stream.  New alerts since an earlier look are those with a later ``alert_date``, and those
    that late rows moved.
    """
    # The latest date of a series never goes back, so the stored rows have the same greatest date as the current table.
    stored = read_stored(spark, table_path, SILENCE_SCHEMA)
    return due_alerts(read_latest(spark, table_path, LEVEL_KEYS, SILENCE_VALUES, SILENCE_SCHEMA), days, stored)


def transactions_stream_ingest(spark: SparkSession, pos_source: str, text_source: str, table_path: str,
                               checkpoint: str, max_files: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Ingest both feeds as files land: kept and quarantined rows appended exactly once.

    Each micro-batch's classified rows are stored under its batch id, so a
    replayed batch replaces its own rows.
    """
    rows = classify_feeds(_read_stream(spark, pos_source, POS_SCHEMA, max_files),
                          _read_stream(spark, text_source, TEXT_FEED_SCHEMA, max_files))
    return _finish(_start(rows, batch_writer(table_path), checkpoint, "append", available_now), available_now)


def read_ingested(spark: SparkSession, table_path: str, status: str = "kept") -> DataFrame:
    """Every row the ingest stream classified with ``status`` (append semantics: no key resolution)."""
    columns = classify_feeds(spark.createDataFrame([], POS_SCHEMA), spark.createDataFrame([], TEXT_FEED_SCHEMA)).schema
    rows = read_changes(spark, table_path, ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in columns))
    return kept_rows(rows) if status == "kept" else quarantined_rows(rows)
