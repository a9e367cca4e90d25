"""The upsert-by-key sink: replays replace, the latest batch wins, compaction changes nothing."""

from demandcast.streaming.upserts import batch_writer, compact, read_latest, read_totals, write_batch
from tests.compare import assert_same_rows

SCHEMA = "k long, v double"


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    write_batch(spark.createDataFrame([(1, 1.0), (2, 2.0)], SCHEMA), 0, table)
    write_batch(spark.createDataFrame([(2, 5.0), (3, 3.0)], SCHEMA), 1, table)
    write_batch(spark.createDataFrame([(2, 5.0), (3, 3.0)], SCHEMA), 1, table)
    got = sorted(tuple(r) for r in read_latest(spark, table, ["k"], ["v"]).collect())
    assert got == [(1, 1.0), (2, 5.0), (3, 3.0)]
    assert spark.read.parquet(f"{table}/changes").count() == 4


def test_compaction_keeps_the_resolved_table(spark, tmp_path):
    table = str(tmp_path / "t")
    write_batch(spark.createDataFrame([(1, 1.0), (2, 2.0)], SCHEMA), 0, table)
    write_batch(spark.createDataFrame([(2, 7.0)], SCHEMA), 1, table)
    before = read_latest(spark, table, ["k"], ["v"]).toPandas()
    compact(spark, table, ["k"], ["v"], 1)
    write_batch(spark.createDataFrame([(3, 3.0), (1, 9.0)], SCHEMA), 2, table)
    after = read_latest(spark, table, ["k"], ["v"]).toPandas()
    assert sorted(map(tuple, after.itertuples(index=False))) == [(1, 9.0), (2, 7.0), (3, 3.0)]
    compact(spark, table, ["k"], ["v"], 2)
    again = read_latest(spark, table, ["k"], ["v"]).toPandas()
    assert_same_rows(again, after)
    assert spark.read.parquet(f"{table}/snapshots").select("upto").distinct().count() == 2
    assert sorted(map(tuple, before.itertuples(index=False))) == [(1, 1.0), (2, 7.0)]


def test_increments_add_up_across_replays_and_snapshots(spark, tmp_path):
    table = str(tmp_path / "t")
    write = batch_writer(table, ["k"], ["v"], 2, SCHEMA, added=True)
    write(spark.createDataFrame([(1, 1.0), (2, 2.0)], SCHEMA), 0)
    for _ in range(2):
        write(spark.createDataFrame([(2, 5.0), (3, 3.0)], SCHEMA), 1)
    write(spark.createDataFrame([(3, 4.0)], SCHEMA), 2)
    got = sorted(tuple(r) for r in read_totals(spark, table, ["k"], ["v"], SCHEMA).collect())
    assert got == [(1, 1.0), (2, 7.0), (3, 7.0)]


def _land(spark, rows, folder):
    from demandcast.sources.transactions import POS_SCHEMA

    spark.createDataFrame(rows, POS_SCHEMA).coalesce(1).write.parquet(folder)


def _row(day, store, product, qty, loaded):
    """A transaction made up for the test: a January 2022 sale loaded in February."""
    import datetime as dt

    return (dt.date(2022, 1, day), store, product, 1, qty, qty, qty, dt.datetime(2022, 2, loaded))


def test_ewma_stream_revises_level_for_late_rows(spark, tmp_path):
    from demandcast.streaming import jobs

    base = str(tmp_path)
    # Weeks: 3-9 Jan is W01, 10-16 Jan W02, 17-23 Jan W03.
    _land(spark, [_row(3, 1, 1, 10.0, 1), _row(17, 1, 1, 30.0, 1), _row(10, 2, 1, 4.0, 1)], f"{base}/in/a")
    jobs.ewma_level_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c")
    first = {r.pdv: r.q_hat for r in jobs.read_level_table(spark, f"{base}/t").collect()}
    assert first == {1: 20.0, 2: 4.0}
    # A late row for W02 lands after a restart: the level is recomputed in week order.
    _land(spark, [_row(11, 1, 1, 20.0, 5), _row(12, 2, 1, None, 5)], f"{base}/in/b")
    jobs.ewma_level_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c")
    second = {r.pdv: r.q_hat for r in jobs.read_level_table(spark, f"{base}/t").collect()}
    assert second == {1: 0.5 * (0.5 * 10.0 + 0.5 * 20.0) + 0.5 * 30.0, 2: 4.0}


def test_ewma_stream_adds_up_a_week_over_restarts_without_state(spark, tmp_path):
    from demandcast.streaming import jobs

    base = str(tmp_path)
    for part, quantity in (("a", 1.0), ("b", 2.0), ("c", 4.0)):
        _land(spark, [_row(3, 1, 1, quantity, 1), _row(10, 1, 1, 1.0, 1)], f"{base}/in/{part}")
        jobs.ewma_level_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c", compact_every=2)
    assert [tuple(r) for r in jobs.read_level_table(spark, f"{base}/t").collect()] == [(1, 1, 5.0)]
    # Sums of all weeks in the memory of the executors would grow with the history.
    assert not (tmp_path / "c" / "state").exists()


def test_weekly_stream_restart_counts_each_file_once(spark, tmp_path):
    from demandcast.streaming import jobs

    base = str(tmp_path)
    _land(spark, [_row(3, 1, 1, 1.0, 1), _row(4, 1, 1, 2.0, 1), _row(3, None, 1, 5.0, 1)], f"{base}/in/a")
    run = dict(compact_every=1)
    jobs.weekly_sales_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c", **run)
    jobs.weekly_sales_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c", **run)
    _land(spark, [_row(5, 1, 1, 4.0, 3), _row(3, 1, 1, 1.0, 3)], f"{base}/in/b")
    jobs.weekly_sales_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c", **run)
    got = [tuple(r) for r in jobs.read_weekly_table(spark, f"{base}/t").collect()]
    assert got == [(1, 1, 2022, 1, 8.0, 8.0)]


def test_late_rows_move_the_alerts_of_silent_series(spark, tmp_path):
    import datetime as dt

    from demandcast.streaming import jobs

    def sale(day, product, qty=1.0, store=1):
        """A transaction made up for the test."""
        return (day, store, product, 1, qty, qty, qty, dt.datetime(2022, 6, 1))

    def alerts():
        jobs.silent_series_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c", compact_every=1)
        return sorted(tuple(r) for r in jobs.read_silence_alerts(spark, f"{base}/t").collect())

    base, day, late = str(tmp_path), dt.date(2022, 1, 3), dt.timedelta(days=28)
    # Product 2 sells again on the 28th day, which is no silence; a return is no sale.
    _land(spark, [sale(day, 1), sale(day, 1), sale(day, 2), sale(day + late, 2), sale(day + late, 1, -1.0)], f"{base}/in/a")
    assert alerts() == [(1, 1, day, day + late, None)]
    assert alerts() == [(1, 1, day, day + late, None)]
    # A late sale moves the alert of product 1; a row without a store makes it fall due, as that of product 2.
    moved, end = day + dt.timedelta(days=10), day + 2 * late
    _land(spark, [sale(moved, 1), sale(end, 9, store=None)], f"{base}/in/b")
    assert alerts() == [(1, 1, moved, moved + late, None), (1, 2, day + late, end, None)]
    _land(spark, [sale(end, 1)], f"{base}/in/c")
    assert alerts() == [(1, 1, moved, moved + late, end), (1, 2, day + late, end, None)]


def test_silence_alerts_resolve_the_table_once(spark, tmp_path):
    import datetime as dt

    from demandcast.streaming import jobs
    from tests.test_plans import plan_of

    base, day = str(tmp_path), dt.date(2022, 1, 3)
    # Transactions made up for the test: an undated one, one without a product, and a copy.
    _land(spark, [_row(3, 1, 1, 1.0, 1)] * 2 + [(None, *_row(3, 1, 1, 1.0, 1)[1:]), _row(31, 1, None, 1.0, 1)], f"{base}/in/a")
    jobs.silent_series_stream(spark, f"{base}/in", f"{base}/t", f"{base}/c")
    alerts = jobs.read_silence_alerts(spark, f"{base}/t")
    # The current date comes from the stored rows, not from a second resolved table.
    assert plan_of(alerts).count("hashpartitioning(pdv") == 1
    assert [tuple(r) for r in alerts.collect()] == [(1, 1, day, day + dt.timedelta(days=28), None)]
