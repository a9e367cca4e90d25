"""Plan shapes: filters reach the scan, only used columns are read, no Python in the hot path."""

from demandcast.operators import backtest, models, recurrent
from demandcast.plans import backtest as backtest_jobs
from demandcast.plans import forecast, jobs, outlook, validation


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_of(forecast.weekly_sales(spark, sf0001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(transaction_date,2022-01-01)" in pushed
    assert "LessThan(transaction_date,2023-01-01)" in pushed
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert scan == ("ReadSchema: struct<transaction_date:date,internal_store_id:bigint,internal_product_id:bigint,"
                    "quantity:double,net_value:double>")


def test_models_and_metrics_stay_in_the_jvm(spark, sf0001):
    for df in (backtest_jobs.backtest_scores(spark, sf0001), forecast.forecast_ewma(spark, sf0001),
               validation.validation_report(spark, sf0001)):
        plan = plan_of(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in plan


def test_no_pairwise_joins(spark, sf0001):
    for df in (backtest_jobs.backtest_aligned(spark, sf0001), forecast.forecast_naive4(spark, sf0001),
               validation.submission_holdout_score(spark, sf0001)):
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_backtest_shuffles_weekly_rows_once(spark, sf0001):
    wk = forecast.history(spark, sf0001)
    plan = backtest.aligned(wk)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [pdv") <= 2


def test_top_n_per_series_limits_before_the_shuffle(spark, sf0001):
    plan = plan_of(forecast.last_n_weeks(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_sample_limits_each_submission_before_the_shuffle(spark, sf0001):
    plan = plan_of(validation.forecast_sample(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_bucketed_weekly_table_skips_the_series_shuffle(spark, sf0001, tmp_path):
    from demandcast.operators import weekly
    from tests.compare import assert_same_rows

    table = weekly.save_bucketed(forecast.history(spark, sf0001), "weekly_bucketed_test",
                                 str(tmp_path / "weekly"), 8)
    levels = models.level_ewma(table)
    assert "Exchange" not in plan_of(levels)
    assert_same_rows(levels.toPandas(), models.level_ewma(forecast.history(spark, sf0001)).toPandas())
    spark.sql("DROP TABLE weekly_bucketed_test")


def test_models_keep_no_revenue(spark, sf0001):
    weekly = forecast.saved_quantities(forecast.history(spark, sf0001))
    assert weekly.columns == ["pdv", "produto", "ano_iso", "semana_iso", "quantidade"]


def test_delivery_checks_sort_no_lines(spark, tmp_path):
    (tmp_path / "part.csv").write_text("semana;pdv;produto;quantidade\n1;1;1;1\n")
    verdict = jobs.validate_delivery(spark, str(tmp_path))
    assert verdict.first()["passed"] and "SortAggregate" not in plan_of(verdict)


def test_recurrent_forecast_gathers_the_series_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(recurrent, "fit", lambda series: recurrent.RecurrentNet((0.0,) * recurrent.N_WEIGHTS))
    assert "Exchange" not in plan_of(forecast.recurrent_net_forecast(spark, sf0001))


def test_champions_are_chosen_and_forecast_from_one_shuffle_of_the_series(spark, sf0001, monkeypatch):
    frames, real = [], models.forecast_by_choice
    monkeypatch.setattr(models, "forecast_by_choice", lambda *args: frames.append(real(*args)) or frames[-1])
    written = jobs.champion_forecast(spark, sf0001)
    assert frames[0].exceptAll(written).count() == 0 and len(frames[0].collect()) == written.count()
    plan = plan_of(frames[0])
    # Merged partitions could hold more gathered series than a task has memory for.
    assert "ReusedExchange" in plan and "REPARTITION_BY_NUM" in plan
    assert not [line for line in plan.splitlines() if "hashpartitioning(pdv" in line and "ENSURE_REQUIREMENTS" in line]


def test_delivery_checks_keep_no_path_with_each_key(spark, tmp_path):
    (tmp_path / "part.csv").write_text("semana;pdv;produto;quantidade\n1;1;1;1\n1;1;1;2\n")
    verdict = jobs.validate_delivery(spark, str(tmp_path))
    assert tuple(verdict.first()) == (str(tmp_path), False, ["duplicate_keys"], 2)
    keys = [line for line in plan_of(verdict).splitlines() if line.startswith("Keys") and "semana" in line]
    assert keys and not any(str(tmp_path) in line for line in keys)
    assert tuple(jobs.validate_delivery(spark, f"{tmp_path}/none").first()) == (f"{tmp_path}/none", False, ["file"], 0)


def test_seasonal_forecast_merges_no_partitions_of_series(spark, sf0001, monkeypatch):
    plans, saved = [], outlook.saved
    monkeypatch.setattr(outlook, "saved", lambda frame, job: plans.append(plan_of(frame)) or saved(frame, job))
    outlook.seasonal_forecast_run(spark, sf0001)
    series = [line for line in plans[-1].splitlines() if "hashpartitioning(pdv" in line]
    # The means and the sales that they are joined to use the same division.
    assert series and all("REPARTITION_BY_NUM" in line for line in series)
