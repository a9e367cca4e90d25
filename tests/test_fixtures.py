"""Small hand-built inputs with known answers, one per semantic rule."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from demandcast.functions import calendar
from demandcast.functions.metrics import metric_columns
from demandcast.operators import backtest, folds, models, validation, weekly
from demandcast.sources import catalog, dimensions, transactions
from demandcast.sources.transactions import TRANSACTIONS_SCHEMA

D = dt.date


def test_weekly_sales_iso_weeks_and_calendar_year(spark):
    # Transactions made up for the test.
    rows = [
        (D(2021, 12, 31), 1, 10, 9.0, 90.0),   # previous calendar year: dropped
        (D(2022, 1, 1), 1, 10, 1.0, 10.0),     # belongs to 2021-W52
        (D(2022, 1, 2), 1, 10, 2.0, 20.0),     # Sunday ends the week
        (D(2022, 1, 3), 1, 10, 4.0, 40.0),     # Monday starts W01
        (D(2022, 1, 9), 1, 10, -1.5, -15.0),   # fractional return kept
        (D(2022, 12, 31), 1, 10, 6.0, 60.0),   # 2022-W52
        (D(2023, 1, 1), 1, 10, 9.0, 90.0),     # next calendar year: dropped
        (D(2022, 3, 1), None, 10, 5.0, 50.0),  # null store: dropped
        (D(2022, 3, 1), 2, 20, None, None),    # all-null sums are 0
        (None, 1, 10, 5.0, 50.0),              # null date: dropped
    ]
    txn = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    got = sorted(tuple(r) for r in weekly.weekly_sales(txn, 2022).collect())
    assert got == [(1, 10, 2021, 52, 3.0, 30.0), (1, 10, 2022, 1, 2.5, 25.0),
                   (1, 10, 2022, 52, 6.0, 60.0), (2, 20, 2022, 9, 0.0, 0.0)]


MODEL_CASES = [
    # (weeks, quantities, trailing mean, its units, ewma, its units)
    ([1, 2, 3, 4, 5], [10, 20, 30, 40, 50], 35.0, 35, 40.625, 41),
    ([1], [7], 7.0, 7, 7.0, 7),
    ([1, 2], [2, 3], 2.5, 2, 2.5, 2),
    ([1, 2], [3, 4], 3.5, 4, 3.5, 4),
    ([1, 4], [8, 4], 6.0, 6, 6.0, 6),
    ([1, 2, 3, 4], [8, 0, 0, 4], 3.0, 3, 3.0, 3),
    ([1, 2], [2, -10], -4.0, 0, -4.0, 0),
]


@pytest.fixture(scope="module")
def model_weekly(spark):
    rows = []
    for series, (weeks, qs, *_rest) in enumerate(MODEL_CASES):
        rows += [(series, 1, 2022, w, float(q), 0.0) for w, q in zip(weeks, qs)]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "pdv long, produto long, ano_iso int, semana_iso int, "
                                       "quantidade double, faturamento double").repartition(3)


def test_levels_and_forecasts(model_weekly):
    naive = {r.pdv: r.q_hat for r in models.level_naive(model_weekly).collect()}
    ewma = {r.pdv: r.q_hat for r in models.level_ewma(model_weekly, 0.5).collect()}
    f_naive = models.forecast(model_weekly, models.naive(4), 4).collect()
    f_ewma = models.forecast(model_weekly, models.ewma_model(0.5), 4).collect()
    for series, (_w, _q, mean, mean_units, level, level_units) in enumerate(MODEL_CASES):
        assert naive[series] == pytest.approx(mean)
        assert ewma[series] == pytest.approx(level)
        assert {r.quantidade for r in f_naive if r.pdv == series} == {mean_units}
        assert {r.quantidade for r in f_ewma if r.pdv == series} == {level_units}
        assert sorted(r.semana for r in f_ewma if r.pdv == series) == [1, 2, 3, 4]


def test_last_n_weeks_keeps_old_rows(model_weekly):
    kept = model_weekly.transform(models.last_n_weeks).where("pdv = 0").orderBy("recency").collect()
    assert [(r.semana_iso, r.recency) for r in kept] == [(5, 1), (4, 2), (3, 3), (2, 4)]


def test_alpha_one_gives_last_value_and_constant_series_keeps_level(spark):
    rows = [(1, 1, 2022, w, q, 0.0) for w, q in [(1, 5.0), (2, 9.0), (7, 2.0)]]
    rows += [(2, 1, 2022, w, 0.1, 0.0) for w in range(1, 30)]
    wk = spark.createDataFrame(rows, "pdv long, produto long, ano_iso int, semana_iso int, "
                                     "quantidade double, faturamento double")
    last = {r.pdv: r.q_hat for r in models.level_ewma(wk, 1.0).collect()}
    assert last[1] == 2.0
    for alpha in (0.3, 0.5, 0.7):
        const = {r.pdv: r.q_hat for r in models.level_ewma(wk, alpha).collect()}
        assert const[2] == 0.1


@pytest.mark.parametrize("n_weeks, expected", [
    (4, [(2022, 52, 1), (2023, 1, 2), (2023, 2, 3), (2023, 3, 4)]),
    (5, [(2022, 52, 1), (2023, 1, 2), (2023, 2, 3), (2023, 3, 4), (2023, 4, 5)]),
    (9, [(2022, 52, 1), (2023, 1, 2), (2023, 2, 3), (2023, 3, 4), (2023, 4, 5), (2023, 5, 6)]),
])
def test_horizon_calendar(spark, n_weeks, expected):
    assert calendar.horizon_weeks(n_weeks=n_weeks) == expected
    got = [tuple(r) for r in calendar.horizon_calendar(spark, n_weeks=n_weeks).orderBy("semana").collect()]
    assert got == expected


@pytest.mark.parametrize("pairs, expected", [
    ([(10, 8), (0, 1), (-2, 0), (4, 0)], (0.5625, 0.6, 2.25, 2.5, 4)),
    ([(0, 1), (0, 1)], (2e8, None, 1.0, 1.0, 2)),
    ([(5, 5)], (0.0, 0.0, 0.0, 0.0, 1)),
])
def test_metrics(spark, pairs, expected):
    df = spark.createDataFrame([(float(y), int(f)) for y, f in pairs], "y double, yhat long")
    got = df.agg(*metric_columns(F.col("y"), F.col("yhat"))).collect()[0]
    for value, want in zip(got, expected):
        if want is None:
            assert value is None
        else:
            assert value == pytest.approx(want, rel=1e-6)


def _axis(spark, n):
    return spark.createDataFrame([(2022, w + 1, w) for w in range(n)], "ano_iso int, semana_iso int, idx int")


@pytest.mark.parametrize("n, horizon, n_folds, origins", [
    (53, 4, 6, [16, 22, 28, 35, 41, 48]),
    (53, 5, 6, [16, 22, 28, 34, 40, 47]),
    (53, 4, 1, [16]),
    (23, 4, 6, [16, 17, 18]),
    (21, 4, 6, [16]),
    (19, 4, 6, [16]),
    (17, 4, 6, [16]),
])
def test_rolling_origins(spark, n, horizon, n_folds, origins):
    got = folds.rolling_origins(_axis(spark, n), horizon, n_folds, 16).orderBy("fold").collect()
    assert [r.origin_idx for r in got] == origins
    assert [r.fold for r in got] == list(range(1, len(origins) + 1))
    assert [r.n_test_weeks for r in got] == [max(0, min(horizon, n - 1 - o)) for o in origins]


def test_fold_without_test_weeks_has_no_scores(spark):
    rows = [(1, 1, 2022, w, 1.0, 0.0) for w in range(1, 18)]
    wk = spark.createDataFrame(rows, "pdv long, produto long, ano_iso int, semana_iso int, "
                                     "quantidade double, faturamento double")
    assert backtest.scores(backtest.aligned(wk)).count() == 0


def test_backtest_single_fold(spark):
    rows = [(1, 1, 2022, w, 2.0 * w, 0.0) for w in range(1, 22)]   # A
    rows += [(2, 1, 2022, 19, 4.0, 0.0)]                             # B: cold start
    rows += [(3, 1, 2022, 3, 100.0, 0.0)]                            # C: forecast, never scored
    wk = spark.createDataFrame(rows, "pdv long, produto long, ano_iso int, semana_iso int, "
                                     "quantidade double, faturamento double")
    pairs = backtest.aligned(wk)
    a_forecast = {r.model: r.yhat for r in pairs.where("pdv = 1").collect()}
    assert a_forecast == {"ewma_a0.5": 32, "naive4": 31}
    assert {r.yhat for r in pairs.where("pdv = 2").collect()} == {0}
    scores = {r.model: r for r in backtest.scores(pairs).collect()}
    ew, nv = scores["ewma_a0.5"], scores["naive4"]
    assert (ew.fold, ew.n_rows, nv.n_rows) == (1, 5, 5)
    assert (ew.wmape, ew.mape, ew.mae, ew.rmse) == pytest.approx((0.2, 0.341420, 6.4, 6.811755), rel=1e-5)
    assert (nv.wmape, nv.mape, nv.mae, nv.rmse) == pytest.approx((0.225, 0.362001, 7.2, 7.641989), rel=1e-5)
    board = backtest.leaderboard(backtest.scores(pairs)).orderBy("rank").collect()
    assert [r.model for r in board] == ["ewma_a0.5", "naive4"]
    cold = backtest.cold_starts(wk).collect()
    assert [(r.fold, r.pdv, r.n_rows, r.units) for r in cold] == [(1, 2, 1, 4.0)]


def _submissions(spark, files):
    rows = []
    for sid, lines in enumerate(files):
        rows += [(sid, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "submission_id long, line_no int, line string")


HEADER = "semana;pdv;produto;quantidade"
# Forecast files made up for the test, most of them deliberately faulty.
VALIDATION_CASES = [
    ([HEADER, "1;1;10;0", "4;2;10;7"], []),
    ([HEADER, "1;9007199254740993;10;1"], []),
    ([HEADER, "1;1;10;3.0"], []),
    ([HEADER], []),
    ([HEADER, "1;1;ABC123;5"], ["integers"]),
    ([HEADER, "1;1;10;2.5"], ["integers"]),
    (["pdv;semana;produto;quantidade", "1;1;10;1"], ["header"]),
    ([HEADER + ";modelo", "1;1;10;1;ewma"], ["header"]),
    (["semana,pdv,produto,quantidade", "1,1,10,1"], ["header"]),
    ([HEADER, "1;1;10;"], ["nulls"]),
    ([HEADER, "0;1;10;1"], ["step_range"]),
    ([HEADER, "5;1;10;1"], ["step_range"]),
    ([HEADER, "1;1;10;-1"], ["sign"]),
    ([HEADER, "1;1;10;1", "1;1;10;2", "1;001;10;3"], ["duplicate_keys"]),
]


def test_validation_verdicts(spark):
    lines = _submissions(spark, [c[0] for c in VALIDATION_CASES])
    figures = validation.submission_figures(lines, 4)
    got = {r.submission_id: list(r.failed_checks) for r in validation.verdicts(figures).collect()}
    assert got == {i: c[1] for i, c in enumerate(VALIDATION_CASES)}
    report = {(r.submission_id, r.check_name): r.violations for r in validation.check_report(figures).collect()}
    assert report[(13, "duplicate_keys")] == 2
    assert report[(6, "integers")] is None
    profile = {r.submission_id: r for r in validation.profiles(lines, figures).collect()}
    assert (profile[0].n_rows, profile[0].min_semana, profile[0].max_semana,
            profile[0].n_pdv, profile[0].n_produto) == (2, 1, 4, 2, 1)
    assert (profile[3].n_rows, profile[3].min_semana, profile[3].n_pdv) == (0, None, 0)
    ids = {r.pdv for r in validation.parsed_lines(lines).where("submission_id = 1").collect()}
    assert ids == {9007199254740993}
    dups = validation.duplicate_keys(lines, figures).collect()
    assert [(r.submission_id, r.pdv, r.copies) for r in dups] == [(13, 1, 3)]


def test_sample_is_repeatable_and_bounded(spark):
    body = [f"{1 + i % 4};{i};7;1" for i in range(40)]
    lines = _submissions(spark, [[HEADER] + body, [HEADER, "1;1;1;1"]])
    figures = validation.submission_figures(lines)
    first = sorted(tuple(r) for r in validation.samples(lines, figures).collect())
    again = sorted(tuple(r) for r in validation.samples(lines.repartition(5), figures).collect())
    assert first == again
    assert sum(1 for r in first if r[0] == 0) == 5 and sum(1 for r in first if r[0] == 1) == 1


def test_parse_binds_by_header(spark):
    lines = _submissions(spark, [["produto;semana;quantidade;pdv;modelo", "10;2;5;1;x", "10;2;5"],
                                 ["semana;semana;pdv;quantidade", "1;1;1;1"]])
    got = {(r.submission_id, r.line_no): r for r in validation.parse_submissions(lines).collect()}
    r = got[(0, 1)]
    assert (r.semana, r.pdv, r.produto, r.quantidade, r.corrupt) == (2, 1, 10, 5, False)
    assert got[(0, 2)].corrupt and got[(1, 1)].corrupt and got[(1, 1)].semana is None


def test_catalog_signatures(spark):
    txn = ["transaction_date", "internal_store_id", "internal_product_id", "quantity", "net_value"]
    listing = spark.createDataFrame([
        ("/l/a.parquet", txn + ["pdv", "zipcode"]),
        ("/l/b.parquet", txn[:4]),
        ("/l/c.parquet", ["pdv", "zipcode"]),
        ("/l/d.parquet", ["categoria_pdv", "pdv"]),
        ("/l/e.parquet", ["internal_product_id", "category"]),
        ("/l/f.parquet", ["product", "categoria"]),
        ("/l/g.parquet", ["produto", "categoria"]),
        ("/l/h.parquet", None),
        ("/l/notes.txt", ["pdv", "zipcode"]),
        ("/l/i.PARQUET", ["pdv", "zipcode"]),
        ("/l/j.parquet.crc", None),
    ], "path string, columns array<string>")
    kinds = {r.path: r.kind for r in catalog.classify(listing).collect()}
    assert kinds == {"/l/a.parquet": "transacoes", "/l/b.parquet": "transacoes", "/l/c.parquet": "dim_pdv",
                     "/l/d.parquet": "dim_pdv", "/l/e.parquet": "dim_produto", "/l/f.parquet": "dim_produto",
                     "/l/g.parquet": "desconhecido", "/l/h.parquet": "desconhecido"}
    resolved = {r.path: (list(r.missing), r.usable) for r in catalog.resolve(catalog.classify(listing), listing).collect()}
    assert resolved["/l/b.parquet"] == (["net_value"], False)
    assert resolved["/l/c.parquet"] == ([], True)
    with pytest.raises(ValueError, match="net_value"):
        catalog.require_transactions(catalog.resolve(catalog.classify(listing), listing))
    with pytest.raises(FileNotFoundError):
        catalog.require_transactions(catalog.resolve(catalog.classify(listing.where("path = '/l/c.parquet'")), listing))


def test_dimensions(spark):
    stores = spark.createDataFrame([(1, "On Premise", "x")], "pdv long, premise string, categoria_pdv string")
    assert dimensions.store_dimension(stores).columns == ["pdv", "premise", "categoria_pdv"]
    assert dimensions.store_dimension(stores, ["zipcode", "pdv"]).columns == ["pdv"]
    products = spark.createDataFrame([(1, "Beer", "d")], "internal_product_id long, category string, description string")
    assert dimensions.product_dimension(products).columns == ["internal_product_id", "category", "description"]
    with pytest.raises(ValueError, match="attr1"):
        dimensions.product_dimension(products, ["internal_product_id", "attr1"])


def test_iso_year_filter_and_unique_keys(spark):
    from demandcast.operators.joins import require_unique

    rows = [(1, 1, 2021, 52, 1.0, 0.0), (1, 1, 2022, 1, 2.0, 0.0), (1, 1, 2022, 2, 3.0, 0.0)]
    wk = spark.createDataFrame(rows, "pdv long, produto long, ano_iso int, semana_iso int, "
                                     "quantidade double, faturamento double")
    assert folds.observed_weeks(wk).count() == 3
    assert [tuple(r) for r in folds.observed_weeks(wk, [2022]).orderBy("idx").collect()] == [(2022, 1, 0), (2022, 2, 1)]
    assert require_unique(wk, ["pdv", "produto", "ano_iso", "semana_iso"]) is wk
    with pytest.raises(ValueError, match="2 times"):
        require_unique(wk.unionByName(wk.limit(1)), ["pdv", "produto", "ano_iso", "semana_iso"], "weekly")


def test_validation_with_another_separator(spark):
    lines = _submissions(spark, [["semana,pdv,produto,quantidade", "1,1,10,2", "2,1,10,"],
                                 ["semana;pdv;produto;quantidade", "1;1;10;2"]])
    figures = validation.submission_figures(lines, 4, sep=",")
    got = {r.submission_id: list(r.failed_checks) for r in validation.verdicts(figures).collect()}
    assert got == {0: ["nulls"], 1: ["header"]}


def test_catalog_of_a_real_folder(spark, tmp_path, caplog):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Files made up for the test: a typed feed, a text-dated feed, dimensions and look-alikes.
    spark.createDataFrame([(D(2022, 1, 3), 1, 10, 1.0, 1.0)], TRANSACTIONS_SCHEMA).coalesce(1).write.parquet(
        str(folder / "pos.parquet"))
    spark.createDataFrame([("2022-01-03", 1, 10, 1.0, 1.0)], "transaction_date string, internal_store_id long, "
                          "internal_product_id long, quantity double, net_value double").coalesce(1).write.parquet(
        str(tmp_path / "text_dir"))
    text_part = next((tmp_path / "text_dir").glob("part-*.parquet"))
    (folder / "text.parquet").write_bytes(text_part.read_bytes())
    pos_part = next((folder / "pos.parquet").glob("part-*.parquet"))
    (folder / "pos_file.parquet").write_bytes(pos_part.read_bytes())
    spark.createDataFrame([(1, "01234")], "pdv long, zipcode string").coalesce(1).write.parquet(str(tmp_path / "dim"))
    (folder / "stores.parquet").write_bytes(next((tmp_path / "dim").glob("part-*.parquet")).read_bytes())
    (folder / "notes.csv").write_text("a,b\n")
    (folder / "broken.parquet").write_text("not parquet")
    kinds = {r.path.rsplit("/", 1)[-1]: r.kind for r in catalog.classify(catalog.list_folder(spark, str(folder))).collect()}
    assert kinds == {"text.parquet": "transacoes", "pos_file.parquet": "transacoes", "pos.parquet": "transacoes", "stores.parquet": "dim_pdv",
                     "broken.parquet": "desconhecido"}
    typed = catalog.transaction_tables(spark, str(folder))
    assert [p.rsplit("/", 1)[-1] for p in typed] == ["pos.parquet", "pos_file.parquet"]
    assert transactions.read_transactions(spark, *typed).count() == 2
    left_out = [m.getMessage().rsplit("/", 1)[-1] for m in caplog.records if "left out" in m.getMessage()]
    assert left_out == ["text.parquet: its sale date is text"] and any("broken.parquet" in m.getMessage() for m in caplog.records)
    every = catalog.transaction_tables(spark, str(folder), text_dates=True)
    assert transactions.read_transactions(spark, *every).count() == 3


def test_inputs_may_differ_in_date_type(spark, tmp_path):
    row = "SELECT {} AS transaction_date, 1L AS internal_store_id, 2L AS internal_product_id, 1D AS quantity, 1D AS net_value"
    paths = []
    for name, value in (("a", "date'2022-01-03'"), ("b", "timestamp_ntz'2022-01-04 10:00:00'")):
        paths.append(str(tmp_path / f"{name}.parquet"))
        spark.sql(row.format(value)).write.parquet(paths[-1])
    dates = [r.transaction_date for r in transactions.read_transactions(spark, *paths).orderBy("transaction_date").collect()]
    assert dates == [D(2022, 1, 3), D(2022, 1, 4)]


def test_forecast_input_needs_a_typed_date(spark, tmp_path):
    folder = tmp_path / "only_text"
    folder.mkdir()
    # A text-dated transaction export made up for the test.
    spark.createDataFrame([("2022-01-03", 1, 10, 1.0, 1.0)], "transaction_date string, internal_store_id long, "
                          "internal_product_id long, quantity double, net_value double").coalesce(1).write.parquet(
        str(tmp_path / "text_dir"))
    (folder / "text.parquet").write_bytes(next((tmp_path / "text_dir").glob("part-*.parquet")).read_bytes())
    with pytest.raises(FileNotFoundError, match="typed sale date"):
        catalog.transaction_tables(spark, str(folder))
