"""Spark expressions against plain-Python versions of the same rules, on seeded random inputs."""

import datetime as dt
import random
import re

from demandcast.functions.text import parse_integer, parse_text_date
from demandcast.operators import models

WHITE = " \t\n\r\x0b\x0c"


def python_integer(text):
    if text is None:
        return None
    core = text.strip(WHITE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", core):
        return None
    value = int(core.split(".")[0])
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def python_date(text):
    if text is None:
        return None
    core = text.strip(WHITE)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?", core):
        return None
    try:
        return dt.date.fromisoformat(core[:10])
    except ValueError:
        return None


def random_texts(rng, n):
    # Field texts made up for the test: integers with signs, zeros, decimals, blanks and junk.
    pieces = ["", " ", "\t", "+", "-", "0", "007", "3.0", "3.", "2.5", "1e3", "ABC", ".0", "9" * 19, "9" * 20]
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            out.append(str(rng.randint(-10 ** 18, 10 ** 18)) + rng.choice(["", ".0", ".00", ".5"]))
        elif kind < 0.8:
            out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 3))))
        else:
            out.append(rng.choice(pieces) + str(rng.randint(0, 99)) + rng.choice(pieces))
    return out + [None]


def test_integer_rule(spark):
    texts = random_texts(random.Random(11), 600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_integer(df.t).alias("v")).collect()}
    assert all(got[i] == python_integer(t) for i, t in enumerate(texts))


def test_text_date_rule(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        y, m, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        base = f"{y:04d}-{m:02d}-{d:02d}"
        texts.append(rng.choice(["", " ", "  "]) + base + rng.choice(["", " 10:11", " 10:11:12", " 1:02:03.5",
                                                                        "T10:11", " x", "/"]))
    texts += ["31/12/2022", "2022/12/31", "00000000", "n/a", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_text_date(df.t).alias("v")).collect()}
    assert all(got[i] == python_date(t) for i, t in enumerate(texts))


def python_levels(series, alpha):
    values = [q for _, q in sorted(series)]
    level = values[0]
    for x in values[1:]:
        level = level if level == x else (1.0 - alpha) * level + alpha * x
    tail = values[-4:]
    total = 0.0
    for x in tail:
        total += x
    return level, total / len(tail)


def test_levels_match_plain_python(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for s in range(300):
        weeks = rng.sample(range(1, 53), rng.randint(1, 20))
        # Weekly quantities made up for the test: whole, fractional, zero and negative.
        series = [(w, rng.choice([0.0, -1.5, round(rng.uniform(-5, 40), 3), float(rng.randint(0, 9))]))
                  for w in weeks]
        rows += [(s, 1, 2022, w, q, 0.0) for w, q in series]
        expected[s] = series
    rng.shuffle(rows)
    wk = spark.createDataFrame(rows, "pdv long, produto long, ano_iso int, semana_iso int, "
                                     "quantidade double, faturamento double").repartition(4)
    for alpha in (0.3, 0.5, 0.7):
        ewma = {r.pdv: r.q_hat for r in models.level_ewma(wk, alpha).collect()}
        assert all(ewma[s] == python_levels(series, alpha)[0] for s, series in expected.items())
    naive = {r.pdv: r.q_hat for r in models.level_naive(wk).collect()}
    assert all(naive[s] == python_levels(series, 0.5)[1] for s, series in expected.items())


def even_origins(n_weeks, horizon, n_folds, first=16):
    """Origins in whole steps: from the first allowed week to the last with a full test window."""
    span = max(n_weeks - horizon - 1 - first, 0)
    gaps = min(n_folds - 1, span)
    return [first + fold * span // gaps for fold in range(gaps + 1)] if gaps else [first]


def test_fold_origins_are_evenly_spaced(spark):
    from pyspark.sql import functions as F

    from demandcast.operators.folds import _fold_structs

    counts = spark.range(1, 81).select(F.col("id").cast("int").alias("n"))
    for horizon in range(1, 7):
        for n_folds in range(1, 9):
            got = {r.n: [f.origin_idx for f in r.folds] for r in counts.select(
                "n", _fold_structs(F.col("n"), horizon, n_folds, 16).alias("folds")).collect()}
            for n in range(1, 81):
                assert got[n] == even_origins(n, horizon, n_folds), (n, horizon, n_folds)


def python_checks(lines, max_weeks=4):
    """Violation counts of the six checks for one file (header first), or None past a bad header."""
    header_ok = bool(lines) and lines[0] == "semana;pdv;produto;quantidade"
    if not header_ok:
        return {"header": 1}
    counts = {"header": 0, "integers": 0, "nulls": 0, "step_range": 0, "sign": 0}
    keys = {}
    for line in lines[1:]:
        fields = line.split(";")
        values = [python_integer(f) for f in fields]
        blank = [f.strip(WHITE) == "" for f in fields]
        counts["integers"] += len(fields) != 4 or any(not b and v is None for b, v in zip(blank, values))
        counts["nulls"] += any(blank)
        if values[0] is not None and not 1 <= values[0] <= max_weeks:
            counts["step_range"] += 1
        if len(values) >= 4 and values[3] is not None and values[3] < 0:
            counts["sign"] += 1
        if len(values) >= 3 and None not in values[:3]:
            keys[tuple(values[:3])] = keys.get(tuple(values[:3]), 0) + 1
    counts["duplicate_keys"] = sum(c - 1 for c in keys.values())
    return counts


def test_validation_checks_match_plain_python(spark):
    from demandcast.operators import validation

    rng = random.Random(17)
    # Submission files made up for the test, many of them deliberately faulty.
    fields = ["1", "2", "4", "5", "0", "-1", "01", "3.0", "2.5", "", " ", "x", "9" * 20, "7", "10"]
    files = []
    for _ in range(80):
        header = rng.choice(["semana;pdv;produto;quantidade"] * 4 + ["semana,pdv,produto,quantidade",
                                                                     "pdv;semana;produto;quantidade"])
        body = [";".join(rng.choice(fields) for _ in range(rng.choice([4, 4, 4, 3, 5])))
                for _ in range(rng.randint(0, 12))]
        files.append([header] + body)
    rows = [(sid, i, line) for sid, lines in enumerate(files) for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "submission_id long, line_no int, line string")
    report = validation.check_report(validation.submission_figures(lines)).collect()
    got = {}
    for r in report:
        if r.violations is not None:
            got.setdefault(r.submission_id, {})[r.check_name] = r.violations
    assert got == {sid: python_checks(lines) for sid, lines in enumerate(files)}


def pandas_backtest(weekly, horizon=4, n_folds=6, m=16, alpha=0.5):
    """Fold scores computed fold by fold with pandas, the single-machine way."""
    import numpy as np
    import pandas as pd

    weeks = sorted(set(zip(weekly.ano_iso, weekly.semana_iso)))
    index = {w: i for i, w in enumerate(weeks)}
    weekly = weekly.assign(idx=[index[w] for w in zip(weekly.ano_iso, weekly.semana_iso)])
    rows = []
    for fold, origin in enumerate(even_origins(len(weeks), horizon, n_folds, m), start=1):
        train = weekly[weekly.idx <= origin].sort_values("idx")
        test = weekly[(weekly.idx > origin) & (weekly.idx <= origin + horizon)]
        for name, level in (("naive4", lambda xs: sum(xs[-4:]) / len(xs[-4:])),
                            ("ewma_a0.5", lambda xs: python_levels(list(enumerate(xs)), alpha)[0])):
            fc = {k: max(int(np.rint(level(list(g.quantidade)))), 0)
                  for k, g in train.groupby(["pdv", "produto"])}
            y = test.quantidade.to_numpy()
            f = np.array([fc.get(k, 0) for k in zip(test.pdv, test.produto)], dtype=float)
            if len(y) == 0:
                continue
            pos = y > 0
            rows.append({"fold": fold, "model": name,
                         "wmape": np.abs(y - f).sum() / (np.abs(y).sum() + 1e-8),
                         "mape": np.mean(np.abs((f[pos] - y[pos]) / (y[pos] + 1e-8))) if pos.any() else None,
                         "mae": np.mean(np.abs(y - f)), "rmse": float(np.sqrt(np.mean((y - f) ** 2))),
                         "n_rows": len(y)})
    return pd.DataFrame(rows)


def test_backtest_matches_fold_by_fold_pandas(spark):
    from demandcast.operators import backtest
    from tests.compare import assert_same_rows

    rng = random.Random(23)
    rows = []
    # Weekly sales made up for the test: sparse series, gaps, returns and a week nobody sells in.
    for s in range(60):
        for w in rng.sample([w for w in range(1, 53) if w != 30], rng.randint(1, 30)):
            rows.append((s % 7, s, 2022, w, rng.choice([0.0, -2.0, 1.5, float(rng.randint(1, 30))]), 0.0))
    wk = spark.createDataFrame(rows, "pdv long, produto long, ano_iso int, semana_iso int, "
                                     "quantidade double, faturamento double")
    got = backtest.scores(backtest.aligned(wk)).toPandas()
    want = pandas_backtest(wk.toPandas())
    cols = ["fold", "model", "wmape", "mape", "mae", "rmse", "n_rows"]
    assert_same_rows(got[cols], want[cols])
