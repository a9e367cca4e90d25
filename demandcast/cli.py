"""Command line: run a batch job on a data folder.

    python -m demandcast JOB DATA_DIR [--out PATH] [--show N] [--master URL]
    python -m demandcast validate PATH [--weeks 4] [--sep ';']
    python -m demandcast forecast DATA_DIR --out PATH [--weeks 4] [--model ewma|naive4] [--alpha 0.5]
    python -m demandcast backtest DATA_DIR --out DIR [--horizon 4] [--folds 6] [--alpha 0.5]

``DATA_DIR`` holds ``<table>.parquet`` for the tables the job reads.  With
``--out`` the result is written as Parquet; otherwise the first ``--show`` rows
are printed.  ``validate`` checks a forecast file (or folder of parts) and
exits with status 1 when it fails.  ``forecast`` writes the delivery file
for the transaction input found in ``DATA_DIR``; ``backtest`` writes the fold
report and the ranked summary to ``DIR`` and prints the summary.  ``python -m demandcast --list`` lists
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from demandcast.operators import models
from demandcast.plans import backtest, forecast, inputs, jobs, outlook, quality, reports, validation
from demandcast.session import build_session
from demandcast.sources.outputs import check_replaceable


def found_jobs(*modules) -> dict:
    """Every function ``(spark, data_dir)`` of the modules under its name."""
    return {name: job for module in modules for name, job in vars(module).items()
            if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]}


JOBS = found_jobs(backtest, forecast, inputs, jobs, outlook, quality, reports, validation)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="demandcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--weeks", type=int, default=4)
    parser.add_argument("--sep", default=";")
    parser.add_argument("--model", choices=["ewma", "naive4"], default="ewma")
    parser.add_argument("--alpha", type=float, default=0.5)
    parser.add_argument("--horizon", type=int, default=4)
    parser.add_argument("--folds", type=int, default=6)
    args = parser.parse_args(argv)
    if args.job in ("forecast", "backtest") and args.data_dir:
        if not args.out:
            parser.error(f"{args.job} needs --out")
        spark = build_session(master=args.master)
        if args.job == "forecast":
            model = models.ewma_model(args.alpha) if args.model == "ewma" else models.naive(4)
            written = jobs.run_forecast(spark, args.data_dir, args.out, model, n_weeks=args.weeks)
            print(f"{args.out}: {written.count()} rows")
        else:
            jobs.run_backtest(spark, args.data_dir, args.out, horizon=args.horizon, n_folds=args.folds,
                              alpha=args.alpha).orderBy("rank").show(truncate=False)
        return 0
    if args.job == "validate" and args.data_dir:
        spark = build_session(master=args.master)
        verdict = jobs.validate_delivery(spark, args.data_dir, args.weeks, args.sep).first()
        print(f"{args.data_dir}: {'OK' if verdict['passed'] else 'FAILED ' + ', '.join(verdict['failed_checks'])}")
        return 0 if verdict["passed"] else 1
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        check_replaceable(spark, args.out)
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
