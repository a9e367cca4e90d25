"""Weekly retail demand forecasting on Spark.

The package turns point-of-sale transactions into ISO-week sales per store
and product, forecasts every series with a trailing mean or an exponentially
weighted level, compares the models in rolling-origin backtests, and writes
and validates the forecast delivery files.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions`` - Column expressions (ISO calendar, rounding, metrics, text parsing).
* ``sources`` - readers and writers (file catalog, transactions, dimensions, CSV text).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (weekly sums,
  models, folds, backtest, validation, data quality reports).
* ``plans`` - end-to-end jobs that read a data folder and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
