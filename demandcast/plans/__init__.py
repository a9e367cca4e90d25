"""End-to-end jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``<table>.parquet``
for the tables it reads.  Jobs that write files put them in a fresh folder
under the session's shared checkpoint folder (see ``demandcast.session``).
"""
