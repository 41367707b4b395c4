"""Standalone entry points for the jobs and reports: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``{name}.parquet``. Each query runs all of its upstream
dependencies. Any output is written to a temporary lake under ``spark.checkpoint.dir`` that lasts
until the application exits. To persist tables, run the ``ledgerlake.plans`` jobs on your own lake.
"""
