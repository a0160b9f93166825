"""Entry points that run each job and report against a dataset directory (see `sources.dataset`).

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new directory
under `spark.checkpoint.dir`. To choose the output path, call the underlying job directly.
"""
