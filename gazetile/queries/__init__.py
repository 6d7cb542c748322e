"""Preconfigured entry points for every job, as functions that take (spark, folder) and return a DataFrame.

The folder contains the tables in `gazetile.schemas.INPUT_SCHEMAS` as NAME.parquet. Jobs that persist output write to
a new path in the shared checkpoint directory, and their results are read back from there. To customize paths and
settings, call the job directly from `gazetile.plans`, `gazetile.analytics` or `gazetile.streaming`.
"""
