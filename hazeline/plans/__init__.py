"""Batch jobs.

Each job takes a Spark session and the ``source`` directory of its input tables, and returns its result.
Jobs that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results in DuckDB SQL as an
independent check.

Jobs that need saved models, their scaler or the station registry load them from ``source`` unless ``models``,
``scaler`` or ``stations`` specifies another directory. By default, the scaler is loaded from alongside its models.
"""
