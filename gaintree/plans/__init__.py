"""Predefined queries and jobs over a directory of tables, which :mod:`.catalog` describes.

Each is a function ``(spark, data_dir) -> DataFrame``. Plans that write take a third argument,
``out``: the output directory, which defaults to a new one in the cluster's shared directory.
Reusing a directory overwrites the output or, for incremental and streaming jobs, resumes the job.
"""
