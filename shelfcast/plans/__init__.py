"""Ready-to-run jobs that read from a directory of input tables.

Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept an
``output`` directory, which defaults to a new subdirectory of the cluster's shared directory.
"""
