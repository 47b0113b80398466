"""End-to-end Spark jobs.

Each job takes a Spark session and the folder containing the input tables, and returns its report as a
DataFrame. Jobs that write data take an output folder, ``out``, which defaults to a new folder
under ``spark.checkpoint.dir``. The ``sql`` folder contains independent reference implementations
in DuckDB SQL, which the tests compare the jobs against.
"""
