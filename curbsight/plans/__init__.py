"""Batch jobs. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Jobs that modify tables also take ``out_dir`` and publish the new tables there atomically. Pass
the input directory to update it in place. Without ``out_dir`` they write to a new directory under
``spark.checkpoint.dir``.

Geometries *intersect* (or *touch*) if they share a point in longitude and latitude, boundary included.
Each ``*_sql`` module is a brute-force reference implementation of the corresponding jobs, used by the tests.
"""
