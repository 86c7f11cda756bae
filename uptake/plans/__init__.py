"""Runnable jobs. Each is a function that takes a Spark session and a directory of input tables.

Jobs that write output take a `dest` directory. If it is omitted, they write to a new directory
under `spark.checkpoint.dir`, which is fine for inspecting results but not for durable output.
"""
