"""Runnable jobs.

Every job takes a Spark session and `source`, the input table directory, and returns a DataFrame. Jobs that
write tables also take `output`, the warehouse root. If it is omitted, they write to a new directory under
`spark.checkpoint.dir`, which suits one-off runs; pass the same `output` again to rerun or resume.
"""
