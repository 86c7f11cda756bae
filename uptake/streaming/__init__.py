"""Streaming jobs that update tables as Parquet files arrive in a source table's folder.

By default, a job processes all available files, stops and returns its table. When restarted with
the same `dest`, it processes only new files. Postings can arrive years late, so no job uses a
watermark or drops late data.
"""
