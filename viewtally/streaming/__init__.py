"""Structured Streaming jobs that keep stored tables up to date.

Hours can be backfilled days or months late, so the jobs use no watermarks and never drop late data.
Without a watermark, state is never evicted, so Spark's state store is used only for state keyed by
hour, or by hour and domain. Per-page state is stored in partitioned tables, and each batch reads
only the dates it affects.
"""
