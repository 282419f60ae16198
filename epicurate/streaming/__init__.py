"""Incremental builds: the daily tables kept current from feeds read as
streams, a watermarked low-latency daily table, and day-by-day merges."""
