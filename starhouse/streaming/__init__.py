"""Incremental loads: a watched folder of order files, streaming daily sales, and order upserts."""
