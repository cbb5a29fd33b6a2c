"""Apply the feed of reports, corrections and withdrawals to published tables in batches.

``feed`` follows ``TEMP_FEED_SCHEMA``. Rows with the same ``message_id`` are duplicates.
"""
