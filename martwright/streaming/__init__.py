"""Tables maintained by Structured Streaming jobs.

Each job takes a streaming DataFrame and a target table, and returns the running query. By default
it processes all available data and stops. If ``every`` is set to a trigger interval, such as
``"10 minutes"``, it keeps running. The checkpoint is stored next to the table, so a restarted job
resumes where it stopped.

Late messages are never dropped, so there is no watermark, and a stateful stream holds an entry for
every message or reading it has seen. State is therefore stored in RocksDB, off the executor heap.
"""
