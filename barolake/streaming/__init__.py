"""Restartable streams over landed files.

Rows may arrive arbitrarily late, so an event-time watermark could never safely evict state from
Spark's state store. These streams keep their state in lake tables instead, and each micro-batch
reads and writes only the affected partitions. Batch processing is idempotent, so restarting from
the checkpoint neither loses nor duplicates rows.
"""
