"""Structured Streaming jobs: request logging, alert publishing, audit log, running timings.

Every job keeps a checkpoint, so a restart resumes where the last committed
micro-batch ended.  Redelivered copies are dropped with keyed streaming
state.  File sinks are exactly-once by themselves; table outputs written
from ``foreachBatch`` overwrite a folder named after the batch id, so a
replayed batch replaces its own output instead of adding to it.  Reports that
are renewed all the time are versioned tables, which can be read at any moment.

For very long-running streams set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
the de-duplication state lives on disk rather than in executor memory.
"""

__all__ = [
]
