"""Structured Streaming versions of the incremental analyses.

Sources are folders where new Parquet files land (for example export files copied in arrival
order). Each job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off without losing or double counting rows, and writes through a sink that is idempotent per
micro-batch:

* running aggregates kept in streaming state (monthly activity, miner totals) use update mode
  and ``foreachBatch``; each micro-batch's updated rows go to the partition ``_epoch=<batch id>``
  with dynamic partition overwrite, so a replayed batch rewrites only its own partition; readers
  take the newest row per key.
* jobs that join a static table (contract gas, scam alerts) handle each micro-batch as a batch
  query inside ``foreachBatch`` (partial aggregation before the join, adaptive execution on),
  and write the batch's delta or alerts as its epoch partition; readers sum the deltas or read
  all alerts.

No watermark is set: late rows must still update their own month, and the state is one row per
month, miner or key, not per transaction.
"""
