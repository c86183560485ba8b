"""ledgerscope: batch and streaming analytics over a public-ledger export on Apache Spark.

The package turns four ledger tables (transactions, blocks, contracts, scam reports) and a
landing table of raw export lines into monthly activity series, top-k rankings, gas trends,
scam flow summaries, graph analyses and ingest/merge jobs. Every analysis is a function from
DataFrames to a DataFrame built from built-in Spark expressions, so Catalyst plans it and the
work stays on the executors.

Layout:

* ``functions``  column helpers (UTC months, line splitting, exact amount parsing, encodings)
* ``sources``    table readers with explicit schemas, raw line parsers, saved-result readers
* ``operators``  reusable relational building blocks (validity, top-k, dimension joins,
                 graph iterations, sampling, regression, merges)
* ``plans``      the analyses, one function per result
* ``sinks``      result writers (per-run folders, versioned tables, pair documents)
* ``streaming``  Structured Streaming versions of the incremental analyses
* ``jobs``       one ``(spark, root)`` entry per analysis, reading the tables under ``root``
"""

__version__ = "0.1.0"
