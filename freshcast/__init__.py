"""freshcast: weekly demand analytics and forecasting for a fresh-goods distributor, on Spark.

From weekly delivery lines the library computes client baskets, product and depot popularity,
client co-occurrence graphs and lagged feature tables, then trains, validates and applies
gradient-boosted tree models that forecast demand one and two weeks ahead. Every step is a
DataFrame (or MLlib) job: the work is partitioned and shuffled by Spark, never gathered on the
driver.

Layout:

- ``sources``: reading the tables, parsing uploaded CSV text and legacy text files, writing sinks.
- ``functions``: column expressions (lenient integers, prediction post-processing, text forms).
- ``operators``: DataFrame -> DataFrame building blocks (demand, pairs, affinity, features, metrics).
- ``plans``: multi-stage jobs (model training and scoring, upserts, end-to-end runs, back-tests).
- ``streaming``: Structured Streaming versions of ingest, de-duplication and weekly aggregates.
- ``jobs``: one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
