"""farewatch: flight and hotel price analytics on Apache Spark.

The package decodes travel-price feeds (JSON messages as a message bus stores
them), computes fare and trip-price summaries in batch or as continuously
maintained streaming results, and publishes results as keyed upsert messages.

Layout:

* ``sources``   - reading stored feeds, decoding JSON messages, bus options
* ``functions`` - column expressions shared by all jobs
* ``operators`` - DataFrame -> DataFrame building blocks (pricing, quality, ...)
* ``sinks``     - message encoding and idempotent writes
* ``streaming`` - Structured Streaming versions of the jobs
* ``plans``     - named end-to-end jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
