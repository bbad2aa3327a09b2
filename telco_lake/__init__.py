"""telco_lake: a Spark-native warehouse for telecom billing extracts and mobile-data usage.

Layers:

* ``sources``   - read landing files (delimited, gzipped, headed or not) under declared feed
                  contracts, gate them on field width, list landing folders.
* ``sinks``     - append, replace, partition-overwrite and keyed merge into catalog tables.
* ``functions`` - column expressions: strict parsers for the feeds' text fields, calendar labels.
* ``operators`` - reusable DataFrame operators: audit stamps, latest-version reduction, ranking,
                  data-quality checks, hierarchy resolution.
* ``plans``     - the models (dimensions, facts, aggregates) and the usage and billing reports.
* ``streaming`` - Structured Streaming jobs: load-on-arrival, streaming aggregates, upserts.
* ``jobs``      - ready-to-run jobs taking ``(spark, data_dir)`` over a folder of bronze tables.

Everything is expressed with the DataFrame API so that Catalyst plans it; no data is collected
to the driver except bounded scalars (a high-water mark, a list of affected days).
"""

__all__ = ["schemas", "session"]
