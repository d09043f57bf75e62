"""cardwatch: card-transaction monitoring on Apache Spark.

The package ingests topic records of card transactions, watchlist files and
customer change records, cleans them under named data-quality rules, raises
watchlist and over-limit alerts, scores transactions against weighted
behavioural rules, renders customer notifications and builds customer, daily
and merchant-category reports.  Every operator is a function from DataFrames
to a DataFrame, so the same code serves batch jobs and Structured Streaming.

Layout:

* ``cardwatch.sources``    -- reading and landing raw inputs
* ``cardwatch.functions``  -- column-level helpers (parsing, formatting, ids)
* ``cardwatch.operators``  -- DataFrame -> DataFrame building blocks
* ``cardwatch.plans``      -- batch jobs that compose operators over a table folder
* ``cardwatch.streaming``  -- Structured Streaming jobs and sinks
"""

__version__ = "0.1.0"
