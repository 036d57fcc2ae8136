"""tickweave: market trade feeds to one-second VWAP bars and moving averages on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions that serve batch history and
Structured Streaming alike:

* ``sources``   read topic logs, captured feed lines and reference tables (batch and stream);
* ``functions`` column expressions shared by every job (JSON checks, time and price rules);
* ``operators`` the jobs themselves: tick decoding, bars, moving averages, heartbeats,
  version selection, reports and audits;
* ``sinks``     keyed JSON messages, date-partitioned tables, merges and relational stores;
* ``plans``     one function per named query, taking ``(spark, data_dir)``;
* ``streaming`` the continuous jobs with watermarks, triggers and checkpoints.
"""

__version__ = "0.1.0"
