"""gridlens: cluster telemetry analytics as Spark DataFrame jobs.

The package turns raw cluster telemetry (metric samples, metric envelopes,
daemon metrics records, timeline entity puts, application history records,
node heartbeats, host and process snapshots, and log files) into the tables
and reports an operations team reads: cluster-wide metric slices and hourly
rollups, entity timelines, application and queue reports, resource
accounting and log summaries.

Layout:

* ``gridlens.sources``   table schemas, raw-file readers, envelope parsing, table writers
* ``gridlens.functions`` column expressions shared by operators
* ``gridlens.operators`` ``DataFrame -> DataFrame`` building blocks
* ``gridlens.streaming`` Structured Streaming jobs
* ``gridlens.plans``     named jobs over a folder of Parquet tables; ``plans.writers``
  maintains stored tables
* ``python -m gridlens`` lists and runs jobs from the command line
"""

__version__ = "0.1.0"
