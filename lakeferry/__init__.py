"""lakeferry: land relational databases in a data lake with Spark.

The package discovers the tables of one or many source schemas, reads them
(in parallel where a table can be split), stamps every row with where and when
it was extracted, and writes Parquet or CSV snapshots or incremental batches.
Around that core sit the data jobs a lake team runs on what was landed: run
history reports, current-state merges of incremental batches, profiling,
split planning and streaming landings.

Layout:
  config       Source, Target and the rules for identifiers and table lists
  sources/     connectors (JDBC and DataFrame-backed) and readers
  functions/   column expressions: lineage stamps, type mapping, text checks
  operators/   DataFrame -> DataFrame transforms and sinks
  plans/       jobs over a folder of lake tables and extraction runs
  streaming/   Structured Streaming landings and stateful reports
"""

from lakeferry.config import Source, Target

__all__ = ["Source", "Target"]
