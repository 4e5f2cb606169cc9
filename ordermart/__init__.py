"""ordermart: batch and streaming analytics for a food-delivery order feed on Apache Spark.

The library turns raw order and restaurant feeds into an enriched, day-partitioned
orders table (the "silver" layer) and daily restaurant metrics (the "gold" layer), and
serves reports, audits and models over them. Every job is expressed with the DataFrame
API so that Catalyst and adaptive execution plan it; the few steps that need Python run
inside Spark tasks on Arrow batches.

Packages:
    sources    -- typed readers for the feeds (Parquet tables, CSV drop folders)
    functions  -- column expressions shared by all jobs (durations, flags, dates)
    operators  -- lazy DataFrame -> DataFrame transformations
    plans      -- jobs that read the feed tables, write layers and return results
    streaming  -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
