"""presence: time-on-site analytics over badge swipe logs, built on Spark.

Swipes from entry (IN) and exit (OUT) readers are paired into sessions, split at
midnight and rolled up into daily and monthly attendance facts, calendars and
person dimensions, which feed trend, ranking and comparison reports.

Layout:
    functions/  Column expressions (time arithmetic, ids, sampling draws)
    sources/    Readers with explicit schemas, text-time parsing, JDBC
    sinks/      Idempotent table writers (replace days, refresh, insert-if-absent)
    operators/  DataFrame -> DataFrame building blocks (pairing, facts, reports)
    plans/      Runnable jobs, one per query, taking (spark, data_dir)
    streaming/  Structured Streaming jobs over the swipe log
"""

__version__ = "0.1.0"
