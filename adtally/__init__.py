"""adtally: ad-event analytics on Apache Spark.

Validates impression, click, win, conversion and video events arriving as
request batches or keyed stream messages, lands valid events in a
day-partitioned fact table, sets rejects aside with a reason, keeps a daily
per-campaign rollup of additive partial sums, and reports campaign KPIs.
Every job is a DataFrame or Structured Streaming plan; no event data passes
through the Spark driver.
"""

__version__ = "0.1.0"
