"""campaignlens: marketing analytics reports as Spark DataFrame jobs.

The library turns daily advertising exports (Facebook and Google) and a
nested web event log into spend, delivery and return KPIs, UTM campaign
attribution, period-over-period trends, activity streaks and purchase
funnels.  Every report is a pure function from DataFrames to a DataFrame,
built only from Spark built-in expressions so that Catalyst can push
filters into the Parquet scans, prune columns and keep the work inside
whole-stage code generation.

Layout:

* ``sources``   -- declared schemas, table readers, committed folder writes
* ``functions`` -- column expressions (exact KPIs, UTM tags, event params)
* ``operators`` -- reusable table operators (enrich, union, totals, windows)
* ``plans``     -- the reports and batch jobs composed from operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
* ``runs``      -- one ``(spark, data_dir)`` entry point per report
"""

__version__ = "0.1.0"
