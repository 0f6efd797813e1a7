"""feedlens: product analytics for feed and messenger event logs on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``sources``   declared schemas, table readers and the sinks the jobs write to;
* ``functions`` column expressions (time buckets, safe ratios, hash buckets, p-values);
* ``operators`` the relational building blocks (experiment units and tests, resampling,
  seasonal and period-over-period monitoring, reports, the daily rollup);
* ``plans``     end-to-end jobs that read a folder of tables and return a result;
* ``streaming`` Structured Streaming versions of the monitoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
