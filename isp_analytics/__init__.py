"""Back-office analytics for a subscription internet provider, built on Spark DataFrames.

Subpackages:

* :mod:`isp_analytics.sources` - table schemas and loading, CSV exchange.
* :mod:`isp_analytics.functions` - shared column expressions and labels.
* :mod:`isp_analytics.operators` - reports, lookups, batch writes, table
  maintenance, data checks, series queries and estimates.
* :mod:`isp_analytics.plans` - runnable jobs that read a folder of tables.
* :mod:`isp_analytics.streaming` - Structured Streaming intake of payments and calls.
"""
