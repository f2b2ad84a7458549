"""gridlens: energy time-series analytics on Spark DataFrames.

The library turns raw electricity-market feeds (prices, load, generation,
cross-border flows, transfer capacities, outages, weather forecasts and
auction sheets) into revision-aware tables, fills and scores gaps, forecasts
day-ahead prices and answers market, border, hydro, outage and weather
questions.  Every operator is a plain function from DataFrames to a
DataFrame that processes all areas and series at once, so Catalyst plans the
work and the cluster scales it.

Layout:

* ``gridlens.sources``    typed readers of landed feeds and file formats
* ``gridlens.functions``  column expressions (time buckets, number parsing, indices)
* ``gridlens.operators``  DataFrame -> DataFrame transforms grouped by domain
* ``gridlens.plans``      ready-made jobs of ``(spark, root)`` over a folder of tables
* ``gridlens.streaming``  incremental loading with Structured Streaming
"""

__version__ = "0.1.0"
