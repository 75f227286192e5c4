"""curata: order-data curation on Apache Spark.

The library turns raw order headers, order lines, products and accounts into
curated metrics and keeps them as type-2 (slowly changing) history tables:

* ``curata.sources``   declared schemas, typed loaders, landing and table sinks
* ``curata.functions`` column expressions (calendar dates, labels, classifiers)
* ``curata.operators`` DataFrame -> DataFrame transforms (demand, customers,
  history, data quality, reports, estimates, segmentation, forecasts)
* ``curata.plans``     runnable jobs that read a folder of Parquet tables
* ``curata.streaming`` Structured Streaming versions of the incremental jobs

Every operator is a lazy DataFrame transform; only sinks, key validation and
the few jobs that must commit state run Spark actions.
"""

__version__ = "0.1.0"
