"""metricforge: product and operations analytics as Spark DataFrame jobs.

The package turns raw event tables (feed actions, messages, call-centre
logs, property adverts, credit applications, sensor readings, ride demand,
device revenue and nested audience reports) into metrics, reports, tests,
alerts and model evaluations.  Every job is a lazy Spark plan: Catalyst
prunes columns and pushes filters into the Parquet scans, aggregations are
partial (map-side) before they shuffle, and nothing proportional to the
data is collected to the driver.

Layout:
  sources/    reading the raw tables and writing tables and the outbox
  functions/  column expressions (UTC calendar parts, bands, p-values, ...)
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      the end-to-end jobs, one function of (spark, folder) per job
  streaming/  Structured Streaming versions of the bucket metrics, alerts
              and the incremental daily rollup
"""

__version__ = "0.1.0"


def _ship_to_workers() -> None:
    """Pickle this package's functions by value, so that Python workers on
    executors run pandas UDFs without having the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_to_workers()
