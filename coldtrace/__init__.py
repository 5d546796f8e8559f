"""coldtrace: refrigerated-fleet telemetry analytics on Spark.

The package turns raw device messages and staged CSV lines into typed telemetry,
scores readings with small decision trees, keeps per-truck statistics and loss
estimates, and answers the fleet dashboard's questions, in batch and with
Structured Streaming.

Layout:

* ``functions``  column helpers (flag parsing, time parsing, formatting, JSON typing)
* ``sources``    readers for tables, landed messages, staging lines and the position log
* ``sinks``      writers for the staging log, fact table, archives, lake and exports
* ``operators``  DataFrame -> DataFrame building blocks (scoring, marts, KPIs, windows)
* ``plans``      whole jobs over a folder of tables, one per report or pipeline step
* ``streaming``  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    The grouped pandas functions (throttle, stitching, streaming state) then
    run on executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
