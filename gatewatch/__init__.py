"""gatewatch: security analytics on API-gateway access logs, built on Spark.

The package turns gateway log messages into typed rows, ranks the busiest and
most error-prone clients per time window, finds credentials used from several
addresses, raises failure alerts, labels results with user rules and
geolocation, sets late messages aside and publishes results as tables, JSON
messages or streams.

Every operator is a function from DataFrames to a DataFrame, so the same code
serves batch tables and the micro-batches of a Structured Streaming query.
"""

__version__ = "0.1.0"
