"""HTTP status predicates.

The status class and the error filter are deliberately separate: a status
below 200 is classed 'Error' yet is not an error response.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(status: Column | str = "http_status") -> Column:
    return _col(status).between(200, 399)


def is_failure(status: Column | str = "http_status") -> Column:
    return _col(status) >= 400


def status_class(status: Column | str = "http_status") -> Column:
    """'OK' for 200-399, otherwise 'Error'."""
    return F.when(is_success(status), F.lit("OK")).otherwise(F.lit("Error"))
