"""Date arithmetic on timestamps without a time zone.

``date_trunc`` is avoided throughout because it converts through the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_number(timestamp: Column | str) -> Column:
    """Return days since the Unix epoch, so that dates can be compared and offset as integers."""
    return F.unix_date(F.to_date(timestamp))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(timestamp), "week")
