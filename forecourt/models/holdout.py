"""Train/test split for listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Hold out every fifth day of the month, so duplicate listings stay in the same split."""
    return F.dayofmonth("date_created") % 5 == 0
