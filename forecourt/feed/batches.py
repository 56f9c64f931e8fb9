"""Split a stored table into batches by arrival time for replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import band

REPLAY_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival_time: Column, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches ordered by a ``timestamp_ntz`` column, nulls last."""
    if num_batches == 1:
        return [df]
    fractions = [index / num_batches for index in range(1, num_batches)]
    # Collect the timestamps as strings to avoid time zone conversion in Python.
    quantiles = (
        df.agg(
            F.percentile_approx(arrival_time, fractions).cast("array<string>")
        ).first()[0]
        or []
    )
    edges = [F.lit(quantile).cast("timestamp_ntz") for quantile in quantiles]
    batch_ids = range(len(edges) + 1)
    return [
        df.filter(band(arrival_time, edges, batch_ids) == batch_id)
        for batch_id in batch_ids
    ]
