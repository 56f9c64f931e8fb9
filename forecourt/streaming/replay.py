"""Replay a stored table through a streaming job, for backfills or testing."""

from pyspark.sql import Column, DataFrame

from forecourt.feed.batches import REPLAY_BATCHES, split_by_arrival
from forecourt.scratch import create_scratch_dir
from forecourt.streaming.job import StreamJob, StreamOptions


def replay_as_stream(
    job: StreamJob,
    df: DataFrame,
    arrival_time: Column,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Write ``df`` as files in ``arrival_time`` order, run ``job`` on them and return its result.

    ``spark.sql.shuffle.partitions`` sets both the files per batch and the job's state partitions.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    landing_dir = create_scratch_dir(spark, "landing")
    for batch_id, batch_df in enumerate(
        split_by_arrival(df, arrival_time, num_batches)
    ):
        batch_df.repartition(num_partitions).write.parquet(
            f"{landing_dir}/{batch_id:05d}"
        )
    job.run(landing_dir, StreamOptions(files_per_batch=num_partitions))
    return job.result()
