"""Read a landing directory as a stream, and replay a stored feed through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chargelake.sources.scratch import new_scratch_path

StreamJob = Callable[[DataFrame], DataStreamWriter]

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROWS_PER_STATE_PARTITION = 100_000


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(landing_dir)


def run_available_now(
    stream_df: DataFrame,
    job: StreamJob,
    checkpoint_dir: str,
    state_partitions: int | None = None,
) -> None:
    """Run a job on all data that has arrived since its last checkpoint, then stop.

    Spark fixes the number of state store partitions to the shuffle partition count of the first
    run, and commits each of them in every micro-batch. ``state_partitions`` sets that number.
    """
    writer = (
        job(stream_df)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    conf = stream_df.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_SETTING)
    conf.set(_SHUFFLE_PARTITIONS_SETTING, state_partitions or original_partitions)
    try:
        query = writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
    query.awaitTermination()


def replay_feed(
    feed_df: DataFrame,
    offset_col: str,
    job: StreamJob,
    n_deliveries: int = 2,
    stateful: bool = False,
) -> None:
    """Backfill a job from a stored feed, split into ranges of the non-null integer ``offset_col``.

    The job stops after each delivery and resumes from its checkpoint, as in a scheduled run.
    For a ``stateful`` job, state partitions are capped based on feed size and cluster parallelism.
    """
    spark = feed_df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    stats = feed_df.agg(F.min(offset_col), F.max(offset_col), F.count("*")).first()
    min_offset, max_offset, n_rows = (value or 0 for value in stats)
    max_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_STATE_PARTITION
    )
    state_partitions = (
        min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
        if stateful
        else None
    )

    step = (max_offset - min_offset) // n_deliveries + 1
    for start in range(min_offset, max_offset + 1, step):
        delivery_df = feed_df.where(
            F.col(offset_col).between(start, min(start + step - 1, max_offset))
        )
        delivery_df.write.mode("append").parquet(f"{replay_dir}/landing")
        stream_df = read_landing_stream(spark, f"{replay_dir}/landing", feed_df.schema)
        run_available_now(stream_df, job, f"{replay_dir}/checkpoint", state_partitions)
