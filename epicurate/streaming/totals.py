"""Running totals of a feed read as a stream, kept current across restarts.

Each batch is summed per group on its own, and its sums are written to the
change log under ``batch=<id>``.  The current table adds up the log.  Sums can
be added in any grouping, so late rows, repeats and corrections count whenever
they arrive, and no state has to be held between batches: memory does not grow
with the number of groups, and a batch costs what its own rows cost.

Progress is checkpointed, so a restart resumes after the last committed batch.
A replayed batch covers the same files and rewrites its own folder with the
same sums, so no row is counted twice or lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_feed_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """The Parquet files arriving under ``source`` as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_totals(
    stream: DataFrame,
    keys: Sequence[str],
    sums: Sequence[Column],
    state_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start maintaining ``sums`` per ``keys`` under ``state_root``.

    ``sums`` must be sums under an alias, since those of several batches are added.
    ``available_now`` processes what has arrived and stops; otherwise the query
    runs continuously with ``processing_time`` triggers.  Every
    ``compact_every`` batches the current totals are written out in full, so
    reading the table scans one compaction plus the batches after it rather
    than the whole change log.
    """
    changes = f"{state_root}/changes"
    values = [c for c in stream.groupBy(*keys).agg(*sums).columns if c not in keys]

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(*sums).write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")
        if batch_id > 0 and batch_id % compact_every == 0:
            compact_totals(batch.sparkSession, state_root, keys, values, batch_id)

    writer = (
        stream.writeStream.foreachBatch(write_changes)
        .option("checkpointLocation", f"{state_root}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _latest_compaction(spark: SparkSession, state_root: str) -> int | None:
    root = f"{state_root}/compacted"
    # An empty marker folder makes the root exist; names starting with "_" are not read as data.
    spark.createDataFrame([], "upto int").write.mode("ignore").parquet(f"{root}/_root")
    return spark.read.schema("upto int").parquet(root).agg(F.max("upto")).first()[0]


def _log(spark: SparkSession, state_root: str, upto: int | None) -> DataFrame:
    """Compaction ``upto`` (if any) and the change batches after it."""
    changes = spark.read.parquet(f"{state_root}/changes")
    if upto is None:
        return changes
    base = spark.read.parquet(f"{state_root}/compacted/upto={upto}").withColumn("batch", F.lit(upto))
    return base.unionByName(changes.where(F.col("batch") > upto))


def _added_up(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return log.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def compact_totals(
    spark: SparkSession, state_root: str, keys: Sequence[str], values: Sequence[str], upto: int
) -> None:
    """Write the totals as of batch ``upto`` in full (rewriting the same folder
    if the batch is replayed)."""
    previous = _latest_compaction(spark, state_root)
    previous = previous if previous is not None and previous < upto else None
    log = _log(spark, state_root, previous).where(F.col("batch") <= upto)
    _added_up(log, keys, values).write.mode("overwrite").parquet(f"{state_root}/compacted/upto={upto}")


def current_totals(spark: SparkSession, state_root: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Totals of every group written so far (NULL keys group together)."""
    return _added_up(_log(spark, state_root, _latest_compaction(spark, state_root)), keys, values)
