"""File sinks.

Writes replace their target.  A stopped write leaves a partial folder that
the next run replaces, so rerunning a job converges to the same contents.
Ordering is applied here, in the sink, rather than inside the transforms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options that keep text exactly as it is when written as delimited text:
# Spark's CSV writer trims surrounding spaces unless told not to.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# CSV dialect of the exports: double-quote quoting, quotes doubled inside.
CSV_DIALECT = {**KEEP_SPACES, "quote": '"', "escape": '"'}


def in_order(df: DataFrame, sort_by: Sequence[str] | None) -> DataFrame:
    """``df`` in the order of ``sort_by``, NULLs first.

    The other columns follow as keys, so that the rows of one very common key
    can be dealt to many tasks.
    """
    keys = [*sort_by, *(c for c in df.columns if c not in sort_by)] if sort_by else []
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]) if keys else df


def write_curated(df: DataFrame, path: str, fmt: str = "parquet", sort_by: Sequence[str] | None = None) -> None:
    """Replace the curated table at ``path`` (globally sorted when asked)."""
    in_order(df, sort_by).write.mode("overwrite").format(fmt).save(path)


def read_curated(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Latest contents of a curated table stored at ``path``."""
    return spark.read.format(fmt).load(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a plain Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] | None = None,
    header: bool = False,
    sep: str = ",",
    compression: str | None = None,
    single_file: bool = False,
) -> None:
    """Replace a delimited-text export.

    The presentation exports carry no header, so their column order is their
    only contract.  ``single_file`` writes one file (for small landed feeds
    that downstream tools expect as one file); it funnels the data through one
    task, so it is meant for bounded inputs only.
    """
    out = in_order(df, sort_by)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite").options(**CSV_DIALECT).option("header", header).option("sep", sep)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_tsv(df: DataFrame, path: str, header: bool = True, compression: str | None = None) -> None:
    """Replace a tab-separated text folder with ``"`` quoting and ``\\`` escapes."""
    (
        df.write.mode("overwrite").options(**KEEP_SPACES)
        .option("header", header).option("sep", "\t").option("quote", '"').option("escape", "\\")
        .option("compression", compression or "none")
        .csv(path)
    )


def write_dated_snapshot(
    df: DataFrame, root: str, snapshot_date, compression: str = "gzip", sep: str = "\t"
) -> None:
    """Write ``df`` as the backup of ``snapshot_date`` under ``root``.

    Backups live in one folder per ``snapshot_date``; dynamic partition
    overwrite replaces only the run's own date, earlier dates stay readable.
    """
    dated = df.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .options(**KEEP_SPACES)
        .option("header", True).option("sep", sep).option("quote", '"').option("escape", "\\")
        .option("compression", compression)
        .csv(root)
    )
