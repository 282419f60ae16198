"""Run settings shared by the jobs: storage roots, run date and table access."""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epicurate.schemas import STORED

# First and last day of the reporting period; an open interval ends on the last.
PERIOD_START = _dt.date(2020, 1, 1)
PERIOD_END = _dt.date(2022, 12, 31)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the columnar table ``name`` stored as ``<root>/<name>.parquet``.

    Feed tables are read under their stored layout, so planning does not open
    file footers to infer it; other tables are read with an inferred schema.
    """
    reader = spark.read.schema(STORED[name]) if name in STORED else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def today_utc() -> _dt.date:
    """The current UTC calendar date, evaluated once on the driver.

    Jobs take this value once per run and pass it as a literal, so every
    output of one run carries the same load date even across midnight.
    """
    return _dt.datetime.now(_dt.timezone.utc).date()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and spilled tables.

    The session's checkpoint directory is used as is.  Only a session that runs
    in one local process may have none: a fresh folder is then created and set.
    Elsewhere a machine-local folder would be out of the executors' reach, so a
    missing setting is an error.
    Sessions without a SparkContext (Spark Connect) must name one in
    ``spark.checkpoint.dir``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for work tables")
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if not current:
        if not configured and not re.match(r"local($|\[)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="epicurate-"))
        current = context.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Layout:
    """Storage roots of one deployment.

    ``raw`` holds the landed feeds, ``curated`` the cleaned columnar tables and
    ``presentation`` the header-less CSV exports.  ``fmt`` is the curated
    table format (``parquet`` by default, ``delta`` where it is installed).
    """

    raw: str
    curated: str
    presentation: str
    fmt: str = "parquet"

    @staticmethod
    def under(root: str, fmt: str = "parquet") -> "Layout":
        root = root.rstrip("/")
        return Layout(f"{root}/raw", f"{root}/curated", f"{root}/presentation", fmt)

    def curated_path(self, relative: str) -> str:
        return f"{self.curated}/{relative}"

    def presentation_path(self, relative: str) -> str:
        return f"{self.presentation}/{relative}"
