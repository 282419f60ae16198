"""Access to the raw feeds and dimensions of one deployment.

Feeds are read either from their columnar copies (``<root>/<name>.parquet``)
or from the landed delimited files of the raw layer under their declared
schemas.  Either way each reader returns the declared columns only, so a
scan reads no column a job does not use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurate import schemas
from epicurate.config import read_table
from epicurate.sources import delimited

# Names of the tables and the raw-layer file each is landed as.
RAW_FILES = {
    "case_reports": "ecdc/cases_deaths.csv",
    "hospital_reports": "ecdc/hospital_admissions.csv",
    "testing_reports": "ecdc/testing.csv",
    "response_measures": "ecdc/country_response.csv",
    "population_age": "population/population_by_age.tsv",
    "country_lookup": "lookup/country_lookup.csv",
    "calendar_days": "lookup/dim_date.csv",
    "feed_manifest": "config/feed_manifest.json",
}

# The same tables as manifest landing names them, in one folder.
LANDED_FILES = {name: path.rsplit("/", 1)[-1] for name, path in RAW_FILES.items()} | {"population_age": "population_by_age.tsv.gz"}

DECLARED = {
    "case_reports": schemas.CASES_FEED,
    "hospital_reports": schemas.HOSPITAL_FEED,
    "testing_reports": schemas.TESTING_FEED_WIDE,
    "response_measures": schemas.RESPONSE_FEED,
    "population_age": schemas.POPULATION_FEED,
    "country_lookup": schemas.COUNTRY_LOOKUP,
    "calendar_days": schemas.CALENDAR,
}


def _project(df: DataFrame, schema: T.StructType, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(f.name) for f in schema.fields] + [F.col(c) for c in extra if c in df.columns]
    return df.select(*cols)


@dataclass(frozen=True)
class Feeds:
    """The feeds under ``root``; ``fmt`` is ``parquet``, ``csv`` (raw layer) or ``landed`` (a landed manifest)."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{(LANDED_FILES if self.fmt == 'landed' else RAW_FILES)[name]}"

    def table(self, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
        if self.fmt == "parquet":
            df = read_table(self.spark, self.root, name)
            return _project(df, DECLARED[name], extra) if name in DECLARED else df
        path = self._path(name)
        if name == "population_age" and self.fmt == "landed":
            return delimited.read_tsv_quoted(self.spark, path)
        if name == "population_age":
            return delimited.read_population_tsv(self.spark, path)
        if name == "testing_reports":
            # The testing feed comes in a nine- and a twelve-column layout.
            return delimited.read_columns_by_name(self.spark, path, DECLARED[name])
        return delimited.read_csv_typed(self.spark, path, DECLARED[name])

    def text_table(self, name: str) -> DataFrame:
        """The table with every column as its plain text form."""
        if self.fmt == "parquet":
            df = read_table(self.spark, self.root, name)
            return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        return delimited.read_csv_strings(self.spark, self._path(name))

    def cases(self, with_arrival: bool = False) -> DataFrame:
        return self.table("case_reports", ("published_at",) if with_arrival else ())

    def hospital(self, with_arrival: bool = False) -> DataFrame:
        return self.table("hospital_reports", ("published_at",) if with_arrival else ())

    def testing(self) -> DataFrame:
        return self.table("testing_reports")

    def measures(self) -> DataFrame:
        return self.table("response_measures")

    def population(self) -> DataFrame:
        return self.table("population_age")

    def countries(self) -> DataFrame:
        return self.table("country_lookup")

    def calendar(self) -> DataFrame:
        return self.table("calendar_days")


@dataclass(frozen=True)
class FrameFeeds(Feeds):
    """Feeds given directly as DataFrames (for callers that already hold them)."""

    frames: dict = None

    def table(self, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
        return self.frames[name]

    def text_table(self, name: str) -> DataFrame:
        df = self.frames[name]
        return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])

    @staticmethod
    def of(spark: SparkSession, **frames: DataFrame) -> "FrameFeeds":
        return FrameFeeds(spark, "", "frames", frames)
