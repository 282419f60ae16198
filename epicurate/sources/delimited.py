"""Readers for the delimited feeds.

Under a declared schema, columns are bound by position and the header line
is skipped, so header names never rename or retype a column.  Fields that
do not parse as their declared type read as NULL (permissive mode) instead
of failing the job.  Text is read exactly: surrounding spaces are kept.
Records are one per line, so large files split into many parallel tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicurate import schemas

# Unquoted empty fields read as NULL, quoted empty fields ("") as empty text.
# Spark compares each field with nullValue, whose default is the empty string,
# so it is set to a character that does not occur in text to keep the two apart.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000"}

# CSV dialect of the feeds: double-quote quoting with doubled quotes inside
# quoted fields, surrounding spaces kept.
CSV_DIALECT = {**KEEP_SPACES, "quote": '"', "escape": '"'}


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    check_header: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Headed CSV under a fixed schema, bound by position.

    ``check_header=True`` rejects a file whose header names do not match the
    schema instead of silently misaligning a file of another layout.
    """
    return (
        spark.read.schema(schema)
        .options(**(CSV_DIALECT if sep == "," else KEEP_SPACES))
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", not check_header)
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed CSV with every column read as text, names from the header."""
    return spark.read.options(**CSV_DIALECT).option("header", True).option("sep", sep).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headed CSV with column types inferred from the data (an extra pass)."""
    return (
        spark.read.options(**CSV_DIALECT).option("header", True).option("sep", sep)
        .option("inferSchema", True).csv(path)
    )


def read_columns_by_name(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """The schema's columns taken by header name, whatever the file's layout,
    each cast to its declared type (text that does not parse becomes NULL).
    A column missing from the header reads as NULL."""
    text = read_csv_strings(spark, path, sep)
    return text.select(*[
        (F.col(f"`{f.name}`") if f.name in text.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_population_tsv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The population cross-tab: tab-separated text under its fixed 13-column
    schema, the first column bound as ``packed_key`` whatever the header says."""
    return read_csv_typed(spark, path, schemas.POPULATION_FEED, header=header, sep="\t")


def read_tsv_quoted(spark: SparkSession, path: str, first_column: str = "packed_key") -> DataFrame:
    """Headed tab-separated text with ``"`` quoting and ``\\`` escapes.

    Column names come from the header, except that the first column is
    renamed to ``first_column``.  A ``.gz`` file is decompressed on read by
    its extension (one task per compressed file).
    """
    df = (
        spark.read.options(**KEEP_SPACES)
        .option("header", True).option("sep", "\t").option("quote", '"').option("escape", "\\")
        .csv(path)
    )
    return df.withColumnRenamed(df.columns[0], first_column)


def read_cases_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, schemas.CASES_FEED)


def read_hospital_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, schemas.HOSPITAL_FEED)


def read_testing_csv(spark: SparkSession, path: str, check_header: bool = False) -> DataFrame:
    return read_csv_typed(spark, path, schemas.TESTING_FEED, check_header=check_header)


def read_testing_catalog_layout(spark: SparkSession, path: str) -> DataFrame:
    """The testing feed in its twelve-column catalog layout and types."""
    return read_csv_typed(spark, path, schemas.TESTING_FEED_CATALOG)
