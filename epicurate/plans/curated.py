"""The five curated tables.

* ``cases_deaths``: daily confirmed cases and deaths per European country,
  source and day.
* ``hospital_admissions_daily``: daily hospital and ICU occupancy.
* ``hospital_admissions_weekly``: weekly admission rates with week bounds.
* ``testing``: weekly testing returns with lookup codes and week bounds.
* ``population_by_age``: 2019 population shares by six age bands.

Each transform is a plan of built-in operators: a pushed-down filter, a
broadcast lookup of the (size-checked) country dimension and a single
aggregation with map-side partial sums.  The pivots use fixed value lists,
so their schema never depends on the data and no extra job discovers values.
Lookup keys are exact and case-sensitive; a name listed k times in the
lookup matches k times.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from epicurate import functions as X
from epicurate import schemas
from epicurate.config import Layout, new_work_dir, today_utc
from epicurate.operators.lookup import lookup, lookup_by_code, lookup_by_name
from epicurate.operators.reshape import pivot_sum, sanitize_names
from epicurate.operators.weeks import attach_week_bounds
from epicurate.sinks import catalog, files
from epicurate.sources.feeds import Feeds

# Where each curated table is stored (the same relative path is used under
# the curated and the presentation roots) and its catalog name.
CURATED_TABLES = {
    "cases_deaths": "ecdc/cases_deaths",
    "hospital_admissions_daily": "ecdc/hospital_admissions_daily",
    "hospital_admissions_weekly": "ecdc/hospital_admissions_weekly",
    "testing": "ecdc/testing",
    "population_by_age": "population/population_by_age",
}
CURATED_DATABASE = "cvd_preprocessed"


# --------------------------------------------------------------------------
# transforms


def european_cases(cases: DataFrame, continent: str = "Europe") -> DataFrame:
    """Rows of ``continent`` (exact text) that carry a 3-letter code."""
    return cases.where((F.col("continent") == continent) & F.col("country_code").isNotNull())


def pivot_cases(kept: DataFrame, *extra: Column) -> DataFrame:
    """Confirmed cases and deaths per (country, code, population, source, day)."""
    return pivot_sum(
        kept,
        ["country", F.col("country_code").alias("country_code_3_digit"), "population", "source",
         F.col("date").alias("reported_date")],
        "indicator",
        "daily_count",
        [X.CONFIRMED_CASES, X.DEATHS],
        {X.CONFIRMED_CASES: "confirmed_cases", X.DEATHS: "deaths"},
        extra,
    )


def cases_deaths(
    cases: DataFrame, countries: DataFrame, run_date: _dt.date | None = None, continent: str = "Europe"
) -> DataFrame:
    """The curated daily cases and deaths table (unsorted).

    The 2-letter code is looked up after the pivot, so a repeated lookup name
    copies rows without inflating the sums.
    """
    pivoted = pivot_cases(european_cases(cases, continent))
    joined = lookup_by_name(pivoted, countries, ["country_code_2_digit"])
    return joined.select(*schemas.CASES_DEATHS_COLUMNS[:-1], X.load_date(run_date).alias("creat_dt"))


def _hospital_with_codes(hospital: DataFrame, countries: DataFrame) -> DataFrame:
    return lookup_by_name(
        hospital, countries, ["country_code_2_digit", "country_code_3_digit", "population"]
    )


def hospital_daily(hospital: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily hospital and ICU occupancy per country, codes, population, day, source.

    The lookup is joined before summing: a name listed k times contributes
    each feed row k times, so repeated lookup names show up in the sums.
    """
    daily = hospital.where(F.col("indicator").isin(X.DAILY_INDICATORS))
    enriched = _hospital_with_codes(daily, countries)
    wide = pivot_sum(
        enriched,
        ["country", "country_code_2_digit", "country_code_3_digit", "population",
         F.col("date").alias("reported_date"), "source"],
        "indicator",
        "value",
        sorted(X.DAILY_INDICATORS),
    )
    return sanitize_names(wide)


def hospital_weekly(
    hospital: DataFrame, countries: DataFrame, calendar: DataFrame, week_match: str = "parsed"
) -> DataFrame:
    """Weekly admission rates per country, codes, population, week and source.

    ``week_match`` picks how labels find their week dates: ``parsed`` (year
    and week read as integers against calendar year and week_of_year),
    ``literal`` (the label must spell ``W`` plus the unpadded week) or
    ``iso`` (ISO weeks, whole across New Year).
    """
    weekly = hospital.where(F.col("indicator").isin(X.WEEKLY_INDICATORS))
    enriched = attach_week_bounds(_hospital_with_codes(weekly, countries), calendar, "year_week", week_match)
    wide = pivot_sum(
        enriched,
        ["country", "country_code_2_digit", "country_code_3_digit", "population",
         F.col("year_week").alias("reported_year_week"), "reported_week_start_date",
         "reported_week_end_date", "source"],
        "indicator",
        "value",
        sorted(X.WEEKLY_INDICATORS),
    )
    return sanitize_names(wide)


def testing_weekly(
    testing: DataFrame, countries: DataFrame, calendar: DataFrame, week_match: str = "parsed"
) -> DataFrame:
    """Testing returns with lookup codes and week dates; nothing is summed.

    The nine feed columns are taken by name whatever the file layout; the
    feed's own country code is replaced by the lookup's two codes.
    """
    feed = testing.select(
        "country", "year_week", "new_cases", "tests_done", "population", "testing_rate",
        "positivity_rate", "testing_data_source",
    )
    coded = lookup_by_name(feed, countries, ["country_code_2_digit", "country_code_3_digit"])
    return attach_week_bounds(coded, calendar, "year_week", week_match).select(*schemas.TESTING_COLUMNS)


def population_shares(population: DataFrame, year: int = 2019) -> DataFrame:
    """Unpacked age band and geography with the cleaned share of ``year``."""
    return population.select(
        "packed_key",
        X.strip_prefix(X.split_item("packed_key", ",", 0)).alias("age_group"),
        X.split_item("packed_key", ",", 1).alias("geo"),
        X.to_percentage(f"y{year}").alias("percentage"),
    )


def population_by_age(population: DataFrame, countries: DataFrame, year: int = 2019) -> DataFrame:
    """Share of population per known country in six age bands for ``year``.

    Geographies that are not a lookup 2-letter code (subregions, unknown
    codes, keys without a comma) are dropped.  Other bands add nothing, but a
    country that sends only those keeps its row, with NULL shares.
    """
    shares = population_shares(population, year)
    matched = lookup_by_code(shares, "geo", countries, how="inner")
    return pivot_sum(
        matched,
        ["country", "country_code_2_digit", "country_code_3_digit"],
        "age_group",
        "percentage",
        schemas.AGE_BANDS,
        {b: "age_group_" + b[1:] for b in schemas.AGE_BANDS},
    )


# --------------------------------------------------------------------------
# stage counts


def cases_stage_counts(cases: DataFrame, countries: DataFrame, continent: str = "Europe") -> DataFrame:
    """Row counts after each stage of the cases build, from one scan of the feed.

    Rows are counted per daily group (kept or not) in one aggregation; the
    groups are then summed per country and joined to the number of lookup
    rows per country, so ``joined`` multiplies each kept group by its lookup
    matches (at least one), which is also the number of final rows.
    """
    kept = ((F.col("continent") == continent) & F.col("country_code").isNotNull()).alias("_kept")
    groups = cases.groupBy("country", "country_code", "population", "source", "date", kept).agg(
        F.count(F.lit(1)).alias("_n"))
    per_country = groups.groupBy("country").agg(
        F.sum("_n").alias("_read"),
        F.sum(F.when(F.col("_kept"), F.col("_n"))).alias("_filtered"),
        F.count(F.when(F.col("_kept"), 1)).alias("_groups"),
    )
    fanout = countries.groupBy("country").agg(F.count(F.lit(1)).alias("_k"))
    totals = lookup(per_country, fanout, "country").agg(
        F.sum("_read").alias("read"),
        F.sum("_filtered").alias("filtered"),
        F.sum("_groups").alias("pivoted"),
        F.sum(F.col("_groups") * F.coalesce(F.col("_k"), F.lit(1))).alias("joined"),
    ).withColumn("final", F.col("joined"))
    return _stage_rows(totals, ["read", "filtered", "pivoted", "joined", "final"])


def _stage_rows(one_row: DataFrame, stages: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (stage, row_count) rows."""
    cells = [F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("row_count"))
             for s in stages]
    return one_row.select(F.explode(F.array(*cells)).alias("s")).select("s.*")


# --------------------------------------------------------------------------
# jobs: build, store, export and register


@dataclass
class BuildResult:
    """What one curated build wrote."""

    table: str
    path: str
    rows: int
    stage_counts: dict[str, int]


def _store(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    layout: Layout,
    sort_by: list[str],
    register: bool,
    metrics: dict[str, Column] | None = None,
) -> BuildResult:
    """Write the curated table, export it as header-less CSV, and register it.

    The table is computed once; the export is read back from curated storage
    and re-sorted (a multi-file scan does not keep order).  Row counts are
    observed during the write above the sort, because the sort's sampling
    pass would run anything below it a second time.  Helper columns whose
    names start with ``_`` feed the metrics and are not stored.
    """
    relative = CURATED_TABLES[name]
    path = layout.curated_path(relative)
    final = Observation(f"final_{name}_{uuid.uuid4().hex[:8]}")
    extra = [c.alias(k) for k, c in (metrics or {}).items()]
    ordered = files.in_order(df, sort_by)
    observed = ordered.observe(final, F.count(F.lit(1)).alias("final"), *extra)
    files.write_curated(observed.drop(*[c for c in df.columns if c.startswith("_")]), path, layout.fmt)
    stored = files.read_curated(spark, path, layout.fmt)
    files.write_csv(stored, layout.presentation_path(relative), sort_by=sort_by)
    if register:
        catalog.register_external(spark, CURATED_DATABASE, name, path, layout.fmt)
    counts = {k: int(v or 0) for k, v in final.get.items()}
    return BuildResult(name, path, counts["final"], counts)


def build_cases_deaths(
    spark: SparkSession, feeds: Feeds, layout: Layout, run_date: _dt.date, continent: str = "Europe"
) -> BuildResult:
    """Build, store, export and (re-)register the cases and deaths table.

    Row counts after filter, pivot and lookup are observed while the table is
    written, so monitoring costs no extra pass over the feed.  Every group
    carries the number of its feed rows, and ``_copy`` numbers its lookup
    matches, so each group counts once.
    """
    kept = european_cases(feeds.cases(), continent)
    codes = feeds.countries().select("country", "country_code_2_digit").withColumn(
        "_copy", F.row_number().over(Window.partitionBy("country").orderBy("country_code_2_digit")))
    coded = lookup(pivot_cases(kept, F.count(F.lit(1)).alias("_rows")), codes, "country")
    table = coded.select(*schemas.CASES_DEATHS_COLUMNS[:-1], X.load_date(run_date).alias("creat_dt"), "_copy", "_rows")
    once = F.coalesce(F.col("_copy"), F.lit(1)) == 1
    metrics = {"filtered": F.sum(F.when(once, F.col("_rows"))), "pivoted": F.count(F.when(once, 1)),
               "joined": F.count(F.lit(1))}
    return _store(spark, table, "cases_deaths", layout, ["reported_date", "country"], True, metrics)


def build_hospital(spark: SparkSession, feeds: Feeds, layout: Layout, week_match: str = "parsed") -> list[BuildResult]:
    """Build the daily and the weekly hospital tables from one feed."""
    return [build_hospital_daily(spark, feeds, layout), build_hospital_weekly(spark, feeds, layout, week_match)]


def build_hospital_daily(spark: SparkSession, feeds: Feeds, layout: Layout) -> BuildResult:
    table = hospital_daily(feeds.hospital(), feeds.countries())
    return _store(spark, table, "hospital_admissions_daily", layout, ["reported_date", "country_code_2_digit"], True)


def build_hospital_weekly(spark: SparkSession, feeds: Feeds, layout: Layout, week_match: str = "parsed") -> BuildResult:
    table = hospital_weekly(feeds.hospital(), feeds.countries(), feeds.calendar(), week_match)
    return _store(spark, table, "hospital_admissions_weekly", layout,
                  ["reported_week_start_date", "country_code_2_digit"], True)


def build_testing(spark: SparkSession, feeds: Feeds, layout: Layout, week_match: str = "parsed") -> BuildResult:
    table = testing_weekly(feeds.testing(), feeds.countries(), feeds.calendar(), week_match)
    return _store(spark, table, "testing", layout, ["reported_week_start_date", "country_code_2_digit"], True)


def build_population(spark: SparkSession, feeds: Feeds, layout: Layout, year: int = 2019) -> BuildResult:
    table = population_by_age(feeds.population(), feeds.countries(), year)
    return _store(spark, table, "population_by_age", layout, ["country"], False)


def register_curated(spark: SparkSession, layout: Layout) -> DataFrame:
    """Register all five curated tables by name (idempotent) and count them."""
    counts = []
    for name, relative in CURATED_TABLES.items():
        full = catalog.register_external(spark, CURATED_DATABASE, name, layout.curated_path(relative), layout.fmt)
        counts.append(spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


# --------------------------------------------------------------------------
# registered queries over a folder of feed tables


def _stored(spark: SparkSession, root: str, label: str, build: Callable[[Feeds, Layout], BuildResult]) -> DataFrame:
    """Run a build into a new work folder and read the stored table back."""
    return files.read_curated(spark, build(Feeds(spark, root), Layout.under(new_work_dir(spark, label))).path)


def build_cases_deaths_query(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "cases", lambda feeds, layout: build_cases_deaths(spark, feeds, layout, today_utc()))


def build_hospital_daily_query(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "hospital_daily", lambda feeds, layout: build_hospital_daily(spark, feeds, layout))


def build_hospital_weekly_query(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "hospital_weekly", lambda feeds, layout: build_hospital_weekly(spark, feeds, layout))


def build_testing_query(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "testing", lambda feeds, layout: build_testing(spark, feeds, layout))


def build_population_query(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "population", lambda feeds, layout: build_population(spark, feeds, layout))


def cases_deaths_query(spark: SparkSession, root: str, run_date: _dt.date | None = None) -> DataFrame:
    feeds = Feeds(spark, root)
    return cases_deaths(feeds.cases(), feeds.countries(), run_date or today_utc())


def hospital_daily_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return hospital_daily(feeds.hospital(), feeds.countries())


def hospital_weekly_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return hospital_weekly(feeds.hospital(), feeds.countries(), feeds.calendar())


def hospital_weekly_literal_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return hospital_weekly(feeds.hospital(), feeds.countries(), feeds.calendar(), "literal")


def hospital_weekly_iso_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return hospital_weekly(feeds.hospital(), feeds.countries(), feeds.calendar(), "iso")


def testing_weekly_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return testing_weekly(feeds.testing(), feeds.countries(), feeds.calendar())


def testing_weekly_iso_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return testing_weekly(feeds.testing(), feeds.countries(), feeds.calendar(), "iso")


def population_by_age_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return population_by_age(feeds.population(), feeds.countries())


def cases_stage_counts_query(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return cases_stage_counts(feeds.cases(), feeds.countries())


def distinct_case_country_codes_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct 2-letter codes of the curated cases table, NULL included."""
    return cases_deaths_query(spark, root).select("country_code_2_digit").distinct()


# --------------------------------------------------------------------------
# SQL statements (DuckDB dialect, one view per feed table) of what the
# registered queries return; the tests compare the Spark plans with it.

CASES_DEATHS_SQL = """
WITH pivoted AS (
  SELECT country, country_code AS country_code_3_digit, population, source, date AS reported_date,
         CAST(SUM(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS confirmed_cases,
         CAST(SUM(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths
  FROM case_reports
  WHERE continent = 'Europe' AND country_code IS NOT NULL
  GROUP BY country, country_code, population, source, date
)
SELECT p.country, l.country_code_2_digit, p.country_code_3_digit, p.population, p.source,
       p.reported_date, p.confirmed_cases, p.deaths, CAST(current_date AS DATE) AS creat_dt
FROM pivoted p LEFT JOIN country_lookup l ON p.country = l.country
"""

HOSPITAL_DAILY_SQL = """
SELECT h.country, l.country_code_2_digit, l.country_code_3_digit, l.population, h.date AS reported_date, h.source,
       SUM(CASE WHEN h.indicator = 'Daily ICU occupancy' THEN h.value END) AS Daily_ICU_occupancy,
       SUM(CASE WHEN h.indicator = 'Daily hospital occupancy' THEN h.value END) AS Daily_hospital_occupancy
FROM hospital_reports h LEFT JOIN country_lookup l ON h.country = l.country
WHERE h.indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
GROUP BY h.country, l.country_code_2_digit, l.country_code_3_digit, l.population, h.date, h.source
"""

_WEEK_PARTS = """
  TRY_CAST(split_part(year_week, '-', 1) AS INTEGER) AS wk_year,
  TRY_CAST(regexp_replace(regexp_replace(
      CASE WHEN len(string_split(year_week, '-')) >= 2 THEN string_split(year_week, '-')[2] END,
      '^[A-Z]', ''), '^0', '') AS INTEGER) AS wk_week
"""

_HOSPITAL_WEEKLY_TEMPLATE = """
WITH weeks AS ({weeks}),
feed AS (
  SELECT h.*, l.country_code_2_digit, l.country_code_3_digit, l.population, {parts}
  FROM hospital_reports h LEFT JOIN country_lookup l ON h.country = l.country
  WHERE h.indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
)
SELECT f.country, f.country_code_2_digit, f.country_code_3_digit, f.population,
       f.year_week AS reported_year_week, w.start_date AS reported_week_start_date,
       w.end_date AS reported_week_end_date, f.source,
       SUM(CASE WHEN f.indicator = 'Weekly new ICU admissions per 100k' THEN f.value END)
         AS Weekly_new_ICU_admissions_per_100k,
       SUM(CASE WHEN f.indicator = 'Weekly new hospital admissions per 100k' THEN f.value END)
         AS Weekly_new_hospital_admissions_per_100k
FROM feed f LEFT JOIN weeks w ON {on}
GROUP BY ALL
"""

_CALENDAR_WEEKS = (
    "SELECT year AS k1, week_of_year AS k2, MIN(date) AS start_date, MAX(date) AS end_date "
    "FROM calendar_days GROUP BY year, week_of_year"
)
_CALENDAR_LITERAL_WEEKS = (
    "SELECT year AS k1, 'W' || CAST(week_of_year AS VARCHAR) AS k2, MIN(date) AS start_date, "
    "MAX(date) AS end_date FROM calendar_days GROUP BY year, week_of_year"
)
_CALENDAR_ISO_WEEKS = (
    "SELECT year_week AS k1, MIN(date) AS start_date, MAX(date) AS end_date "
    "FROM calendar_days GROUP BY year_week"
)

HOSPITAL_WEEKLY_SQL = _HOSPITAL_WEEKLY_TEMPLATE.format(
    weeks=_CALENDAR_WEEKS, parts=_WEEK_PARTS, on="f.wk_year = w.k1 AND f.wk_week = w.k2")

HOSPITAL_WEEKLY_LITERAL_SQL = _HOSPITAL_WEEKLY_TEMPLATE.format(
    weeks=_CALENDAR_LITERAL_WEEKS,
    parts=_WEEK_PARTS + ", CASE WHEN len(string_split(year_week, '-')) >= 2 "
                        "THEN string_split(year_week, '-')[2] END AS wk_piece",
    on="f.wk_year = w.k1 AND f.wk_piece = w.k2")

HOSPITAL_WEEKLY_ISO_SQL = _HOSPITAL_WEEKLY_TEMPLATE.format(
    weeks=_CALENDAR_ISO_WEEKS, parts=_WEEK_PARTS, on="CAST(f.wk_year AS BIGINT) * 100 + f.wk_week = w.k1")

_TESTING_TEMPLATE = """
WITH weeks AS ({weeks}),
feed AS (
  SELECT t.country, t.year_week, t.new_cases, t.tests_done, t.population, t.testing_rate,
         t.positivity_rate, t.testing_data_source, l.country_code_2_digit, l.country_code_3_digit, {parts}
  FROM testing_reports t LEFT JOIN country_lookup l ON t.country = l.country
)
SELECT f.country, f.year_week, f.new_cases, f.tests_done, f.population, f.testing_rate, f.positivity_rate,
       f.testing_data_source, f.country_code_2_digit, f.country_code_3_digit,
       w.start_date AS reported_week_start_date, w.end_date AS reported_week_end_date
FROM feed f LEFT JOIN weeks w ON {on}
"""

TESTING_WEEKLY_SQL = _TESTING_TEMPLATE.format(
    weeks=_CALENDAR_WEEKS, parts=_WEEK_PARTS, on="f.wk_year = w.k1 AND f.wk_week = w.k2")

TESTING_WEEKLY_ISO_SQL = _TESTING_TEMPLATE.format(
    weeks=_CALENDAR_ISO_WEEKS, parts=_WEEK_PARTS, on="CAST(f.wk_year AS BIGINT) * 100 + f.wk_week = w.k1")

POPULATION_SHARES_SQL = """
SELECT packed_key,
       replace(split_part(packed_key, ',', 1), 'PC_', '') AS age_group,
       CASE WHEN len(string_split(packed_key, ',')) >= 2 THEN string_split(packed_key, ',')[2] END AS geo,
       TRY_CAST(regexp_replace(y2019, '[a-z]', '', 'g') AS DECIMAL(4,2)) AS percentage_2019
FROM population_age
"""

POPULATION_BY_AGE_SQL = """
WITH shares AS (""" + POPULATION_SHARES_SQL + """)
SELECT l.country, l.country_code_2_digit, l.country_code_3_digit,
       CAST(SUM(CASE WHEN age_group = 'Y0_14' THEN percentage_2019 END) AS DECIMAL(14,2)) AS age_group_0_14,
       CAST(SUM(CASE WHEN age_group = 'Y15_24' THEN percentage_2019 END) AS DECIMAL(14,2)) AS age_group_15_24,
       CAST(SUM(CASE WHEN age_group = 'Y25_49' THEN percentage_2019 END) AS DECIMAL(14,2)) AS age_group_25_49,
       CAST(SUM(CASE WHEN age_group = 'Y50_64' THEN percentage_2019 END) AS DECIMAL(14,2)) AS age_group_50_64,
       CAST(SUM(CASE WHEN age_group = 'Y65_79' THEN percentage_2019 END) AS DECIMAL(14,2)) AS age_group_65_79,
       CAST(SUM(CASE WHEN age_group = 'Y80_MAX' THEN percentage_2019 END) AS DECIMAL(14,2)) AS age_group_80_MAX
FROM shares s JOIN country_lookup l ON s.geo = l.country_code_2_digit
GROUP BY l.country, l.country_code_2_digit, l.country_code_3_digit
"""

CASES_STAGE_COUNTS_SQL = """
WITH kept AS (SELECT * FROM case_reports WHERE continent = 'Europe' AND country_code IS NOT NULL),
groups AS (SELECT DISTINCT country, country_code, population, source, date FROM kept),
joined AS (SELECT g.* FROM groups g LEFT JOIN country_lookup l ON g.country = l.country)
SELECT 'read' AS stage, CAST(COUNT(*) AS BIGINT) AS row_count FROM case_reports
UNION ALL SELECT 'filtered', COUNT(*) FROM kept
UNION ALL SELECT 'pivoted', COUNT(*) FROM groups
UNION ALL SELECT 'joined', COUNT(*) FROM joined
UNION ALL SELECT 'final', COUNT(*) FROM joined
"""

DISTINCT_CASE_COUNTRY_CODES_SQL = (
    "SELECT DISTINCT country_code_2_digit FROM (" + CASES_DEATHS_SQL + ")"
)


# --------------------------------------------------------------------------
# extra copies and catalog registration of the curated tables

MANAGED_DATABASE = "cvd_presentation"


def save_cases_deaths_formats(
    spark: SparkSession, table: DataFrame, parquet_path: str, managed_name: str
) -> DataFrame:
    """Replace a plain Parquet copy and a managed catalog copy of the cases
    table; returns the managed copy read back by name."""
    files.write_parquet(table, parquet_path)
    catalog.save_managed(spark.read.parquet(parquet_path), managed_name)
    return spark.table(managed_name)


def save_cases_deaths_formats_query(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "cases_formats")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MANAGED_DATABASE} LOCATION '{work}/warehouse'")
    return save_cases_deaths_formats(
        spark, cases_deaths_query(spark, root), f"{work}/parquet/cases_deaths", f"{MANAGED_DATABASE}.cases_deaths")


def register_curated_tables_query(spark: SparkSession, root: str) -> DataFrame:
    """Build the five curated tables into a fresh layout and register them by name."""
    feeds, layout = Feeds(spark, root), Layout.under(new_work_dir(spark, "curated_tables"))
    build_cases_deaths(spark, feeds, layout, today_utc())
    build_hospital(spark, feeds, layout)
    build_testing(spark, feeds, layout)
    build_population(spark, feeds, layout)
    register_curated(spark, layout)
    return register_curated(spark, layout)


SAVE_CASES_DEATHS_FORMATS_SQL = CASES_DEATHS_SQL

REGISTER_CURATED_TABLES_SQL = """
SELECT 'cases_deaths' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({cases})
UNION ALL SELECT 'hospital_admissions_daily', COUNT(*) FROM ({hospital})
UNION ALL SELECT 'hospital_admissions_weekly', COUNT(*) FROM ({weekly})
UNION ALL SELECT 'testing', COUNT(*) FROM ({testing})
UNION ALL SELECT 'population_by_age', COUNT(*) FROM ({population})
""".format(cases=CASES_DEATHS_SQL, hospital=HOSPITAL_DAILY_SQL, weekly=HOSPITAL_WEEKLY_SQL,
           testing=TESTING_WEEKLY_SQL, population=POPULATION_BY_AGE_SQL)
