"""Declared schemas of the raw feeds and column contracts of the outputs.

Feed schemas are bound by position when delimited text is read, so the
header names in a file never decide a column's name or type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Daily cases and deaths feed, nine columns in file order.
CASES_FEED = _struct(
    ("country", S), ("country_code", S), ("continent", S), ("population", I),
    ("indicator", S), ("daily_count", I), ("date", DT), ("rate_14_day", D), ("source", S),
)

# Hospital and ICU feed, seven columns in file order.
HOSPITAL_FEED = _struct(
    ("country", S), ("indicator", S), ("date", DT), ("year_week", S),
    ("value", D), ("source", S), ("url", S),
)

# Testing feed in its nine-column layout; tests_done stays text.
TESTING_FEED = _struct(
    ("country", S), ("country_code", S), ("year_week", S), ("new_cases", I),
    ("tests_done", S), ("population", I), ("testing_rate", D), ("positivity_rate", D),
    ("testing_data_source", S),
)

# The same testing feed as the raw catalog declares it: twelve columns, with
# integer tests, bigint population and whole-number decimal rates.
TESTING_FEED_CATALOG = _struct(
    ("country", S), ("country_code", S), ("year_week", S), ("level", S), ("region", S),
    ("region_name", S), ("new_cases", I), ("tests_done", I), ("population", L),
    ("testing_rate", T.DecimalType(10, 0)), ("positivity_rate", T.DecimalType(10, 0)),
    ("testing_data_source", S),
)

# The twelve-column testing layout with the feed's own types.
TESTING_FEED_WIDE = _struct(
    ("country", S), ("country_code", S), ("year_week", S), ("level", S), ("region", S),
    ("region_name", S), ("new_cases", I), ("tests_done", S), ("population", I),
    ("testing_rate", D), ("positivity_rate", D), ("testing_data_source", S),
)

# Government response measures with validity intervals.
RESPONSE_FEED = _struct(
    ("country", S), ("Response_measure", S), ("date_start", DT), ("date_end", DT),
)

# Raw catalog declaration of the cases feed (bigint population, text date).
CASES_FEED_CATALOG = _struct(
    ("country", S), ("country_code", S), ("continent", S), ("population", L),
    ("indicator", S), ("daily_count", I), ("date", S), ("rate_14_day", D),
    ("source", S),
)

# Raw catalog declaration of the hospital feed.
HOSPITAL_FEED_CATALOG = _struct(
    ("country", S), ("indicator", S), ("date", DT), ("year_week", S),
    ("value", D), ("source", S), ("url", S),
)

# Population cross-tab: the packed "<band>,<geo>" key, then one text column
# per year.  The key's header name varies between files, so it is bound by
# position.
POPULATION_YEARS = list(range(2008, 2020))
POPULATION_FEED = _struct(("packed_key", S), *((f"y{y}", S) for y in POPULATION_YEARS))

COUNTRY_LOOKUP = _struct(
    ("country", S), ("country_code_2_digit", S), ("country_code_3_digit", S),
    ("continent", S), ("population", I),
)

CALENDAR = _struct(
    ("date_key", I), ("date", DT), ("year", I), ("month", I), ("day", I), ("day_name", S),
    ("day_of_year", I), ("week_of_month", I), ("week_of_year", I), ("month_name", S),
    ("year_month", I), ("year_week", I),
)

# Ingest manifest entries.
FEED_MANIFEST = _struct(("RelativeURL", S), ("FileName", S))

# Declared reporting table for cases and deaths (eight columns).
REPORT_CASES_TYPED = _struct(
    ("country", S), ("country_code_2_digit", S), ("country_code_3_digit", S),
    ("population", L), ("cases_count", L), ("deaths_count", L), ("reported_date", DT),
    ("source", S),
)

# Output column orders of the curated tables.
CASES_DEATHS_COLUMNS = [
    "country", "country_code_2_digit", "country_code_3_digit", "population", "source",
    "reported_date", "confirmed_cases", "deaths", "creat_dt",
]
HOSPITAL_DAILY_COLUMNS = [
    "country", "country_code_2_digit", "country_code_3_digit", "population",
    "reported_date", "source", "Daily_ICU_occupancy", "Daily_hospital_occupancy",
]
HOSPITAL_WEEKLY_COLUMNS = [
    "country", "country_code_2_digit", "country_code_3_digit", "population",
    "reported_year_week", "reported_week_start_date", "reported_week_end_date", "source",
    "Weekly_new_ICU_admissions_per_100k", "Weekly_new_hospital_admissions_per_100k",
]
TESTING_COLUMNS = [
    "country", "year_week", "new_cases", "tests_done", "population", "testing_rate",
    "positivity_rate", "testing_data_source", "country_code_2_digit", "country_code_3_digit",
    "reported_week_start_date", "reported_week_end_date",
]
AGE_BANDS = ["Y0_14", "Y15_24", "Y25_49", "Y50_64", "Y65_79", "Y80_MAX"]
POPULATION_BY_AGE_COLUMNS = ["country", "country_code_2_digit", "country_code_3_digit"] + [
    "age_group_" + b[1:] for b in AGE_BANDS
]

# The feeds as they arrive, with the arrival time of each row.
CASES_FEED_ARRIVING = T.StructType(CASES_FEED.fields + [T.StructField("published_at", T.TimestampType(), True)])
HOSPITAL_FEED_ARRIVING = T.StructType(HOSPITAL_FEED.fields + [T.StructField("published_at", T.TimestampType(), True)])

# Stored layouts of the columnar feed tables, so reads need not open file
# footers to learn their schema.
STORED = {
    "case_reports": CASES_FEED_ARRIVING,
    "hospital_reports": HOSPITAL_FEED_ARRIVING,
    "testing_reports": TESTING_FEED_WIDE,
    "response_measures": RESPONSE_FEED,
    "population_age": POPULATION_FEED,
    "country_lookup": COUNTRY_LOOKUP,
    "calendar_days": CALENDAR,
    "feed_manifest": FEED_MANIFEST,
}
