"""epicurate: public-health reporting tables built as Spark jobs.

The library reads long-format reporting feeds (cases and deaths, hospital
and ICU figures, testing returns, response measures, population cross-tabs)
together with a country lookup and a calendar, cleans and enriches them, and
reshapes them into curated daily, weekly and per-country tables that are
published to files, catalog tables and reporting databases.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst prunes columns, pushes filters into the scan and
plans partial aggregation and broadcast joins.  Input and output locations
are always arguments.
"""

__all__ = ["config", "schemas"]
