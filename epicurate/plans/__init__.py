"""End-to-end table builds: curated tables, reporting publishes, analyses and
data-quality reports.  Each ``*_query(spark, root)`` function reads the
feeds stored under ``root`` and returns the result as a DataFrame."""
