"""Sinks: curated columnar tables, CSV exports, dated backups, catalog tables
and reporting databases.  Every sink replaces its target; none appends."""
