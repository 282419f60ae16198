"""Sources: delimited feeds under declared schemas, JSON manifests, curated and
catalog tables, and the columnar copies of the feeds."""
