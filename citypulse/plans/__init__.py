"""End-to-end jobs.  Each takes a Spark session and the folder holding the
tables (``<folder>/<name>.parquet``) and returns its result DataFrame; jobs
that store results take an output folder as well."""
