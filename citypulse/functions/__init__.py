"""Column expressions shared by the jobs: grid snapping, text splitting,
strict number and time parsing, and key formatting.  All are built from
Spark's own functions so they run inside whole-stage code generation."""
