"""End-to-end jobs.  Each job takes a session and the folder holding the
dataset's tables (one ``<name>.parquet`` per table) and returns a DataFrame."""
