"""Named jobs. Each takes (spark, tables_dir), reads the raw tables found there
and returns the job's result as a DataFrame."""
