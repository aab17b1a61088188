"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)``, reads the
tables it needs from that folder and returns a DataFrame."""
