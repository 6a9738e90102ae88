"""End-to-end jobs.  Each public job takes ``(spark, folder)`` (the folder
holding the raw tables) plus keyword parameters and returns a DataFrame."""
