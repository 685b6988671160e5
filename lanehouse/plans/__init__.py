"""The jobs. Each ``*_job(spark, root, ...)`` reads the tables under ``root`` and returns a DataFrame."""
