"""Jobs: each is a function ``(spark, data_dir) -> DataFrame`` over the sensor tables.

``data_dir`` is the folder holding the tables (``sensor_readings.parquet``
and so on).  Reference SQL next to a job states the same result in plain SQL
over those tables, for testing.
"""
