"""Predefined jobs and reports.

Each job takes `(spark, data_dir)`, reads its tables from `<data_dir>/<table>.parquet` and returns a
DataFrame. Batch jobs that write data also accept `output`, which defaults to a scratch directory.

Each module has a companion `<module>_sql` with independent reference queries in DuckDB SQL.
"""
