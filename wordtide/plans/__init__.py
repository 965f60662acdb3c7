"""Built-in reports: functions of ``(spark, data_dir)`` that apply the operators to a directory of tables.

Reports that can be expressed in SQL have a DuckDB reference query that the tests compare them against.
"""
