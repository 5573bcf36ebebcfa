"""Jobs and queries built from the operators: bronze, silver, gold and analyses.

Every public ``*_from_tables(spark, tables_dir)`` function reads the bronze
Parquet tables in ``tables_dir`` and returns its result as a lazy DataFrame.
"""
