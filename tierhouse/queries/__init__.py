"""Runnable end-to-end examples that use the library on a folder of input tables.

Every query takes ``(spark, data_dir)``, builds the tables it needs in a new scratch folder and
returns a DataFrame. Where possible, a query is paired with DuckDB reference SQL that computes the
expected result independently; the tests compare the two.
"""
