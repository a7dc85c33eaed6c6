"""Runnable audit queries.

Each public function takes a SparkSession and a data root (a folder holding
one `<table>.parquet` dataset per table) and returns a DataFrame.  They
compose the operators of `tablesift.operators` over the tables they read.

Beside the modules, `<query>.sql` files state, for DuckDB over the same
tables registered as views, what a query returns wherever that can be said
in SQL; the tests run both and compare the rows.
"""
