"""Named queries and jobs.

Each public function ``name(spark, base_dir)`` reads the raw extracts under
``base_dir`` and returns the query's result as a lazy DataFrame. Where the result
can be stated in SQL, the module also holds that statement as a constant named
``<NAME>_SQL``; the tests run it in DuckDB over the same Parquet files and
compare.
"""
