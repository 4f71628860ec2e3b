"""Complete jobs over the tables of a data folder.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
Parquet tables it needs from ``folder``, writes any files the job produces
into a fresh folder under the shared work folder, and returns its result.
Where a job's result can be stated in SQL, the module holds that SQL as a
constant named after the result; the tests compare the two with DuckDB.
"""
