"""Ready-made analytic queries.

Every query is a function ``(spark, root) -> DataFrame`` that reads its input
tables below the folder ``root`` and returns its result lazily, except where
the job's purpose is to write files or tables first (sinks, round trips,
upserts); those write below the session's checkpoint folder and return what
they wrote, read back.  Where a query's result can be stated in plain SQL, the
statement sits beside the query as a module constant (DuckDB dialect, over
views named like the input tables) and the tests compare the two.
"""
