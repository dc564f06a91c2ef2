"""End-to-end jobs over named input tables.

Each module offers, per job, a query function ``name(spark, root)`` that
reads the tables it needs from the folder ``root`` and returns the result
DataFrame, and where the job has files to write, a ``run_*`` function that
takes the input table, parameters and an output folder.  Reference SQL that
states a result independently (for DuckDB, over views named like the input
tables) sits beside the code as ``*_SQL`` constants.
"""
