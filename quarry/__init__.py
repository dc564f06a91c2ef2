"""quarry: pattern-finding jobs on Spark DataFrames.

The package re-expresses a set of classic mining programs -- cleaned grouped
averages, PCY and SON frequent itemsets, HITS link analysis, spectral graph
partitioning, CURE clustering, and ALS / UV rating-matrix factorization -- as
DataFrame operators whose core work runs on Spark.

Layout:

* ``quarry.sources``   -- readers that turn raw tables into typed DataFrames,
                          and text sinks that write job outputs.
* ``quarry.functions`` -- column-expression helpers (label cleaning, digit
                          tests, small-vector arithmetic on array columns).
* ``quarry.operators`` -- the algorithms, as functions from DataFrames to
                          DataFrames.
* ``quarry.plans``     -- end-to-end jobs over named input tables, each both as
                          a DataFrame-returning query and as a job that writes
                          its output folder.
* ``quarry.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
