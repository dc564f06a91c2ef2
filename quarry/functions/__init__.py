"""Column-expression helpers built from Spark's own functions."""
