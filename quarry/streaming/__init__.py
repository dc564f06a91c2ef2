"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a file stream, keeps running state in the
query's checkpoint, and after every micro-batch merges the changed keys into
a keyed output table (see :mod:`quarry.streaming.keyed_table`).
"""
