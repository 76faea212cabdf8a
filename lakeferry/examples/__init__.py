"""Small runnable examples of the jobs' building blocks, using a directory of raw tables.

Where a built-in Spark method is enough, the example calls it directly without a wrapper. The
DuckDB SQL next to each example defines its expected result.
"""
