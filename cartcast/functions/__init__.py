"""Column expressions: local time, delimited lists, code buckets, missing values and rates."""
