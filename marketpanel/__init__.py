"""marketpanel: a daily price panel refined into research tables on Spark.

The library turns landed vendor deliveries of daily price bars into layered
tables (raw, bronze, silver, gold), derives momentum features and
benchmark-relative return labels, fits and explains models on them, and
reports on every stage. Operators are DataFrame-in, DataFrame-out; the jobs in
``marketpanel.plans`` compose them from a folder of source tables.
"""

__all__ = ["schemas", "session"]
