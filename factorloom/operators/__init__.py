"""DataFrame-to-DataFrame transformations. Operators never read feeds or write tables.

Operators treat null as the only missing value; the sources convert NaN and infinity to null.

Windows partitioned by ticker or symbol are only applied to rows that are unique by date, so the
calendar bounds the partition size. The row count per date is unbounded, so per-date operations use partial
aggregation (``standardize``), a limit before the shuffle (``signals``) or bucketing (``ranking``).
"""
