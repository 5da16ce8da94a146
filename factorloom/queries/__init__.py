"""Jobs and reports exposed as functions that take a session and a market data directory and return a DataFrame.

The data directory is never modified. Jobs that write tables work on copies in a new scratch directory,
so these functions are suited to trying out a job or inspecting its output. Use ``factorloom.plans`` and
``factorloom.streaming`` to run the same jobs on your own tables.

Each module has a companion ``_sql`` module with equivalent DuckDB reference queries for the tests.
"""
