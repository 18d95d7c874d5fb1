"""Ready-to-run queries: each takes a session and a source folder and returns a DataFrame.

Queries that write a table use a new scratch warehouse and return the table as read back from it.

Where plain SQL can express the result, a query has a matching ``..._SQL`` constant. This reference
SQL runs on DuckDB over the source tables and is written for clarity rather than speed. The tests
compare the query's output against it.
"""
