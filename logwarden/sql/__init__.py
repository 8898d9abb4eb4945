"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the tests.

Each ``.sql`` file is a named fragment; ``reference_sql(name)`` assembles a
complete statement for one job over views named after the input tables.
"""
