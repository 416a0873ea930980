"""Movie catalogue and monitoring analytics on Apache Spark.

The package is layered; each layer depends only on those listed before it:

- ``functions``: column expressions.
- ``sources``: readers and writers for tables, CSV deliveries and databases.
- ``operators``: reusable DataFrame transformations.
- ``plans``: user-facing queries and batch jobs.
- ``streaming``: streaming jobs.
"""

__version__ = "0.1.0"
