"""lanehouse: Spark jobs that turn landed esports pages and API payloads into a match warehouse.

The package is organised the way a data team runs it:

* ``sources``   – explicit-schema readers for landed inputs and warehouse tables, and the sinks.
* ``functions`` – Column expressions that clean values (text, numbers, times, ids, JSON).
* ``operators`` – reusable relational building blocks (first-per-key, HTML tokenising, links,
  entity resolution, merges).
* ``plans``     – the jobs themselves, each a function of ``(spark, root)`` returning a DataFrame.
* ``streaming`` – Structured Streaming versions of the ingest path.
"""

__version__ = "0.1.0"
