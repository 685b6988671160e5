"""Column expressions that clean and normalise scraped values.

Everything here is a built-in Spark expression, so the jobs that use it stay inside
whole-stage code generation; there is no Python evaluation per row.
"""
