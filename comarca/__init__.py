"""comarca: Spark jobs that clean and combine a region's municipal data exports.

Three raw inputs are read as they arrive: contact-center funnel answers, an income
export by area and year, and quarterly crime reports by municipality. The package
cleans them with Spark built-in expressions, aggregates them exactly (distinct
counts, interpolated medians) and joins them into one table per municipality and
year. Every job is a DataFrame plan; nothing is gathered on the driver except
bounded metadata such as report headers, answer names and single scalars.

Layout:

* ``functions``  column expressions (missing tokens, Unicode trimming, parsers).
* ``sources``    readers for the raw tables and for delimited/report files.
* ``operators``  reusable DataFrame operators (dedupe, exact median, pivots,
                 quarantine, profiles, statistics).
* ``plans``      the pipelines built from them (income, contact, crime, joins).
* ``streaming``  Structured Streaming versions of the contact jobs.
* ``jobs``       one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
