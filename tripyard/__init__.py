"""tripyard: a Spark-native warehouse for taxi trip records.

It types and audits raw landing CSV, stages typed trips as Parquet, builds a
star schema (a date and a minute dimension, three code lists and an
append-only trip fact), checks data quality, and serves reports and paged
trip listings.  Every step is a DataFrame function that runs on Spark's
built-in expressions, so Catalyst can push filters to the scan, prune
columns and plan the joins.
"""

__version__ = "0.1.0"
