"""turnstile: workforce turnover analytics on Spark.

The package reads a retailer's HR star schema (nine Parquet or CSV
extracts), settles late and restated monthly deliveries, and builds the
turnover reports, risk scores, model features, prompts and report cards a
people-analytics team publishes. Every operator takes and returns Spark
DataFrames, so the work runs where the data lives.

Layout:

* ``sources``   - reading, typing, checking and writing the star tables
* ``functions`` - column expressions shared by many operators
* ``operators`` - joins, history building, reports, features, model, briefs
* ``plans``     - end-to-end jobs that write published tables
* ``streaming`` - incremental and streaming maintenance of the settled fact
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
