"""sensorlake: a PySpark engine for farm sensor time series.

Raw Parquet batches land in a folder.  The library audits them into an
ingestion ledger, cleans and calibrates the readings of each landed file,
adds daily and rolling means, stores the result partitioned by local date and
source file, and reports data quality and hourly coverage gaps.  Every step
is a DataFrame -> DataFrame function so that Spark plans the whole job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
