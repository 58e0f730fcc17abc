"""tickbars: bid/ask quote ingestion, OHLC bars and data-quality audits on Spark.

Every operator is a DataFrame-to-DataFrame function; jobs under ``tickbars.plans``
wire them to Parquet tables. Prices are exact ``decimal(18,8)`` values and all
times are UTC instants.
"""

__version__ = "0.1.0"
