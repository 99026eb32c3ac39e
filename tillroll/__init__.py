"""tillroll: retail invoice-line analytics on Apache Spark.

Cleans raw invoice lines, separates sales from returns and cancellations,
builds a star schema (four dimensions and a line-grain fact), computes
commercial marts (KPIs, monthly, market and product performance, RFM
segments, cohort retention), reconciles data quality, and writes the
results as Parquet, CSV and JSON.  Every step is a DataFrame transform, so
Catalyst plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
