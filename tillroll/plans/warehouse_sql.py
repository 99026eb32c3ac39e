"""Reference SQL (DuckDB dialect) for the published outputs, used as a test oracle."""

from tillroll.operators.marts_sql import KPI_SUMMARY_SQL, MONTHLY_PERFORMANCE_SQL

# A saved and reloaded mart equals the mart computed directly.
LOAD_MART_SQL = MONTHLY_PERFORMANCE_SQL

# The KPI part of the metrics document (the map of checks is data_quality).
METRICS_KPIS_SQL = KPI_SUMMARY_SQL
