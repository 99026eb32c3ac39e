"""Reference SQL (DuckDB dialect) for the data-quality checks, as a test oracle."""

from tillroll.operators.dimensions_sql import MODEL_CTES

_SOURCE_CHECKS = """
SELECT 'missing_customer_rows' AS check_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) AS check_value FROM staged
UNION ALL SELECT 'missing_description_rows', CAST(COUNT(*) FILTER (WHERE description IS NULL) AS DOUBLE) FROM staged
UNION ALL SELECT 'zero_or_negative_price_rows', CAST(COUNT(*) FILTER (WHERE unit_price <= 0) AS DOUBLE) FROM staged
UNION ALL SELECT 'cancelled_invoice_rows', CAST(COUNT(*) FILTER (WHERE is_cancelled) AS DOUBLE) FROM staged
"""

_ROW_COUNTS = """
SELECT 'source_rows' AS check_name, CAST(COUNT(*) AS DOUBLE) AS check_value FROM staged
UNION ALL SELECT 'modeled_fact_rows', CAST(COUNT(*) AS DOUBLE) FROM fact
"""

SOURCE_PROFILE_SQL = f"WITH {MODEL_CTES} {_SOURCE_CHECKS}"
ROW_RECONCILIATION_SQL = f"WITH {MODEL_CTES} {_ROW_COUNTS}"
