"""Reference SQL (DuckDB dialect) for the marts, RFM and cohorts, as a test oracle."""

from tillroll.operators.dimensions_sql import MODEL_CTES


def _ratio(num: str, den: str, places: int) -> str:
    """num / den (not negative) rounded half up, in whole numbers of ten-millionths."""
    top, bottom = (f"CAST(round(CAST({x} AS DOUBLE) * 10000000) AS HUGEINT)" for x in (num, den))
    scale = 10**places
    return f"(CAST((2 * {top} * {scale} + {bottom}) // NULLIF(2 * {bottom}, 0) AS DOUBLE) / {scale})"


KPI_SUMMARY_SQL = f"""
WITH {MODEL_CTES}
SELECT CAST(ROUND(SUM(sales_revenue) FILTER (WHERE is_sale), 2) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT invoice_id) FILTER (WHERE is_sale) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT customer_id) FILTER (WHERE is_sale) AS BIGINT) AS customers,
       {_ratio("SUM(sales_revenue) FILTER (WHERE is_sale)", "COUNT(DISTINCT invoice_id) FILTER (WHERE is_sale)", 2)}
           AS average_order_value,
       CAST(ROUND(SUM(quantity) FILTER (WHERE is_sale), 0) AS BIGINT) AS units_sold,
       CAST(ROUND(SUM(return_value) FILTER (WHERE is_return), 2) AS DOUBLE) AS return_value,
       {_ratio("SUM(return_value) FILTER (WHERE is_return)", "SUM(sales_revenue) FILTER (WHERE is_sale)", 4)}
           AS return_value_rate,
       MIN(CAST(invoice_date AS DATE)) FILTER (WHERE is_sale) AS start_date,
       MAX(CAST(invoice_date AS DATE)) FILTER (WHERE is_sale) AS end_date
FROM fact
"""

MONTHLY_CTE = f"""monthly_performance AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           CAST(ROUND(SUM(sales_revenue), 2) AS DOUBLE) AS revenue,
           CAST(COUNT(DISTINCT invoice_id) AS BIGINT) AS orders,
           CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers,
           CAST(ROUND(SUM(quantity), 0) AS BIGINT) AS units_sold,
           {_ratio("SUM(sales_revenue)", "COUNT(DISTINCT invoice_id)", 2)} AS average_order_value
    FROM fact WHERE is_sale GROUP BY 1
)"""

MONTHLY_PERFORMANCE_SQL = f"WITH {MODEL_CTES}, {MONTHLY_CTE} SELECT * FROM monthly_performance"
