"""Reference SQL (DuckDB dialect) for the analyses, used as a test oracle."""

from tillroll.operators.dimensions_sql import MODEL_CTES
from tillroll.operators.marts_sql import MONTHLY_CTE, _ratio

_W = f"WITH {MODEL_CTES}, {MONTHLY_CTE}"

REVENUE_GROWTH_SQL = f"""{_W}
SELECT month, revenue, orders, average_order_value,
       round((revenue / NULLIF(lag(revenue) OVER (ORDER BY month), 0) - 1) * 10000.0) / 10000.0 AS revenue_mom
FROM monthly_performance
"""

PEAK_MONTHS_SQL = f"""{_W}
SELECT * FROM monthly_performance ORDER BY revenue DESC, month ASC LIMIT 4
"""

INVOICE_SUMMARY_SQL = f"""{_W}
SELECT invoice_id, MIN(invoice_date) AS invoice_date, MIN(customer_id) AS customer_id,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(ROUND(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(ROUND(coalesce(SUM(sales_revenue), 0), 2) AS DOUBLE) AS sales_revenue,
       CAST(ROUND(coalesce(SUM(return_value), 0), 2) AS DOUBLE) AS return_value,
       bool_or(is_cancelled) AS is_cancelled
FROM fact GROUP BY invoice_id
"""

PURCHASE_GAPS_SQL = f"""{_W}
SELECT customer_id, purchase_day, previous_day,
       CAST(date_diff('day', previous_day, purchase_day) AS BIGINT) AS gap_days
FROM (SELECT customer_id, purchase_day,
             lag(purchase_day) OVER (PARTITION BY customer_id ORDER BY purchase_day) AS previous_day
      FROM (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS purchase_day
            FROM fact WHERE is_sale AND customer_id IS NOT NULL))
WHERE previous_day IS NOT NULL
"""

PRODUCT_RETURN_RATES_SQL = f"""{_W}
SELECT f.product_id,
       CAST(ROUND(SUM(f.sales_revenue), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(coalesce(SUM(f.return_value) FILTER (WHERE f.is_return), 0), 2) AS DOUBLE) AS return_value,
       CAST(COUNT(*) FILTER (WHERE f.is_return) AS BIGINT) AS return_lines,
       {_ratio("coalesce(SUM(f.return_value) FILTER (WHERE f.is_return), 0)", "SUM(f.sales_revenue)", 4)}
           AS return_rate
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
WHERE p.product_type = 'Merchandise' AND (f.is_sale OR f.is_return)
GROUP BY f.product_id
"""

COUNTRY_MONTH_PERFORMANCE_SQL = f"""{_W}
SELECT f.country, CAST(date_trunc('month', f.invoice_date) AS DATE) AS month,
       CAST(ROUND(SUM(f.sales_revenue), 2) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT f.invoice_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS customers,
       {_ratio("SUM(f.sales_revenue)", "COUNT(DISTINCT f.invoice_id)", 2)} AS average_order_value
FROM (SELECT * FROM fact WHERE country IS NOT NULL) f
WHERE f.is_sale GROUP BY 1, 2
"""

PRODUCT_MONTH_PERFORMANCE_SQL = f"""{_W}
SELECT f.product_id, CAST(date_trunc('month', f.invoice_date) AS DATE) AS month,
       CAST(ROUND(SUM(f.quantity), 0) AS BIGINT) AS units_sold,
       CAST(ROUND(SUM(f.sales_revenue), 2) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT f.invoice_id) AS BIGINT) AS orders
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.is_sale AND p.product_type = 'Merchandise' GROUP BY 1, 2
"""

MONTHLY_RETURNS_SQL = f"""{_W}
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(COUNT(*) FILTER (WHERE is_return) AS BIGINT) AS return_lines,
       CAST(COUNT(DISTINCT invoice_id) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled_invoices,
       CAST(ROUND(SUM(return_value) FILTER (WHERE is_return), 2) AS DOUBLE) AS return_value,
       CAST(ROUND(coalesce(SUM(sales_revenue) FILTER (WHERE is_sale), 0), 2) AS DOUBLE) AS revenue,
       {_ratio("SUM(return_value) FILTER (WHERE is_return)", "coalesce(SUM(sales_revenue) FILTER (WHERE is_sale), 0)", 4)}
           AS return_value_rate
FROM fact WHERE is_sale OR is_return GROUP BY 1
"""

BASKET_SIZE_PROFILE_SQL = f"""{_W},
per_invoice AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           f.market_type, f.invoice_id, COUNT(*) AS n_lines, COUNT(DISTINCT f.product_id) AS n_products,
           SUM(f.quantity) AS units, SUM(f.sales_revenue) AS invoice_value
    FROM fact f
    WHERE f.is_sale GROUP BY 1, 2, 3
)
SELECT month, market_type, CAST(COUNT(*) AS BIGINT) AS invoices,
       {_ratio("SUM(n_lines)", "COUNT(*)", 2)} AS lines_per_invoice,
       {_ratio("SUM(n_products)", "COUNT(*)", 2)} AS products_per_invoice,
       {_ratio("SUM(invoice_value)", "COUNT(*)", 2)} AS value_per_invoice,
       CAST(COUNT(*) FILTER (WHERE units >= 1000) AS BIGINT) AS bulk_invoices
FROM per_invoice GROUP BY 1, 2
"""

PRICE_DEVIATION_REPORT_SQL = f"""{_W}
SELECT c.product_id, c.month, c.lines, c.median_price, k.list_price,
       round((c.median_price / k.list_price - 1) * 10000.0) / 10000.0 AS deviation
FROM (SELECT product_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
             CAST(COUNT(*) AS BIGINT) AS lines, CAST(median(CAST(unit_price AS DOUBLE)) AS DOUBLE) AS median_price
      FROM fact WHERE is_sale AND regexp_matches(product_id, '^[0-9]') GROUP BY 1, 2) c
JOIN (SELECT StockCode AS product_id, list_price FROM stock_codes WHERE list_price > 0) k
  ON c.product_id = k.product_id
"""
