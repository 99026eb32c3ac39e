"""Reference SQL (DuckDB dialect) for matches, versions and movements over time, as a test oracle."""

from tillroll.operators.dimensions_sql import FACT_CTE, MODEL_CTES, STAGED_CTE
from tillroll.operators.staging_sql import STAGE_TRANSACTIONS_SQL

RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH {STAGED_CTE}, {FACT_CTE},
sales AS (
    SELECT customer_id, product_id, invoice_date AS sale_date, MAX(invoice_id) AS sale_invoice_id
    FROM fact WHERE is_sale GROUP BY ALL
)
SELECT r.invoice_id, r.invoice_date, r.customer_id, r.product_id, r.quantity, r.return_value,
       s.sale_invoice_id, s.sale_date,
       CAST(date_diff('day', CAST(s.sale_date AS DATE), CAST(r.invoice_date AS DATE)) AS BIGINT) AS days_to_return
FROM (SELECT * FROM fact WHERE is_return AND customer_id IS NOT NULL AND product_id IS NOT NULL) r
ASOF LEFT JOIN sales s
  ON r.customer_id = s.customer_id AND r.product_id = s.product_id AND r.invoice_date > s.sale_date
"""

_KEPT = """FROM (
    SELECT * FROM retail_lines
    UNION ALL
    SELECT * FROM late_lines WHERE source_file NOT IN (SELECT source_file FROM retail_lines))
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH staged AS ({STAGE_TRANSACTIONS_SQL.replace("FROM retail_lines", _KEPT)}),
sales AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, invoice_id, loaded_at, sales_revenue
    FROM staged WHERE is_sale AND invoice_id IS NOT NULL AND invoice_date IS NOT NULL
),
dates AS (
    SELECT month, CAST(unnest(generate_series(month + INTERVAL 1 MONTH,
           (SELECT date_trunc('month', MAX(loaded_at)) + INTERVAL 1 MONTH FROM staged), INTERVAL 1 MONTH)) AS DATE) AS as_of
    FROM (SELECT DISTINCT month FROM sales)
),
known AS (
    SELECT d.month, d.as_of, ROUND(SUM(s.sales_revenue), 2) AS revenue, COUNT(DISTINCT s.invoice_id) AS orders
    FROM dates d JOIN sales s ON s.month = d.month AND s.loaded_at < d.as_of GROUP BY ALL
)
SELECT month, as_of, CAST(revenue AS DOUBLE) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(revenue - lag(revenue) OVER (PARTITION BY month ORDER BY as_of) AS DOUBLE) AS revenue_change
FROM known
"""

PRODUCT_HISTORY_SQL = f"""
WITH {STAGED_CTE},
days AS (
    SELECT product_id, CAST(invoice_date AS DATE) AS day, description
    FROM staged WHERE is_sale AND product_id IS NOT NULL AND invoice_date IS NOT NULL AND description <> ''
    GROUP BY product_id, day, description
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY COUNT(*) DESC, description DESC) = 1
),
changes AS (
    SELECT * FROM days
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY product_id ORDER BY day)
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS version, description AS product_description,
       day AS valid_from, lead(day) OVER w - 1 AS valid_to
FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY day)
"""

SEGMENT_MIGRATION_SQL = f"""
WITH {STAGED_CTE}, {FACT_CTE},
months AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, dense_rank() OVER (ORDER BY month) AS month_no,
           MAX(CAST(invoice_date AS DATE)) + 1 AS snapshot
    FROM fact GROUP BY month
),
measures AS (
    SELECT m.month, m.month_no, f.customer_id, m.snapshot - MAX(CAST(f.invoice_date AS DATE)) AS recency,
           COUNT(DISTINCT f.invoice_id) AS frequency, ROUND(SUM(f.sales_revenue), 2) AS value
    FROM months m JOIN fact f ON f.invoice_date < m.month + INTERVAL 1 MONTH
    WHERE f.is_sale AND f.customer_id IS NOT NULL GROUP BY m.month, m.month_no, m.snapshot, f.customer_id
),
scores AS (
    SELECT month, month_no, customer_id,
           6 - ntile(5) OVER (PARTITION BY month ORDER BY recency, customer_id) AS r,
           ntile(5) OVER (PARTITION BY month ORDER BY frequency, customer_id) AS f,
           ntile(5) OVER (PARTITION BY month ORDER BY value, customer_id) AS m
    FROM measures
),
segments AS (
    SELECT month, month_no, customer_id,
           CASE WHEN least(r, f, m) >= 4 THEN 'Champions' WHEN least(r, f) >= 3 THEN 'Loyal'
                WHEN r >= 4 AND f <= 2 THEN 'Promising' WHEN r <= 2 AND f >= 3 THEN 'At Risk'
                WHEN r = 1 AND f <= 2 THEN 'Hibernating' ELSE 'Needs Attention' END AS segment
    FROM scores
)
SELECT t.month, coalesce(b.segment, 'New') AS from_segment, t.segment AS to_segment, CAST(COUNT(*) AS BIGINT) AS customers
FROM segments t LEFT JOIN segments b ON b.customer_id = t.customer_id AND b.month_no = t.month_no - 1
GROUP BY ALL
"""

PRODUCT_REPEAT_DEMAND_SQL = f"""
WITH {MODEL_CTES},
bought AS (
    SELECT f.product_id, f.customer_id, CAST(f.invoice_date AS DATE) AS day, f.sales_revenue,
           MIN(day) OVER (PARTITION BY f.product_id, f.customer_id) AS first_day
    FROM fact f JOIN dim_product p USING (product_id)
    WHERE f.is_sale AND f.customer_id IS NOT NULL AND p.product_type = 'Merchandise'
)
SELECT product_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(COUNT(DISTINCT customer_id) FILTER (WHERE day > first_day) AS BIGINT) AS repeat_buyers,
       CAST((20000 * COUNT(DISTINCT customer_id) FILTER (WHERE day > first_day) + COUNT(DISTINCT customer_id))
            // (2 * COUNT(DISTINCT customer_id)) AS DOUBLE) / 10000 AS repeat_rate,
       CAST(ROUND(coalesce(SUM(sales_revenue) FILTER (WHERE day > first_day), 0), 2) AS DOUBLE) AS repeat_revenue
FROM bought GROUP BY product_id
"""
