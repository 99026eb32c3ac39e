"""Reference SQL (DuckDB dialect) for co-purchase counts, used as a test oracle."""

from tillroll.operators.dimensions_sql import MODEL_CTES

# Brute-force pair counting: fine as an oracle on test-sized tables.
PRODUCT_PAIRS_SQL = f"""WITH {MODEL_CTES},
basket_items AS (
    SELECT DISTINCT invoice_id, product_id FROM fact
    WHERE is_sale AND regexp_matches(product_id, '^[0-9]')
),
basket_total AS (SELECT COUNT(DISTINCT invoice_id) AS n FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(COUNT(*) AS DOUBLE) / CAST(ANY_VALUE(t.n) AS DOUBLE) AS support
FROM basket_items a
JOIN basket_items b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
CROSS JOIN basket_total t
GROUP BY 1, 2
HAVING COUNT(*) >= 20
"""
