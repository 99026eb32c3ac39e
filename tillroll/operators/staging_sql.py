"""Reference SQL (DuckDB dialect) for the staging steps, used as a test oracle.

Each constant states over the raw ``retail_lines`` table what the matching
staging transform returns, independently of the Spark code.
"""

from tillroll.functions.text import UNICODE_WHITESPACE

# The trim set of strip_unicode, spelled as chr() calls.
_WS = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

# Lenient parsing of the four typed source columns.
_QUANTITY = "TRY_CAST(Quantity AS DECIMAL(18,3))"
_INVOICE_DATE = (
    "CASE WHEN regexp_full_match(InvoiceDate, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END"
)
_UNIT_PRICE = "TRY_CAST(UnitPrice AS DECIMAL(18,4))"
_CUSTOMER_ID = (
    "CASE WHEN TRY_CAST(CustomerID AS DECIMAL(38,10)) = floor(TRY_CAST(CustomerID AS DECIMAL(38,10))) "
    "THEN TRY_CAST(TRY_CAST(CustomerID AS DECIMAL(38,10)) AS BIGINT) END"
)

# Lines after parsing and trimming, before classification.
TYPED_LINES_SQL = f"""
SELECT
    CAST(InvoiceNo AS VARCHAR) AS invoice_id,
    CAST(StockCode AS VARCHAR) AS product_id,
    trim(Description, {_WS}) AS description,
    {_QUANTITY} AS quantity,
    {_INVOICE_DATE} AS invoice_date,
    {_UNIT_PRICE} AS unit_price,
    {_CUSTOMER_ID} AS customer_id,
    trim(Country, {_WS}) AS country,
    source_file,
    loaded_at
FROM retail_lines
"""

FLAGGED_LINES_SQL = f"""
SELECT *,
    coalesce(quantity > 0 AND unit_price > 0, false) AND NOT is_cancelled AS is_sale,
    coalesce(quantity < 0, false) OR is_cancelled AS is_return
FROM (SELECT *, coalesce(starts_with(invoice_id, 'C'), false) AS is_cancelled FROM ({TYPED_LINES_SQL}))
"""

# The full staging table: one row per source row.
STAGE_TRANSACTIONS_SQL = f"""
SELECT invoice_id, product_id, description, quantity, invoice_date, unit_price, customer_id,
       country, source_file, loaded_at, is_cancelled, is_sale, is_return, line_value,
       CAST(CASE WHEN is_sale THEN line_value ELSE 0 END AS DECIMAL(37,7)) AS sales_revenue,
       CAST(CASE WHEN is_return THEN (CASE WHEN line_value < 0 THEN -line_value
                                           WHEN line_value >= 0 THEN 0 END)
                 ELSE 0 END AS DECIMAL(37,7)) AS return_value
FROM (SELECT *, CAST(quantity * unit_price AS DECIMAL(37,7)) AS line_value FROM ({FLAGGED_LINES_SQL}))
"""

COERCE_TYPES_SQL = f"""
SELECT CAST(InvoiceNo AS VARCHAR) AS invoice_id, CAST(StockCode AS VARCHAR) AS product_id,
       Description AS description, {_QUANTITY} AS quantity, {_INVOICE_DATE} AS invoice_date,
       {_UNIT_PRICE} AS unit_price, {_CUSTOMER_ID} AS customer_id, Country AS country
FROM retail_lines
"""

STRIP_TEXT_SQL = f"""
SELECT invoice_id, product_id, description, country FROM ({TYPED_LINES_SQL})
"""

CLASSIFY_LINES_SQL = f"""
SELECT invoice_id, quantity, unit_price, is_cancelled, is_sale, is_return FROM ({FLAGGED_LINES_SQL})
"""

LINE_MEASURES_SQL = f"""
SELECT invoice_id, quantity, unit_price, line_value, sales_revenue, return_value
FROM ({STAGE_TRANSACTIONS_SQL})
"""

NORMALIZE_HEADERS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
       CASE snake WHEN 'invoice_no' THEN 'invoice_id' WHEN 'stock_code' THEN 'product_id' ELSE snake END
           AS clean_name
FROM (
    SELECT ordinal_position, column_name,
           replace(lower(regexp_replace(regexp_replace(column_name, '([A-Z]+)([A-Z][a-z])', '\\1_\\2', 'g'),
                                        '([a-z0-9])([A-Z])', '\\1_\\2', 'g')), ' ', '_') AS snake
    FROM information_schema.columns WHERE table_name = 'retail_lines'
)
"""
