"""Reference SQL (DuckDB dialect) for the delivery audits, used as a test oracle."""

DUPLICATE_LINES_REPORT_SQL = """
SELECT source_file, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
       Country, CAST(COUNT(*) AS BIGINT) AS copies
FROM retail_lines
GROUP BY source_file, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
         Country, loaded_at
HAVING COUNT(*) > 1
"""

_PARSED_DATE = (
    "CASE WHEN regexp_full_match(InvoiceDate, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END"
)

ARRIVAL_LAG_PROFILE_SQL = f"""
SELECT table_name, lag_days, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS invoices
FROM (
    SELECT 'retail_lines' AS table_name, InvoiceNo,
           CAST(date_diff('day', CAST({_PARSED_DATE} AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
    FROM retail_lines WHERE {_PARSED_DATE} IS NOT NULL
    UNION ALL
    SELECT 'late_lines', InvoiceNo,
           CAST(date_diff('day', CAST({_PARSED_DATE} AS DATE), CAST(loaded_at AS DATE)) AS INTEGER)
    FROM late_lines WHERE {_PARSED_DATE} IS NOT NULL)
GROUP BY 1, 2
"""

CATALOGUE_ORPHANS_SQL = """
SELECT StockCode AS stock_code, 'unlisted' AS status, CAST(COUNT(*) AS BIGINT) AS lines
FROM retail_lines WHERE StockCode IS NOT NULL
  AND StockCode NOT IN (SELECT StockCode FROM stock_codes)
GROUP BY StockCode
UNION ALL
SELECT StockCode, 'unsold', CAST(0 AS BIGINT) FROM stock_codes
WHERE StockCode NOT IN (SELECT StockCode FROM retail_lines WHERE StockCode IS NOT NULL)
"""
