"""Reference SQL (DuckDB dialect) for the incremental load, used as a test oracle.

The loaded data is every retail_lines row plus the late_lines rows of files
whose name retail_lines does not already hold (a re-sent file is skipped).
"""

from tillroll.operators.dimensions_sql import MODEL_CTES
from tillroll.operators.marts_sql import KPI_SUMMARY_SQL, MONTHLY_CTE
from tillroll.operators.staging_sql import STAGE_TRANSACTIONS_SQL

KEPT_LINES_SQL = """(
    SELECT * FROM retail_lines
    UNION ALL
    SELECT * FROM late_lines WHERE source_file NOT IN (SELECT source_file FROM retail_lines)
) AS kept_lines"""

_MERGED_CTES = MODEL_CTES.replace("FROM retail_lines\n", f"FROM {KEPT_LINES_SQL}\n")

MERGED_STAGE_TRANSACTIONS_SQL = STAGE_TRANSACTIONS_SQL.replace("FROM retail_lines\n", f"FROM {KEPT_LINES_SQL}\n")

INCREMENTAL_LATE_LOAD_SQL = f"WITH {_MERGED_CTES}, {MONTHLY_CTE} SELECT * FROM monthly_performance"

MERGED_KPI_SUMMARY_SQL = KPI_SUMMARY_SQL.replace(
    KPI_SUMMARY_SQL[KPI_SUMMARY_SQL.index("WITH ") : KPI_SUMMARY_SQL.index("SELECT CAST(ROUND")],
    f"WITH {_MERGED_CTES}\n",
)

MERGED_FILE_QUALITY_SQL = f"""
SELECT source_file, MIN(loaded_at) AS loaded_at, CAST(COUNT(*) AS BIGINT) AS source_rows,
       CAST(COUNT(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL) AS BIGINT)
           AS modeled_fact_rows,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customer_rows,
       CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS missing_description_rows,
       CAST(COUNT(*) FILTER (WHERE unit_price <= 0) AS BIGINT) AS zero_or_negative_price_rows,
       CAST(COUNT(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled_invoice_rows
FROM ({MERGED_STAGE_TRANSACTIONS_SQL})
GROUP BY source_file
"""
