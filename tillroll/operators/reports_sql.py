"""Reference SQL (DuckDB dialect) for the report tables, used as a test oracle."""

from tillroll.operators.dimensions_sql import MODEL_CTES
from tillroll.operators.marts_sql import MONTHLY_CTE

REVENUE_TREND_SQL = f"WITH {MODEL_CTES}, {MONTHLY_CTE} SELECT month, revenue FROM monthly_performance"
