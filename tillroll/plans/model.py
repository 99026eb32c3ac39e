"""The lazily composed line model shared by every named query.

``LineModel`` wires the source scan through staging, dimensions and the
fact, building each piece on first use.  Nothing runs until an action, so a
query that needs only the fact never computes the customer dimension, and
Catalyst prunes every column the query does not read down to the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cohorts, dimensions, fact, marts, rfm
from tillroll.operators.staging import normalize_headers, stage_transactions
from tillroll.sources.lines import read_catalogue, read_transactions, table_path


class LineModel:
    """Staging, star schema and marts over one set of invoice-line files."""

    def __init__(self, source: DataFrame, **built: DataFrame):
        """``built`` seeds layers that already exist (e.g. read back from a
        written table) so they are not recomputed from the source."""
        self.source = source
        for name, df in built.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown model layer: {name}")
            self.__dict__[name] = df

    def seed(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one layer with an already built frame and return it."""
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise ValueError(f"unknown model layer: {name}")
        self.__dict__[name] = df
        return df

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, table: str = "retail_lines") -> "LineModel":
        return cls(read_transactions(spark, table_path(tables_dir, table)))

    @cached_property
    def normalized(self) -> DataFrame:
        return normalize_headers(self.source)

    @cached_property
    def staged(self) -> DataFrame:
        return stage_transactions(self.source)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.staged)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.staged)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.staged)

    @cached_property
    def dim_country(self) -> DataFrame:
        return dimensions.dim_country(self.staged)

    @cached_property
    def fact(self) -> DataFrame:
        """Fact lines without line ids, country by name: what the marts read."""
        return fact.fact_lines(self.staged)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return fact.fact_transactions(self.staged, self.dim_country)

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return marts.kpi_summary(self.fact)

    @cached_property
    def monthly_performance(self) -> DataFrame:
        return marts.monthly_performance(self.fact)

    @cached_property
    def country_performance(self) -> DataFrame:
        return marts.country_performance(self.fact)

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.fact, self.dim_product)

    @cached_property
    def rfm_metrics(self) -> DataFrame:
        return rfm.rfm_metrics(self.fact)

    @cached_property
    def rfm_scores(self) -> DataFrame:
        return rfm.rfm_scores(self.rfm_metrics)

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return rfm.rfm_segments(self.rfm_scores)

    @cached_property
    def customer_cohorts(self) -> DataFrame:
        return cohorts.customer_cohorts(self.fact)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return cohorts.cohort_retention(self.customer_cohorts)


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalogue(spark, table_path(tables_dir, "stock_codes"))
