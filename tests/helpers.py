"""Builders for small hand-made invoice-line inputs."""

from __future__ import annotations

import datetime as dt

from tillroll.plans.model import LineModel
from tillroll.schemas import SOURCE_LINE_SCHEMA

LOADED = dt.datetime(2024, 5, 1, 3, 0, 0)


def source(spark, rows, file="exports/test.csv", loaded=LOADED):
    """Rows of the eight text columns -> a source frame with file and load time."""
    full = [tuple(r) + (file, loaded) for r in rows]
    return spark.createDataFrame(full, SOURCE_LINE_SCHEMA)


def model(spark, rows) -> LineModel:
    return LineModel(source(spark, rows))
