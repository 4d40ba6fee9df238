"""Caller-supplied SQL over named tables.

``sql_over`` binds DataFrames to names for one statement only (Spark's ``{name}``
placeholders), so nothing is left registered in the session; ``sql_over_view``
registers a temporary view for callers whose SQL names the table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Runs ``text`` with each ``{name}`` placeholder bound to the DataFrame ``tables[name]``."""
    return spark.sql(text, **tables)


def sql_over_view(spark: SparkSession, text: str, table: DataFrame, view: str) -> DataFrame:
    """Registers ``table`` as the temporary view ``view`` and runs ``text`` over it."""
    table.createOrReplaceTempView(view)
    return spark.sql(text)
