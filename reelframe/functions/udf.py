"""Registering functions that queries call by name.

``register_sql`` names a SQL expression, which Spark compiles into the query
that calls it.  ``register_udf`` is for logic that has no built-in form:
rows cross to a Python worker in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str):
    """Register ``fn`` under ``name`` for SQL; returns the column function for the DataFrame API.

    The argument types must be known (typed columns), as with any Spark UDF.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    spark.udf.register(name, udf)
    return udf


def register_sql(spark: SparkSession, name: str, parameters: str, returns: str, expression: str) -> None:
    """Register a SQL ``expression`` over typed ``parameters`` (``"genres string, tag string"``) under ``name``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {returns} RETURN {expression}")
