"""Access review over a grants table (principal, action, table_name); nothing is granted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SELECT = "SELECT"


def select_principals(grants: DataFrame, table_name: str) -> DataFrame:
    """Distinct principals holding exactly the SELECT action (case-sensitive) on a table, sorted.

    ``position`` numbers them in ascending binary text order. The distinct set is
    computed in parallel; only the final numbering orders it.
    """
    p = (grants.where((F.col("action") == SELECT) & (F.col("table_name") == table_name) & F.col("principal").isNotNull())
         .select("principal").distinct())
    return p.select("principal", F.row_number().over(Window.orderBy("principal")).cast("int").alias("position"))


def missing_grants(grants: DataFrame, requests: DataFrame) -> DataFrame:
    """For each requested (principal, table_name): whether a SELECT grant already exists."""
    held = (grants.where(F.col("action") == SELECT).select("principal", "table_name").distinct()
            .withColumn("_held", F.lit(True)))
    return requests.select("principal", "table_name").join(held, ["principal", "table_name"], "left").select(
        "principal", "table_name", F.coalesce("_held", F.lit(False)).alias("has_select"))
