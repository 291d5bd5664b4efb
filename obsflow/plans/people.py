"""The people list of the typed examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.sources.tables import read_table

PROJECT_COLUMNS_SQL = "SELECT grade FROM people"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the grade column of the people list, nulls kept."""
    return read_table(spark, tables_dir, "people").select("grade")
