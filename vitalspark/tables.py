"""Loading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows at ``path``; None only if nothing has been written there.  Any other
    failure is raised, so a passing storage error never looks like an empty table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def load(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` prunes the scan to what the job needs."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
