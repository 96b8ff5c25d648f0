"""Raw-layer (ODS) tables: every column is text exactly as collected.

The declared schemas below define the raw layer.  Reading with a
declared schema (never inference) keeps a sentinel such as ``无法确认`` in a
numeric column from silently turning the column into a different type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitalspark.tables import table_path

# Column order of each raw table.
MEDICAL_COLUMNS = [
    "record_id", "year", "province_code", "province",
    "medical_health_institutions", "hospitals", "primary_healthcare_institutions",
    "specialized_public_health_institutions", "medical_health_beds", "hospital_beds",
    "primary_healthcare_beds", "health_technicians", "licensed_assistant_physicians",
    "registered_nurses", "permanent_population",
    "beds_per_1000_people", "physicians_per_1000_people", "nurses_per_1000_people",
    "institutions_per_10000_people", "hospital_beds_share", "primary_institution_share",
    "source", "update_date",
]
MEDICAL_COUNTS = MEDICAL_COLUMNS[4:15]
MEDICAL_RATES = MEDICAL_COLUMNS[15:21]
INDICATOR_COLUMNS = ["year", "category", "indicator_name", "indicator_value", "unit", "source_url", "retrieved_date"]
PRODUCT_COLUMNS = ["industry_id", "industry_type", "product_name", "category", "registrant_region",
                   "approval_date", "status", "source", "source_url"]
WEATHER_COLUMNS = ["record_date", "region", "temperature", "humidity", "precipitation", "wind_speed", "source"]
CONTENT_COLUMNS = ["content_id", "content_type", "title", "category", "publish_date", "source", "source_url", "status"]
COLLECTED_CONTENT_COLUMNS = ["content_id", "title", "content_type", "category", "publish_date", "source",
                             "source_url", "summary", "content", "status", "security_level", "data_source"]

RAW_TABLES = {
    "medical_raw": MEDICAL_COLUMNS,
    "indicator_raw": INDICATOR_COLUMNS,
    "product_raw": PRODUCT_COLUMNS,
    "weather_raw": WEATHER_COLUMNS,
    "articles_raw": COLLECTED_CONTENT_COLUMNS,
}

# Typed columns that the crawler adds behind the collected ones.
STAMP_COLUMNS = {"articles_raw": ["crawl_seq", "fetched_at"]}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_raw_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a raw Parquet table with its declared all-text schema (only the declared columns)."""
    declared = columns or RAW_TABLES[name]
    return spark.read.schema(text_schema(declared)).parquet(table_path(tables_dir, name))


def read_raw_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                 multiline: bool = False) -> DataFrame:
    """UTF-8 CSV with a header; every column text.  Empty fields read as NULL."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if columns:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def read_inferred_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                      missing_ok: bool = False) -> DataFrame:
    """CSV with inferred types (opt-in).  With ``missing_ok`` an absent path gives an empty
    table of ``schema`` instead of an error."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)
    except AnalysisException:
        if missing_ok and schema is not None:
            return spark.createDataFrame([], schema)
        raise


def register_raw_tables(spark: SparkSession, tables_dir: str, database: str = "ods",
                        location: str | None = None) -> list[tuple[str, int]]:
    """Create the raw-layer database and one table per raw table over its data, all columns
    text, only when absent; return (table, rows) per table.  Where the crawler stamped rows
    with typed columns, the table is a view that casts them."""
    db_clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{db_clause}")
    out = []
    for name, cols in RAW_TABLES.items():
        path = table_path(tables_dir, name)
        if name in STAMP_COLUMNS:
            texts = ", ".join(f"CAST(`{c}` AS STRING) AS `{c}`" for c in [*cols, *STAMP_COLUMNS[name]])
            spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT {texts} FROM parquet.`{path}`")
        else:
            ddl = ", ".join(f"`{c}` STRING" for c in cols)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet OPTIONS (path '{path}')")
        out.append((name, spark.table(f"{database}.{name}").count()))
    return out


def read_json_snapshots(spark: SparkSession, path: str, schema: str | T.StructType, root: str | None = None) -> DataFrame:
    """Saved API or table snapshots (one JSON document per file) read with a declared schema;
    with ``root`` the record array under that field is expanded to one row per record, keeping
    the file and the record's position."""
    from pyspark.sql import functions as F

    df = spark.read.schema(schema).option("multiLine", True).json(path).withColumn("_file", F.col("_metadata.file_path"))
    if root is None:
        return df
    return df.select("_file", F.posexplode(F.col(root)).alias("_position", "record")).select("_file", "_position", "record.*")

