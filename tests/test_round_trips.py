"""Round trips and whole-table invariants over the sample tables."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_result
from vitalspark.plans import collection, warehouse
from vitalspark.session import fresh_path
from vitalspark.sources.raw import MEDICAL_COLUMNS
from vitalspark.sources.sinks import export_csv, read_export_back


def test_handoff_csv_round_trip(spark, sf001):
    cleaned = warehouse.medical_layers(spark, sf001)[1]
    # Made-up awkward text for the test: commas, quotes and a line break must survive the file.
    extra = spark.createDataFrame([tuple(['x,"y"\nz' if c == "source" else None for c in MEDICAL_COLUMNS])],
                                  ", ".join(f"{c} string" for c in MEDICAL_COLUMNS))
    extra = extra.select(*[F.col(c).cast(cleaned.schema[c].dataType) for c in MEDICAL_COLUMNS])
    data = cleaned.unionByName(extra)
    path = fresh_path(spark, "tests", "handoff")
    export_csv(data, path, MEDICAL_COLUMNS, null_as="无法确认", bom=True)
    files = [f for f in os.listdir(path.replace("file:", "")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path.replace("file:", ""), files[0]), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_export_back(spark, path, data.schema, null_as="无法确认")
    assert_same(spark_result(back), spark_result(data))


def test_collection_clean_keeps_one_row_per_url_and_title_key(spark, sf001):
    annotated = collection.annotate_articles(spark.read.parquet(os.path.join(sf001, "articles_raw.parquet")))
    kept = annotated.filter(F.col("drop_reason").isNull())
    assert kept.count() == kept.select("url").distinct().count()
    assert kept.count() == kept.select("title_c", "source", "publish_date").distinct().count()
    assert annotated.count() == spark.read.parquet(os.path.join(sf001, "articles_raw.parquet")).count()
