"""Output layers as plain Parquet folders that later runs never overwrite.

Every run of a job writes a folder of its own below the layer's path, ``run=<time>-<id>``.
Spark moves files there only when the whole write has succeeded, so the folder with the
greatest name is the current state of the layer.

A table that is kept up to date batch by batch appends new states of its rows; its readers
take the newest state of each key (:func:`newest_rows`).
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("vitalspark")


@dataclass
class LayerRun:
    """Outcome of one raw -> cleaned -> summary run."""

    subject: str
    raw_rows: int
    cleaned_rows: int
    summary_rows: int
    paths: dict = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return self.summary_rows <= self.cleaned_rows <= self.raw_rows

    def as_dict(self) -> dict:
        return {"subject": self.subject, "raw_rows": self.raw_rows, "cleaned_rows": self.cleaned_rows,
                "summary_rows": self.summary_rows, "ok": self.ok, "paths": self.paths}


def write_layer(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` as the newest run of the layer at ``path`` and return it, read back."""
    started = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{path.rstrip('/')}/run={started}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).options(**options).save(folder)
    reader = df.sparkSession.read.format(fmt).options(**options)
    return (reader if fmt == "parquet" else reader.schema(df.schema)).load(folder)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """The newest run of a Parquet layer."""
    files = spark.read.parquet(path).inputFiles()
    return spark.read.parquet(max(file.rsplit("/", 1)[0] for file in files))


def newest_rows(states: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Of the states appended for each key, the one with the greatest ``version``, without that column."""
    others = [c for c in states.columns if c not in (*keys, version)]
    return (states.groupBy(*keys).agg(F.max_by(F.struct(*others), version).alias("newest"))
            .select(*keys, "newest.*"))


def write_report(spark: SparkSession, report: dict | list, path: str) -> None:
    """Write a small JSON report (one line) as the newest run of the layer at ``path``."""
    text = json.dumps(report, ensure_ascii=False, default=str)
    write_layer(spark.createDataFrame([(text,)], "value string").coalesce(1), path, fmt="text")
    log.info("report %s: %s", path, text)
