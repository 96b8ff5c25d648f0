"""From raw documents to packed training tokens, in five stages.

Poor texts go, one text of each near-duplicate group stays, secrets are blanked
out, sources are mixed to their weights, and the mix is tokenized.  Every stage
is written as Parquet and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.minhash_dedup import drop_near_duplicates
from vitalspark.llm.mixing import mix_documents
from vitalspark.llm.piece_tokens import MODEL_FILE, encode_texts, read_model, token_count
from vitalspark.llm.quality_rules import keep_good
from vitalspark.llm.secret_scan import labelled_strings, redact, scan_texts, train_weights
from vitalspark.session import fresh_path
from vitalspark.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = scan_texts(docs, train_weights(labelled_strings(docs)), into="_secrets")
    clean = found.withColumn("text", redact(F.col("text"), F.col("_secrets")))
    changed = F.size("_secrets") > 0
    return (clean.withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode_texts(docs, model).select("doc_id", "lang", "source", token_count(F.col("token_ids")).alias("n_tokens"), "token_ids")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", blank_out_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokenized mix."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
