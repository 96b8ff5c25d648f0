"""Whole collection jobs: the article cleaning run, the registry harmonisation run, their
quality reports, raw-table registration and the article type classifier."""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions import classify as C
from vitalspark.functions.classify import category_label, inferred_content_type
from vitalspark.functions.dates import extract_date
from vitalspark.functions.text import clean_text, clean_title, has_text, nfkc, truncate
from vitalspark.functions.urls import is_http_url, url_host, without_fragment
from vitalspark.operators.dedup import dense_rank_ids
from vitalspark.operators.profile import value_distribution
from vitalspark.plans import registry as R
from vitalspark.plans.articles import TYPES, display_order
from vitalspark.plans.layers import write_layer
from vitalspark.session import cut_lineage, fresh_path, job_path
from vitalspark.sources.raw import COLLECTED_CONTENT_COLUMNS
from vitalspark.sources.raw import register_raw_tables as register
from vitalspark.tables import load


def register_raw_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Create the raw-layer tables (all text) over their data if absent; rows per table.  By
    default each source folder gets its own raw database, named after its whole path."""
    database = database or "ods_" + hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    rows = register(spark, tables_dir, database, location=job_path(spark, "catalog_db", f"{database}.db"))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# --------------------------------------------------------------------------- article collection


def annotate_articles(raw: DataFrame) -> DataFrame:
    """One pass of the cleaning rules.  Adds cleaned fields and ``drop_reason``, the first step
    that removes the row: blank_title, blank_url, bad_url, duplicate_url, duplicate_title."""
    df = raw.select("crawl_seq", *COLLECTED_CONTENT_COLUMNS)
    df = (df.withColumn("title_c", clean_title("title")).withColumn("summary_c", clean_text(nfkc(F.col("summary"))))
          .withColumn("url", F.when(is_http_url("source_url"), without_fragment("source_url"))))
    reason = (F.when(F.col("title_c") == "", "blank_title").when(~has_text("source_url"), "blank_url")
              .when(F.col("url").isNull(), "bad_url"))
    df = df.withColumn("drop_reason", reason)
    live = df.filter(F.col("drop_reason").isNull())
    first_url = live.groupBy("url").agg(F.min("crawl_seq").alias("_first"))
    df = (df.join(first_url, "url", "left")
          .withColumn("drop_reason", F.when(F.col("drop_reason").isNull() & (F.col("crawl_seq") != F.col("_first")),
                                            "duplicate_url").otherwise(F.col("drop_reason"))).drop("_first"))
    live = df.filter(F.col("drop_reason").isNull())
    length = F.length("summary_c")
    best = (live.groupBy("title_c", "source", "publish_date")
            .agg(F.min_by("crawl_seq", F.struct(-length, F.col("crawl_seq"))).alias("_best")))
    # Missing title, publisher or date values compare equal, so the join back is null-safe.
    b = best.select(*[F.col(k).alias(f"_b_{k}") for k in ["title_c", "source", "publish_date"]], "_best")
    cond = None
    for k in ["title_c", "source", "publish_date"]:
        t = df[k].eqNullSafe(b[f"_b_{k}"])
        cond = t if cond is None else cond & t
    df = (df.join(b, cond, "left").drop("_b_title_c", "_b_source", "_b_publish_date")
          .withColumn("drop_reason", F.when(F.col("drop_reason").isNull() & (F.col("crawl_seq") != F.col("_best")),
                                            "duplicate_title").otherwise(F.col("drop_reason"))).drop("_best"))
    ctype = inferred_content_type("content_type", "category", "url")
    return (df.withColumn("content_type_c", ctype)
            .withColumn("category_c", F.coalesce(F.when(category_label(ctype) != "", category_label(ctype)),
                                                 F.col("category")))
            .withColumn("publish_day", extract_date("publish_date"))
            .withColumn("summary_short", truncate("summary_c", 200, "…"))
            .withColumn("status_c", F.when(F.col("status").isin("draft", "published"), F.col("status")).otherwise("published")))


def clean_collection(annotated: DataFrame) -> DataFrame:
    """Survivors as the twelve collected columns, numbered CONTENT_xxxxx in collection order
    and sorted for display."""
    kept = annotated.filter(F.col("drop_reason").isNull())
    numbered = dense_rank_ids(kept, ["crawl_seq"], "_n")
    rows = numbered.select(
        "crawl_seq", F.format_string("CONTENT_%05d", F.col("_n")).alias("content_id"), F.col("title_c").alias("title"),
        F.col("content_type_c").alias("content_type"), F.col("category_c").alias("category"),
        F.col("publish_day").alias("publish_date"), "source", F.col("url").alias("source_url"),
        F.col("summary_short").alias("summary"), clean_text("content").alias("content"),
        F.col("status_c").alias("status"), F.lit("公开").alias("security_level"), F.lit("crawler").alias("data_source"))
    order = [(F.col("publish_date") == "").asc(), F.col("publish_date").desc(), F.col("content_type").asc_nulls_last(),
             F.col("title").asc_nulls_last(), F.col("crawl_seq").asc()]
    return rows.orderBy(*order)


def content_report(annotated: DataFrame) -> DataFrame:
    """(check, value) rows: removals per step, repairs, kept rows per type, empty fields and
    yes/no checks (as 1/0)."""
    kept = F.col("drop_reason").isNull()
    aggs = [F.count(F.lit(1)).alias("input_rows")]
    for r in ["blank_title", "blank_url", "bad_url", "duplicate_url", "duplicate_title"]:
        aggs.append(F.count_if(F.col("drop_reason") == r).alias(f"removed_{r}"))
    aggs += [F.count_if(kept).alias("kept_rows"),
             F.count_if(kept & (F.length("summary_c") > 200)).alias("repaired_summary_cut"),
             F.count_if(kept & (F.coalesce(F.col("status"), F.lit("")) != F.col("status_c"))).alias("repaired_status"),
             F.count_if(kept & (F.coalesce(F.trim("content_type"), F.lit("")) == "")).alias("repaired_type_inferred"),
             F.count_if(kept & (F.col("title") != F.col("title_c"))).alias("repaired_title_cleaned")]
    for t in TYPES:
        aggs.append(F.count_if(kept & (F.col("content_type_c") == t)).alias(f"kept_{t}"))
    aggs += [F.count_if(kept & (F.col("publish_day") == "")).alias("empty_publish_date"),
             F.count_if(kept & (F.col("summary_c") == "")).alias("empty_summary"),
             F.count_if(kept & ~has_text("source")).alias("empty_source")]
    checks = {
        # Ids are numbered by crawl_seq, so two rows that share one would share their id.
        "check_ids_unique": F.count_if(kept) == F.countDistinct(F.when(kept, F.col("crawl_seq"))),
        "check_urls_unique": F.count_if(kept) == F.countDistinct(F.when(kept, F.col("url"))),
        "check_titles_nonempty": F.count_if(kept & (F.col("title_c") == "")) == 0,
        "check_urls_http": F.count_if(kept & ~F.col("url").rlike("^https?://")) == 0,
        "check_no_fragment": F.count_if(kept & F.col("url").contains("#")) == 0,
        "check_dates_formatted": F.count_if(kept & (F.col("publish_day") != "")
                                            & ~F.col("publish_day").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")) == 0,
        "check_summary_length": F.count_if(kept & (F.length("summary_short") > 201)) == 0,
        "check_types_known": F.count_if(kept & ~F.col("content_type_c").isin(*TYPES, "application")) == 0,
        "check_status_domain": F.count_if(kept & ~F.col("status_c").isin("draft", "published")) == 0,
    }
    aggs += [c.cast("int").alias(n) for n, c in checks.items()]
    one = annotated.agg(*aggs)
    names = [a for a in one.columns]
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("value")) for n in names]))
    return one.select(rows.alias("r")).select("r.*")


def article_collection_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected articles -> clean, deduplicated, numbered records (written) plus a quality
    report (written beside them)."""
    # Both outputs come from one annotated pass, materialised once.
    annotated = cut_lineage(annotate_articles(load(spark, tables_dir, "articles_raw")))
    out = write_layer(clean_collection(annotated), job_path(spark, "articles", "clean"))
    write_layer(content_report(annotated), job_path(spark, "articles", "quality_report"))
    return out


def content_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed, repaired and kept by each article cleaning step, with yes/no checks."""
    return content_report(annotate_articles(load(spark, tables_dir, "articles_raw")))


# --------------------------------------------------------------------------- registry


INDUSTRY_TYPE = {"device": "医疗器械", "drug": "药品制造", "listing": "药品制造", "trial": "药品研发"}
TARGET_RECORDS = 500


def parsed_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All payloads, parsed once and materialised for the four sources and the report."""
    return cut_lineage(R.parse_payloads(R.payloads(spark, tables_dir)).select("record_id", "source", "fetched_at", "parsed", "rec"))


def harmonized_registry(parsed: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Flattened records of all four sources with type, class, harmonised status and a
    disposition (kept / duplicate / dropped) per industry id, first complete record wins.
    Exact repeats count once; an id without a number of its own is NULL."""
    trial_state = F.col("rec.protocolSection.statusModule.overallStatus")
    records = parsed.filter("parsed").withColumn("trial_state", trial_state)
    carry = ("source", "fetched_at", "trial_state")

    def of(source: str) -> DataFrame:
        return records.filter(F.col("source") == source)

    listing_state = F.when(F.col("status").contains("过期"), "已过期").otherwise("有效")
    parts = [
        R.devices(of("device"), as_of, carry).withColumns({"class": C.device_group("category"), "status_h": C.device_status("status")}),
        R.drugs(of("drug"), as_of, carry).withColumns({
            "class": C.drug_class(F.substring_index("category", " / ", 1)), "status_h": C.drug_status("status")}),
        R.listings(of("listing"), as_of, carry).withColumns({"class": C.listing_class("category"), "status_h": listing_state}),
        R.trials(of("trial"), as_of, carry).withColumns({
            "class": C.trial_class(F.split("category", " / ")), "status_h": C.trial_status("trial_state")}),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).drop("trial_state")
    rows = rows.withColumns({
        "industry_id": F.when(~F.col("industry_id").rlike("^[A-Z]+-$"), F.col("industry_id")),
        "registrant_region": F.coalesce("registrant_region", F.lit(R.UNDISCLOSED)),
        "industry_type": C.lookup(INDUSTRY_TYPE, F.col("source")),
    }).distinct()
    complete = has_text("industry_id") & has_text("product_name") & has_text("approval_date")
    # The products of one record share its time and number; their place in it decides, then what they say.
    order = ("fetched_at", "record_id", "position", "product_name", "approval_date", "category", "status", "registrant_region", "industry_id")
    return R.first_complete(rows, F.upper(F.col("industry_id")), complete, order).drop("_id")


def registry_harmonize(spark: SparkSession, tables_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """One harmonised product registry from the four sources (kept records, sorted by type,
    date, id), written with its quality report."""
    parsed = parsed_registry(spark, tables_dir)
    all_rows = cut_lineage(harmonized_registry(parsed, as_of))
    kept = all_rows.filter(F.col("disposition") == "kept").select(
        "industry_id", "industry_type", "product_name", F.col("class").alias("category"), "registrant_region", "approval_date",
        F.col("status_h").alias("status"), "source").orderBy("industry_type", "approval_date", "industry_id")
    out = write_layer(kept, job_path(spark, "registry", "harmonized"))
    write_layer(industry_report(parsed, all_rows), job_path(spark, "registry", "quality_report"))
    return out


def industry_report(parsed: DataFrame, rows: DataFrame) -> DataFrame:
    """(section, key, value) rows about the payloads and the harmonised ``rows``.

    Missing values and invalid dates are counted over all rows, before incomplete ones
    are dropped; distributions and undisclosed regions over the kept ones.
    """
    def as_rows(counts: DataFrame, section: str) -> DataFrame:
        return counts.unpivot([], counts.columns, "key", "value").select(F.lit(section).alias("section"), "key", "value")

    kept = F.col("disposition") == "kept"
    payloads = parsed.agg(F.count(F.lit(1)).alias("raw_records"), F.count_if(~F.col("parsed")).alias("unparsed_records"))
    counts = rows.agg(
        F.count_if(kept).alias("clean_records"), F.count_if(F.col("disposition") == "duplicate").alias("duplicates"),
        F.count_if(F.col("disposition") == "dropped").alias("dropped"), F.count_if(~has_text("approval_date")).alias("invalid_dates"),
        F.count_if(kept & (F.col("registrant_region") == R.UNDISCLOSED)).alias("undisclosed_regions"),
        (F.count_if(kept) >= TARGET_RECORDS).cast("bigint").alias("target_reached"))
    missing = rows.agg(*(F.count_if(~has_text(column)).alias(name) for name, column in {
        "industry_id": "industry_id", "product_name": "product_name", "approval_date": "approval_date", "status": "status_h"}.items()))
    spread = value_distribution(rows.filter(kept).withColumnRenamed("class", "category_class"), ["industry_type", "category_class", "status_h"])
    spread = spread.select(F.concat(F.lit("distribution:"), "column_name").alias("section"), F.col("value").alias("key"), F.col("n").alias("value"))
    return as_rows(payloads, "count").union(as_rows(counts, "count")).union(spread).union(as_rows(missing, "missing"))


def industry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry quality report over the harmonised records."""
    parsed = parsed_registry(spark, tables_dir)
    return industry_report(parsed, cut_lineage(harmonized_registry(parsed)))


# --------------------------------------------------------------------------- classifier


def content_type_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Learn the article type from title, summary, category and URL on typed articles (rows
    whose crawl_seq is a multiple of 5 are held out), save the model, report held-out accuracy
    and predict the held-out rows and the rows with a blank type."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer

    df = load(spark, tables_dir, "articles_raw", ["crawl_seq", "title", "summary", "category", "source_url", "content_type"])
    text = F.regexp_replace(F.concat_ws("", clean_text("title"), clean_text("summary")), "\\s+", "")
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    staged = df.withColumn("_chars", chars)
    c = F.col("_chars")
    pairs = F.greatest(F.size(c) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(c, 1, pairs), F.slice(c, 2, pairs), lambda a, b: F.concat(a, b))
    meta = F.array(F.concat(F.lit("cat="), F.coalesce(F.trim("category"), F.lit(""))),
                   F.concat(F.lit("host="), F.coalesce(url_host("source_url"), F.lit(""))),
                   F.concat(F.lit("path="), F.coalesce(F.regexp_extract("source_url", "://[^/]+/([^/]*)", 1), F.lit(""))))
    # Metadata tokens are repeated so a few strong signals weigh against hundreds of characters.
    tokens = F.concat(c, bigrams, meta, meta, meta, meta)
    feats = staged.select("crawl_seq", "content_type", tokens.alias("tokens"))
    labelled = feats.filter(F.col("content_type").isin(*TYPES))
    train = labelled.filter(F.col("crawl_seq") % 5 != 0)
    held = labelled.filter(F.col("crawl_seq") % 5 == 0)
    blank = feats.filter(F.coalesce(F.trim("content_type"), F.lit("")) == "")
    stages = [StringIndexer(inputCol="content_type", outputCol="label", handleInvalid="keep"),
              HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
              NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5)]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    saved_to = model_path or fresh_path(spark, "models", "content_type")
    model.write().save(saved_to)
    scored_held = to_label.transform(model.transform(held))
    acc = scored_held.agg(F.avg((F.col("predicted_type") == F.col("content_type")).cast("double")).alias("accuracy")).first()
    write_layer(spark.createDataFrame([("held_out_accuracy", float(acc.accuracy or 0.0), saved_to)],
                                      "metric string, value double, model_path string"),
                job_path(spark, "models", "content_type_report"))
    scored_blank = to_label.transform(model.transform(blank.withColumn("content_type", F.lit(TYPES[0]))))
    return (scored_held.select("crawl_seq", "predicted_type")
            .unionByName(scored_blank.select("crawl_seq", "predicted_type")))
