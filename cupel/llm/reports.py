"""Run each operator on the full tables of a data directory, with one summary row per input row.

Texts and spans are summarised as counts and digests, so that runs can be compared cheaply.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from cupel.llm.corpus import bytes_or_empty, in_fold, load, load_texts
from cupel.llm.decontamination import flag_contamination
from cupel.llm.fertility import COUNT_COLUMNS, assess_quality
from cupel.llm.language import fit_languages, identify_language
from cupel.llm.mixing import mix, compute_tempered_weights
from cupel.llm.pii import detect_pii, fit_pii_model
from cupel.llm.pii_examples import build_synthetic_examples
from cupel.llm.pii_patterns import PATTERN_KINDS
from cupel.llm.simhash import group_near_duplicates
from cupel.llm.substring_dedup import remove_repeated_passages
from cupel.llm.suffix_dedup import remove_repeated_bytes
from cupel.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cupel.llm.warc import read_archives, resolve_revisits, write_archives
from cupel.sources.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.5
# Number of folds, and the index of the fold held out of training to measure accuracy.
_LANGUAGE_FOLD = 4, 2
_TOXICITY_FOLD = 5, 0


def sql(report_name: str) -> str:
    """Return the reference DuckDB query for a report. Not every report has one."""
    return (resources.files(__package__) / "sql" / f"{report_name}.sql").read_text(
        encoding="utf-8"
    )


def _array_size(column: Column | str) -> Column:
    return size(column).cast("long")


def _total_span_length(spans_column: str) -> Column:
    total = aggregate(
        spans_column, lit(0), lambda acc, span: span["end"] - span["start"] + acc
    )
    return total.cast("long")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in benchmark 10-grams, and the matching items."""
    flagged = flag_contamination(
        load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the three quarters that are not `held_out`."""
    docs = load_texts(spark, data_dir).withColumn("held_out", in_fold(*_LANGUAGE_FOLD))
    predictions = identify_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the first document in its near-duplicate cluster."""
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    clusters = group_near_duplicates(load_texts(spark, data_dir))
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document by deduplicating 100-byte substrings."""
    return remove_repeated_bytes(load_texts(spark, data_dir)).select(
        "doc_id",
        length(bytes_or_empty()).cast("long").alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's pattern spans, plus all of its PII spans."""
    docs = load_texts(spark, data_dir)
    annotated = detect_pii(docs, fit_pii_model(build_synthetic_examples(docs)))
    pattern_spans = F.filter("pii", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(pattern_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return annotated.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the held-out fifth."""
    labels = load(spark, data_dir, "labels").filter(~in_fold(*_TOXICITY_FOLD))
    return fit_toxicity(load_texts(spark, data_dir), labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and its nearest labelled example."""
    scored = score_toxicity(
        load_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(*_TOXICITY_FOLD).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        get("evidence", 0)["doc_id"].alias("nearest_example"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, whether it is kept, and its out-of-range tokeniser metrics."""
    assessed = assess_quality(load_texts(spark, data_dir))
    reasons = array_join("out_of_band", ",").alias("out_of_band")
    return assessed.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", reasons)


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training order with as many rows as the corpus, upweighting small sources."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return mix(docs, compute_tempered_weights(docs)).select(
        "doc_id",
        "source",
        "position",
        "epoch",
        "target_weight",
        "slot",
        "release",
        "deadline",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document result of removing 13-word passages seen in earlier documents."""
    return remove_repeated_passages(
        load_texts(spark, data_dir), single_spaces=True
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and summarise each record read back."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(load_texts(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = read_archives(spark, archive_dir).withColumns(payload_columns)
    records = records.drop("payload", "url", "declared_digest")
    return resolve_revisits(records, *payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )
