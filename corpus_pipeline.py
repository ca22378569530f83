"""Training data pipeline: filter, deduplicate, decontaminate, mask and mix raw documents.

Each stage consumes the previous stage's output. All but the last preserve the input columns, and
empty input yields empty output. `sf_dir` is the directory containing `documents`, `labels` and
`benchmark`. See the operators in `cupel.llm` for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from cupel.llm.corpus import pack_rows, load, load_texts, unpack_rows
from cupel.llm.decontamination import drop_contaminated
from cupel.llm.mixing import mix, compute_tempered_weights
from cupel.llm.pii import detect_pii, fit_pii_model
from cupel.llm.pii_examples import build_synthetic_examples
from cupel.llm.reports import TOXICITY_THRESHOLD, toxicity_model
from cupel.llm.simhash import drop_near_duplicates
from cupel.llm.toxicity import score_toxicity
from cupel.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are likely toxic. Null and empty texts score the same as non-abusive text."""
    scored_df = score_toxicity(
        pack_rows(docs, col("text")), toxicity_model(spark, sf_dir)
    )
    return unpack_rows(scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. Rows without PII are unchanged."""
    model = fit_pii_model(build_synthetic_examples(docs))
    detected_df = detect_pii(pack_rows(docs, col("text")), model)
    row = col("row").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        length = when(size("pii") > 0, F.length("masked")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", length)
    return unpack_rows(detected_df.select(row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same row count using tempered source weights. Null counts as one source."""
    return mix(docs, compute_tempered_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = load_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
