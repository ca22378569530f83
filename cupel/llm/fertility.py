"""Quality filtering based on tokeniser fertility.

A public vocabulary produces few tokens for ordinary text and many for junk, byte fallbacks for
garbled text, and repetitive tokens for templates. Typical values vary by language, so each language
gets its own outlier bounds (bands), computed from the quartiles of all its distinct texts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    percentile,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from cupel.llm.arrays import RaggedArray, TokenizedTexts
from cupel.llm.corpus import (
    DOC_KEY_COLUMNS,
    pack_rows,
    bytes_or_empty,
    build_doc_key,
    unpack_rows,
)
from cupel.llm.tasks import ColumnBatch, with_computed_columns
from cupel.llm.vocabularies import Tokeniser
from cupel.sources.scratch import materialize

DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Minimum interquartile range (IQR) per metric, needed because a uniform corpus has no spread.
_MEASURES = {"chars_per_token": 0.05, "fallback_share": 0.01, "token_entropy": 0.15}
# Smallest group size whose quartiles are robust to a single outlier.
_MIN_PEERS = 5
_PEER_GROUP_COLUMNS = ["lang", "script", "length"]
_SYMBOLS = b"#*$%&|<>"
# UTF-8 lead bytes of each script's letters.
_SCRIPTS = {
    "none": [],
    "Latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "Greek": [0xCE, 0xCF],
    "Cyrillic": [*range(0xD0, 0xD5)],
    "Hebrew": [0xD7],
    "Arabic": [*range(0xD8, 0xDC)],
    "Brahmic": [0xE0],
    "Han and Kana": [*range(0xE3, 0xEA)],
    "Hangul": [*range(0xEA, 0xEE)],
}


def assess_quality(
    docs: DataFrame,
    vocabularies: Sequence[str | Path] | None = None,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tolerance: float = 2.0,
) -> DataFrame:
    """Add counts, tokeniser metrics and quality flags. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`, `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that
      duplicate an earlier line) and `n_repeat_words` (words in a repeated trigram);
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` are repeat words;
    - `fertility`: per vocabulary, `chars_per_token`, `fallback_share` and `token_entropy` in bits;
    - `out_of_band`: the metrics that are outliers for any vocabulary. A band extends `tolerance`
      times the IQR beyond the quartiles of the document's peer group: all texts that pass the base
      rules, share its `lang` (or its script, if `lang` is missing) and fall in the same
      power-of-two length bucket, since entropy depends on length. A group of fewer than five falls
      back to the nearest length bucket with enough texts, then to all lengths; a language too rare
      for that falls back to its script in the same way. A script with fewer than five texts has no
      further fallback, because the metrics of good text differ between scripts;
    - `kept`: the document passes the base rules and has no metric out of band.

    Null and empty texts get 0 for every count and fail. Every row is assessed, but texts are
    deduplicated when computing bands, so a heavily copied page cannot turn its peers into outliers.
    `vocabularies` are file paths, defaulting to `DEFAULT_VOCABULARIES` under `$TOKENIZER_DIR`.
    """
    paths = vocabularies or [
        Path(os.environ["TOKENIZER_DIR"], name) for name in DEFAULT_VOCABULARIES
    ]
    broadcast_tokenisers = docs.sparkSession.sparkContext.broadcast(
        [Tokeniser(path) for path in paths]
    )
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    join_keys = [*build_doc_key(), coalesce(lang, lit("")).alias("lang")]
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} array<double>" for name in _MEASURES),
            "script string",
        ]
    )
    metrics = with_computed_columns(
        docs.select(*join_keys, "text"),
        lambda texts: _compute_text_metrics(broadcast_tokenisers.value, texts),
        schema,
        bytes_or_empty(),
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics = metrics.withColumns(
        {"base_failed": base_failed, "length": F.length(F.bin(n_words))}
    )
    metrics = materialize(
        metrics.drop("text").dropDuplicates([*DOC_KEY_COLUMNS, "lang"]), "fertility"
    )

    bands = materialize(_compute_peer_bounds(metrics, len(paths), tolerance), "bands")
    assessed = metrics.join(bands, _PEER_GROUP_COLUMNS, "left")
    outliers = array_compact(
        array(*[when(_is_outlier(name), name) for name in _MEASURES])
    )
    vocabulary = lit([Path(path).stem for path in paths]).alias("vocabulary")
    assessed = assessed.withColumns(
        {
            "fertility": arrays_zip(vocabulary, *_MEASURES),
            "out_of_band": outliers,
            "kept": ~col("base_failed") & (size(outliers) == 0),
        }
    )
    joined = pack_rows(docs, *join_keys).join(assessed, [*DOC_KEY_COLUMNS, "lang"])
    return unpack_rows(
        joined, *COUNT_COLUMNS, "base_failed", "fertility", "out_of_band", "kept"
    )


def _compute_peer_bounds(
    metrics: DataFrame, num_vocabularies: int, tolerance: float
) -> DataFrame:
    """Compute bands per language, script and length, from the closest pool with enough texts."""
    lang, length = col("lang"), col("length")
    lang_key = when(lang != "", array(lit("lang"), lang)).otherwise(
        array(lang, "script")
    )
    pool_keys = posexplode(array(lang_key, array(lit("script"), "script"))).alias(
        "breadth", "kin"
    )
    pool_lengths = explode(array(length, lit(None))).alias("pool_length")
    texts = metrics.where("NOT base_failed").select(
        "version", "length", *_MEASURES, pool_keys
    )
    pools = (
        texts.drop("breadth")
        .distinct()
        .select("*", pool_lengths)
        .groupBy("kin", "pool_length")
    )
    pools = pools.agg(
        count("*").alias("peers"),
        percentile(length, [0.25, 0.75]).alias("usual"),
        *[_bands(name, num_vocabularies, tolerance) for name in _MEASURES],
    )

    def widen_entropy_band(band: Column) -> Column:
        """Widen the band by one bit per doubling or halving of length beyond the pool's quartiles."""
        low = band["low"] + least(length - col("usual")[0], lit(0))
        high = band["high"] + greatest(length - col("usual")[1], lit(0))
        return struct(low.alias("low"), high.alias("high"))

    fallback_order = struct(
        col("peers") < _MIN_PEERS,
        "breadth",
        isnull("pool_length"),
        F.abs(col("pool_length") - length),
        -col("peers"),
        "pool_length",
    )
    bands = struct(*[f"{name}_bands" for name in _MEASURES])
    return (
        metrics.select(_PEER_GROUP_COLUMNS)
        .distinct()
        .select("*", pool_keys)
        .join(pools, "kin")
        .withColumn(
            "token_entropy_bands", transform("token_entropy_bands", widen_entropy_band)
        )
        .groupBy(_PEER_GROUP_COLUMNS)
        .agg(min_by(bands, fallback_order).alias("bands"))
        .select(*_PEER_GROUP_COLUMNS, "bands.*")
    )


def _bands(metric: str, num_vocabularies: int, tolerance: float) -> Column:
    """Aggregate one band per vocabulary. Rounding limits the state size of the exact percentile."""

    def compute_band(index: int) -> Column:
        quartiles = percentile(F.round(col(metric)[index], 3), [0.25, 0.75])
        margin = tolerance * greatest(
            quartiles[1] - quartiles[0], lit(_MEASURES[metric])
        )
        return struct(
            (quartiles[0] - margin).alias("low"), (quartiles[1] + margin).alias("high")
        )

    return array(*map(compute_band, range(num_vocabularies))).alias(f"{metric}_bands")


def _is_outlier(metric: str) -> Column:
    in_band = zip_with(
        metric,
        f"{metric}_bands",
        lambda value, band: value.between(band["low"], band["high"]),
    )
    return array_contains(in_band, False)


def _detect_script(text: bytes) -> str:
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return max(_SCRIPTS, key=lambda script: counts[_SCRIPTS[script]].sum())


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count each text's words in repeated trigrams, deriving n-gram ids from (n-1)-gram ids."""
    rows = words.rows()
    num_starts = max(len(words.values) - 2, 0)
    starts = np.flatnonzero(rows[:num_starts] == rows[2:])
    ngram_ids = rows[starts]
    for offset in range(3):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(rows) + words.values[starts + offset]
        )
        repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    covered = np.zeros(len(rows), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return words.sums(covered)


def _compute_entropy(tokens: RaggedArray) -> np.ndarray:
    pairs, counts = np.unique(tokens.rows() << 32 | tokens.values, return_counts=True)
    probabilities = counts / tokens.lengths[pairs >> 32]
    return np.bincount(
        pairs >> 32, probabilities * np.log2(1 / probabilities), len(tokens)
    )


def _compute_text_metrics(
    tokenisers: Sequence[Tokeniser], texts: pa.Array
) -> ColumnBatch:
    words, unique_words = TokenizedTexts(RaggedArray.of_bytes(texts)).numbered()
    word_bytes = RaggedArray.of_bytes(unique_words)
    unique_words = unique_words.to_numpy(False)
    texts = texts.to_pylist()

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        return words.sums(per_word[words.values])

    char_counts = sum_per_text(word_bytes.sums(word_bytes.values & 0xC0 != 0x80))
    metrics = []
    for tokeniser in tokenisers:
        encoded = tokeniser.encode(unique_words)
        tokens = encoded.take(words.values)
        tokens = RaggedArray(tokens.values, tokens.offsets[words.offsets])
        token_counts = np.maximum(tokens.lengths, 1)
        fallbacks = sum_per_text(encoded.sums(tokeniser.is_fallback[encoded.values]))
        metrics.append(
            [
                char_counts / token_counts,
                fallbacks / token_counts,
                _compute_entropy(tokens),
            ]
        )
    return {
        "n_words": words.lengths,
        "word_chars": char_counts,
        "n_symbols": sum_per_text(
            word_bytes.sums(np.isin(word_bytes.values, list(_SYMBOLS)))
        ),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
        **dict(zip(_MEASURES, np.transpose(metrics, (1, 2, 0)).tolist())),
        "script": [_detect_script(text) for text in texts],
    }
