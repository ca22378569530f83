"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that followed them. A byte is
encoded in the longest context where it was observed, after an escape from each longer one. Escapes
use method C with exclusion (Moffat, 1990), and counts are not updated while scoring, so a text's
score is its exact code length. The predicted language is the one with the shortest code length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    shiftright,
    when,
)

from cupel.llm.arrays import RaggedArray, is_run_start
from cupel.llm.corpus import bytes_or_empty, text_or_empty
from cupel.llm.tasks import (
    PORTION_BYTES,
    ColumnBatch,
    map_partitions,
    with_computed_columns,
)
from cupel.sources.scratch import temporarily

UNDETERMINED = "und"
MAX_ORDER = 6

# An n-gram packs a byte and its context as base-512 digits: byte + 1, or 0 before the text starts.
_BITS_PER_SYMBOL = 9


def _last_symbols(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << _BITS_PER_SYMBOL * count) - 1)


def _binary_search(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the ascending `table`, or -1 if it is missing."""
    positions = table.searchsorted(keys)
    return np.where(table.take(positions, mode="clip") == keys, positions, -1)


def _grams(texts: RaggedArray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded-size chunks with their start offsets."""
    for start in range(0, len(texts.values), PORTION_BYTES):
        overlap = min(start, order)
        symbols = (
            texts.values[start - overlap : start + PORTION_BYTES].astype(np.int64) + 1
        )
        grams = symbols.copy()
        for distance in range(1, order + 1):
            grams[distance:] |= symbols[:-distance] << _BITS_PER_SYMBOL * distance
        for context_length in range(order):
            positions = texts.offsets + context_length - (start - overlap)
            positions = positions[(positions >= 0) & (positions < len(grams))]
            grams[positions] = _last_symbols(grams[positions], context_length + 1)
        yield start, grams[overlap:]


class ContextTree:
    """The PPM contexts of one language. Every suffix of a stored context must also be present."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = grams.argsort()
        self._grams = grams[order]
        self._counts = counts[order]
        is_context_start = is_run_start(self._grams >> _BITS_PER_SYMBOL)
        node = is_context_start.cumsum() - 1
        self._contexts = self._grams[is_context_start] >> _BITS_PER_SYMBOL
        self._totals = np.bincount(node, self._counts)
        self._kinds = np.bincount(node)
        depth = np.searchsorted(
            1 << _BITS_PER_SYMBOL * np.arange(1, MAX_ORDER + 1), self._grams, "right"
        )
        parent_counts = self._counts[
            _binary_search(self._grams, _last_symbols(self._grams, depth))
        ]
        # Total count excluded from the next shorter context after an escape from each context.
        self._excluded = np.bincount(node, np.where(depth > 0, parent_counts, 1))

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each n-gram."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        uncoded = np.ones(len(grams), bool)
        for depth in range(order, -1, -1):
            active = np.flatnonzero(uncoded & (grams >> _BITS_PER_SYMBOL * depth > 0))
            suffixes = _last_symbols(grams[active], depth + 1)
            node = _binary_search(self._contexts, suffixes >> _BITS_PER_SYMBOL)
            active = active[node >= 0]
            suffixes = suffixes[node >= 0]
            node = node[node >= 0]
            entry = _binary_search(self._grams, suffixes)
            weight = np.where(entry >= 0, self._counts[entry], self._kinds[node])
            total = self._totals[node] + self._kinds[node] - excluded[active]
            bits[active] += np.log2(total / weight)
            uncoded[active], excluded[active] = entry < 0, self._excluded[node]
        bits[uncoded] += np.log2(256 - excluded[uncoded])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: RaggedArray) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for start, grams in _grams(texts, self.order):
            gram_ids, unique_grams = pd.factorize(grams)
            offsets = np.clip(texts.offsets - start, 0, len(grams))
            rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(unique_grams, self.order)[gram_ids]
                bits[rows, column] += np.add.reduceat(bits_per_byte, offsets[rows])
        return bits

    def predict(self, texts: pa.Array) -> ColumnBatch:
        if not self.trees:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        text_bytes = RaggedArray.of_bytes(texts)
        bits = self.code_lengths(text_bytes)
        posterior = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        best = np.where(text_bytes.lengths > 0, bits.argmin(axis=1), len(self.trees))
        labels = pa.array([*self.trees, UNDETERMINED])
        return {
            "lang_pred": labels.take(best),
            "lang_score": posterior * (text_bytes.lengths > 0),
        }


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = RaggedArray.of_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            chunks = (pd.Series(grams) for _, grams in _grams(texts, order))
            if chunk_counts := [grams.value_counts(sort=False) for grams in chunks]:
                counts = pd.concat(chunk_counts).groupby(level=0, sort=False).sum()
                yield {
                    "lang": pa.repeat(language, len(counts)),
                    "gram": counts.index.to_numpy(),
                    "count": counts.to_numpy(),
                }


def fit_languages(
    labelled: DataFrame, order: int = 3, max_entries: int = 500_000
) -> LanguageModel:
    """Fit a model by counting contexts of up to `order` bytes in each `text` with a non-null `lang`.

    The trees are pruned to at most `max_entries` counts in total, which bounds the broadcast size.
    Contexts are ranked by relative frequency within their own language, so that a high-resource
    language cannot displace a rare one. Duplicate rows are counted each time they occur.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}")
    texts = labelled.select(
        col("lang").cast("string"), bytes_or_empty().alias("text")
    ).dropna()
    schema = "lang string, gram long, count long"
    max_order_counts = map_partitions(texts, partial(_count_ngrams, order), schema)
    gram = col("gram")
    suffixes = [
        gram.bitwiseAND((1 << _BITS_PER_SYMBOL * (depth + 1)) - 1)
        for depth in range(order + 1)
    ]
    entries = (
        max_order_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select(
            "lang", "count", explode(array_distinct(array(*suffixes))).alias("gram")
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("context", shiftright(gram, _BITS_PER_SYMBOL))
        .withColumn("total", F.sum("count").over(Window.partitionBy("lang", "context")))
    )
    trees = {
        language: ContextTree(group["gram"].to_numpy(), group["count"].to_numpy())
        for language, group in _select_top_contexts(entries, max_entries).groupby(
            "lang"
        )
    }
    return LanguageModel(order, trees)


def _select_top_contexts(entries: DataFrame, max_entries: int) -> pd.DataFrame:
    """Collect up to `max_entries` entries, keeping only complete contexts and all their suffixes."""
    # A context's suffix is at least as frequent and numerically smaller, so it always sorts first.
    ranking = (col("total") / col("size")).desc(), "context", "lang"
    with temporarily(entries, "contexts") as entries:
        sizes = (
            entries.where("context = 0")
            .groupBy("lang")
            .agg(F.sum("count").alias("size"))
        )
        top_entries = (
            entries.join(sizes, "lang").orderBy(*ranking).limit(max_entries + 1)
        )
        top_entries = top_entries.select("lang", "gram", "count").toArrow().to_pandas()
    if len(top_entries) <= max_entries:
        return top_entries
    contexts = top_entries["gram"].to_numpy() >> _BITS_PER_SYMBOL
    languages = top_entries["lang"].to_numpy()
    return top_entries[(contexts != contexts[-1]) | (languages != languages[-1])]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `lang_score`, its posterior probability under a uniform prior.

    Only `text` is read. A text that is null or has no letters gets `und` and 0, as does every text
    if the model is empty. Ties are broken by language name, in ascending order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    input_bytes = when(text_or_empty().rlike(r"\p{L}"), bytes_or_empty()).otherwise(
        lit(b"")
    )
    schema = "lang_pred string, lang_score double"
    return with_computed_columns(
        docs, lambda texts: broadcast_model.value.predict(texts), schema, input_bytes
    )
