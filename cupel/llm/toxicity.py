"""k-nearest-neighbour toxicity scoring, using exact TF-IDF cosine similarity to labelled examples.

Terms are lower-cased words and their prefixes, which generalise to other forms of a word. Feature
selection keeps only terms associated with the toxic label (Yang and Pedersen, 1997); otherwise
neighbours would match on topic rather than tone. An extra term holds the total word count, so term
density matters too. Neighbour votes are weighted by similarity, and a logistic curve fitted to
leave-one-out votes converts them to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    log,
    make_valid_utf8,
    try_divide,
    when,
    xxhash64,
)

from cupel.llm.arrays import RaggedArray, TokenizedTexts, lengths_to_offsets
from cupel.llm.block_max import BlockMaxIndex
from cupel.llm.corpus import bounded_sample, text_or_empty
from cupel.llm.minhash import NUM_HASHES, cluster_near_duplicates, compute_signatures
from cupel.llm.tasks import (
    ColumnBatch,
    split_batches,
    map_partitions,
    with_computed_columns,
)
from cupel.sources.scratch import materialize

_SCORE_SCHEMA = "toxicity double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PREFIX_LENGTHS = range(4, 9)
# Log-likelihood ratio that a term reaches by chance with a probability of about 1 in 2,000.
_SIGNIFICANCE_THRESHOLD = 6.0
# Weight of a prior vote for "clean", so that a few distant neighbours cannot dominate the score.
_DOUBT = 0.25


class _Terms:
    """Terms extracted from a batch of texts. `forms` has whole words, then one array per prefix length."""

    def __init__(self, texts: pa.Array):
        self.words, distinct = TokenizedTexts(
            RaggedArray.of_bytes(pc.utf8_lower(texts)), _SEPARATORS
        ).numbered()
        full_words = distinct.view(pa.string())
        lengths = pc.utf8_length(full_words)
        self.forms = [full_words] + [
            pc.if_else(
                pc.greater(lengths, n),
                pc.utf8_replace_slice(full_words, n, 2**30, "-"),
                None,
            )
            for n in _PREFIX_LENGTHS
        ]

    def count(self, terms: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's matching indices into `terms`, in ascending order, and their frequencies."""
        form_ids = [
            pc.index_in(form, terms).fill_null(-1).to_numpy() for form in self.forms
        ]
        positions = np.flatnonzero((np.max(form_ids, axis=0) >= 0)[self.words.values])
        rows = self.words.row_at(positions)
        word_ids = self.words.values[positions]
        pairs = np.concatenate(
            [rows << 32 | term_ids[word_ids] for term_ids in form_ids]
        )
        pairs, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        lengths = np.bincount(pairs >> 32, minlength=len(self.words))
        return RaggedArray(pairs & 0xFFFFFFFF, lengths_to_offsets(lengths)), counts


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their inverse document frequencies. An implicit final word-count term has IDF 1."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return term ids and L2-normalised `(1 + ln tf) * idf` weights, empty for texts without terms."""
        extracted = _Terms(texts)
        term_ids, counts = extracted.count(self.terms)
        has_terms = term_ids.lengths > 0
        ends = term_ids.offsets[1:][has_terms]
        counts = np.insert(counts, ends, extracted.words.lengths[has_terms])
        term_ids = RaggedArray(
            np.insert(term_ids.values, ends, len(self.terms)),
            lengths_to_offsets(term_ids.lengths + has_terms),
        )
        weights = (1 + np.log(counts)) * np.append(self.idf, 1)[term_ids.values]
        rows = term_ids.rows()
        return term_ids, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, -np.inf)

    def vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        weights = similarities**4
        return weights @ self.labels[rows] / (weights.sum() + _DOUBT)

    def score(self, texts: pa.Array) -> ColumnBatch:
        terms, weights = self.vocabulary.vectors(texts)
        votes = np.zeros(len(texts))
        evidence = [[]] * len(texts)
        for row in np.flatnonzero(terms.lengths):
            span = slice(*terms.offsets[row : row + 2])
            rows, similarities = self.index.nearest(
                terms.values[span], weights[span], self.neighbours
            )
            votes[row] = self.vote(rows, similarities)
            evidence_columns = self.doc_ids[rows], similarities, self.labels[rows]
            evidence[row] = list(zip(*(column.tolist() for column in evidence_columns)))
        return {
            "toxicity": _sigmoid(np.polyval(self.curve, votes)),
            "evidence": evidence,
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int | None = None,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model by indexing the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    At most `max_examples` labels are sampled to bound the size of the model, which is broadcast.
    All significant terms are kept, unless `max_terms` limits them to the most significant. Document
    frequencies are computed over all of `docs`. Null ids and labels are ignored. For duplicate ids,
    the maximum label and text are used. Identical texts with the same label are deduplicated to the
    smallest id. Near-duplicates with the same label are all indexed, but count once in term selection.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    valid_labels = (
        valid_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(col("doc_id").cast("long"), _valid_text().alias("text"))
    examples = texts.join(
        broadcast(bounded_sample(valid_labels, max_examples, "doc_id")), "doc_id"
    )
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = _deduplicate_examples(materialize(examples, "examples"))

    vocabulary = _fit_idf(texts, _select_discriminative_terms(examples)[:max_terms])
    schema = "doc_id long, toxic int, terms array<int>, weights array<double>"
    vectors = materialize(
        map_partitions(examples, partial(_embed, vocabulary), schema), "vectors"
    )
    table = vectors.toArrow().sort_by("doc_id")
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    terms = RaggedArray(
        terms, lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    )
    index = BlockMaxIndex(terms, weights, len(vocabulary.terms) + 1)
    ids = table["doc_id"].to_numpy()
    toxic = table["toxic"].to_numpy()
    model = ToxicityModel(vocabulary, index, ids, toxic, neighbours)
    return replace(model, curve=_calibrate(model, vectors)) if toxic.any() else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the probability of label 1, and the nearest examples as `evidence`.

    Only `text` is read. Similarity ties are broken by id. A text with no vocabulary terms, such as a
    null or empty one, has no evidence and gets the baseline score of examples without terms. A model
    trained without toxic examples always returns 0.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs, lambda texts: model_bc.value.score(texts), _SCORE_SCHEMA, _valid_text()
    )


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by text and label, keeping the smallest `doc_id`.

    Duplicates would inflate term significance, crowd out other neighbours and leak labels into
    leave-one-out votes. The ids are safe to broadcast because the sample size bounds their number.
    """
    min_ids = examples.groupBy(xxhash64("text"), "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    min_ids = materialize(min_ids.select("doc_id"), "distinct")
    return examples.join(broadcast(min_ids), "doc_id", "left_semi")


def _compute_example_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for examples in split_batches(batches):
        extracted = _Terms(examples["text"])
        signatures = compute_signatures(extracted.words, extracted.forms[0])
        yield {
            "doc_id": examples["doc_id"],
            "toxic": examples["toxic"],
            "signature": list(signatures),
        }


def _compute_example_weights(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ids, their labels, and weights that sum to 1 in each near-duplicate cluster."""
    schema = "doc_id long, toxic int, signature array<int>"
    table = (
        map_partitions(examples, _compute_example_signatures, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    signatures = pc.list_flatten(table["signature"]).to_numpy().reshape(-1, NUM_HASHES)
    labels = table["toxic"].to_numpy()
    cluster_sizes = np.ones(len(table))
    for label in np.unique(labels):
        clusters = cluster_near_duplicates(signatures[labels == label])
        cluster_sizes[labels == label] = np.bincount(clusters)[clusters]
    # Round to multiples of 2**-32 so that floating-point sums do not depend on order.
    return table["doc_id"].to_numpy(), labels, np.round(2**32 / cluster_sizes) / 2**32


def _count_terms(
    ids: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for examples in split_batches(batches):
        extracted = _Terms(examples["text"])
        terms = pa.concat_arrays(extracted.forms).drop_null().unique()
        term_ids, counts = extracted.count(terms)
        labels = examples["toxic"].to_numpy()[term_ids.rows()]
        doc_weights = weights[np.searchsorted(ids, examples["doc_id"].to_numpy())][
            term_ids.rows()
        ]
        for min_count in (1, 2):
            doc_freq = np.bincount(term_ids.values, doc_weights * (counts >= min_count))
            toxic_freq = np.bincount(
                term_ids.values, doc_weights * labels * (counts >= min_count)
            )
            present_ids = np.flatnonzero(doc_freq)
            yield {
                "term": terms.take(present_ids),
                "times": np.full(len(present_ids), min_count),
                "toxic": toxic_freq[present_ids],
                "clean": (doc_freq - toxic_freq)[present_ids],
            }


def _select_discriminative_terms(examples: DataFrame) -> pa.Array:
    """Return the terms that occur, or repeat, mostly in toxic examples, most significant first.

    Near-duplicates count once; otherwise every rare word in a heavily duplicated toxic text would
    be selected.
    """
    ids, labels, weights = _compute_example_weights(examples)
    base_rate = float(weights @ labels / (weights.sum() or 1))
    schema = "term string, times int, toxic double, clean double"
    toxic, clean = F.sum("toxic"), F.sum("clean")

    def llr_component(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            observed * log(try_divide(observed, (toxic + clean) * expected_rate)),
            lit(0),
        )

    is_mostly_toxic = toxic > (toxic + clean) * (1 + base_rate) / 2
    llr = when(
        is_mostly_toxic,
        llr_component(toxic, base_rate) + llr_component(clean, 1 - base_rate),
    )
    significant_terms = (
        map_partitions(examples, partial(_count_terms, ids, weights), schema)
        .groupBy("term", "times")
        .agg(llr.alias("ratio"))
        .filter(col("ratio") > _SIGNIFICANCE_THRESHOLD)
        .groupBy("term")
        .agg(F.max("ratio").alias("ratio"))
    )
    ranked = significant_terms.toArrow().sort_by(
        [("ratio", "descending"), ("term", "ascending")]
    )
    return ranked["term"].combine_chunks()


def _fit_idf(texts: DataFrame, terms: pa.Array) -> Vocabulary:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        doc_freq = np.zeros(len(terms), np.int64)
        for batch in split_batches(batches):
            doc_freq += np.bincount(
                _Terms(batch["text"]).count(terms)[0].values, minlength=len(terms)
            )
        yield {"term": terms, "having": doc_freq}

    counts = map_partitions(
        texts.select("text"), count_doc_frequencies, "term string, having long"
    )
    counts = dict(counts.groupBy("term").sum("having").collect())
    doc_freq = np.array([counts[term] for term in terms.to_pylist()])
    return Vocabulary(terms, 1 + np.log((1 + texts.count()) / (1 + doc_freq)))


def _embed(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for examples in split_batches(batches):
        terms, weights = vocabulary.vectors(examples["text"])
        yield {
            "doc_id": examples["doc_id"],
            "toxic": examples["toxic"],
            "terms": pa.ListArray.from_arrays(terms.offsets, terms.values),
            "weights": pa.ListArray.from_arrays(terms.offsets, weights),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _calibrate(model: ToxicityModel, vectors: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) to leave-one-out votes; return the log-odds slope and intercept."""
    model_bc = vectors.sparkSession.sparkContext.broadcast(model)

    def leave_one_out_vote(
        doc_id: int, terms: np.ndarray, weights: np.ndarray
    ) -> float:
        model = model_bc.value
        rows, similarities = model.index.nearest(terms, weights, model.neighbours + 1)
        others = np.flatnonzero(model.doc_ids[rows] != doc_id)[: model.neighbours]
        return model.vote(rows[others], similarities[others])

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            columns = (
                batch[name].to_numpy(False) for name in ("doc_id", "terms", "weights")
            )
            yield {
                "doc_id": batch["doc_id"],
                "vote": list(map(leave_one_out_vote, *columns)),
            }

    votes = (
        map_partitions(vectors, compute_votes, "doc_id long, vote double")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.vander(votes["vote"].to_numpy(), 2)
    # Smooth the targets so the coefficients stay finite when the votes separate the labels perfectly.
    num_clean, num_toxic = np.bincount(model.labels)
    targets = np.where(
        model.labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    coefficients = np.zeros(2)
    for _ in range(30):
        fitted = _sigmoid(features @ coefficients)
        hessian = features.T * (fitted * (1 - fitted)) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features.T @ (targets - fitted) - 1e-3 * coefficients
        )
    return tuple(coefficients.tolist())
