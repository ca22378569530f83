"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance `radius` match in at least one of any `radius + 1` disjoint
bands, so only those that share a band are compared. Oversized buckets are split recursively on
their remaining bits. This misses no near-duplicate pair, and handles both large corpora and skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from cupel.llm.bit_slices import find_near_pairs
from cupel.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    pack_rows,
    bytes_or_empty,
    build_doc_key,
    unpack_rows,
)
from cupel.llm.tasks import (
    ColumnBatch,
    map_partitions,
    rebatch_by_key,
    with_computed_columns,
)
from cupel.operators.components import find_component_roots
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.sources.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
MAX_BUCKET_SIZE = 2048
_SEED = 42
_SHINGLES_PER_STEP = 1 << 16


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest `doc_id` in each connected component.

    Documents are connected if their fingerprints are within Hamming distance `radius`. Text is
    split on ASCII whitespace, with A-Z lower-cased. A fingerprint bit is set if it is set in the
    XXH64 hash of more than half of the shingles. A text shorter than `shingle_words` is treated as
    a single shingle.

    Null and blank texts have fingerprint 0, which is matched like any other. Documents without an
    id are matched too, and a group containing only those has a null `component_id`. `max_bucket`
    limits how many fingerprints are compared pairwise in one task and does not affect the result.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius, max_bucket)
    component_id = col("first.doc_id").alias("component_id")
    return join_on_doc_key(
        docs, groups.select(*DOC_KEY_COLUMNS, "fingerprint", component_id)
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep one unchanged row for each group's first document, even if it has duplicate rows."""
    groups = _assign_duplicate_groups(docs, shingle_words, radius, max_bucket)
    duplicate_keys = groups.filter("id != first.id OR version != first.version").select(
        *DOC_KEY_COLUMNS
    )
    dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        xxhash64(col("row").cast("string"))
    )
    ranked = pack_rows(docs, *build_doc_key()).withColumn(
        "copy", row_number().over(dedup_window)
    )
    return unpack_rows(
        ranked.filter("copy = 1").join(
            duplicate_keys, list(DOC_KEY_COLUMNS), "left_anti"
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_STEP):
        columns = [
            words[start + n : start + n + _SHINGLES_PER_STEP]
            for n in range(shingle_size)
        ]
        hashes = b"".join(
            map(xxh64_digest, map(b" ".join, zip(*columns)), repeat(_SEED))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> ColumnBatch:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return {"fingerprint": np.frombuffer(packed, ">i8").astype(np.int64)}


def _split_buckets(df: DataFrame, band_bits: int, n_bands: int) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per band, removing that band from `free`."""
    free = col("free")

    def low_bits(value: Column, n_bits: int) -> Column:
        return value if n_bits == 64 else value.bitwiseAND((1 << n_bits) - 1)

    def build_sub_bucket(band: int) -> Column:
        low = band * band_bits
        high = (band + 1) * band_bits
        band_value = low_bits(shiftrightunsigned(free, low), band_bits)
        high_bits = shiftrightunsigned(free, high) if high < 64 else lit(0).cast("long")
        return struct(
            xxhash64("bucket", lit(band), band_value).alias("bucket"),
            shiftleft(high_bits, low).bitwiseOR(low_bits(free, low)).alias("free"),
        )

    return df.select(
        "fingerprint", inline(array(*map(build_sub_bucket, range(n_bands))))
    )


def _assign_buckets(distinct_df: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return (`bucket`, `fingerprint`) rows such that every near-duplicate pair shares a bucket."""
    df = distinct_df.selectExpr("fingerprint", "0 AS bucket", "fingerprint AS free")
    finished_dfs, free_bits = [], 64
    while band_bits := free_bits // (radius + 1):
        df = _split_buckets(df, band_bits, radius + 1)
        free_bits = free_bits - band_bits
        oversized = (
            df.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket)
            .select("bucket")
        )
        if oversized.isEmpty():
            break
        oversized = materialize(oversized, "buckets")
        finished_dfs.append(df.join(oversized, "bucket", "left_anti"))
        df = materialize(df.join(oversized, "bucket", "left_semi"), "crowded")
    return reduce(DataFrame.unionByName, finished_dfs, df).select(
        "bucket", "fingerprint"
    )


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield at most one edge per bucket member, preserving the near-duplicate components."""
    for block in rebatch_by_key(batches, "bucket", 1 << 20):
        fingerprints = block["fingerprint"].to_numpy()
        buckets = block["bucket"].to_numpy()
        roots = np.arange(len(block))
        for src, dst in find_near_pairs(fingerprints.view(np.uint64), buckets, radius):
            while (unmerged := roots[src] != roots[dst]).any():
                src = roots[src[unmerged]]
                dst = roots[dst[unmerged]]
                np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
                while not np.array_equal(roots, grandparents := roots[roots]):
                    roots = grandparents
        non_root = roots != np.arange(len(block))
        yield {"one": fingerprints[non_root], "other": fingerprints[roots[non_root]]}


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return each document's key, its `fingerprint`, and the `first` document of its group."""
    texts = docs.select(*build_doc_key(), "doc_id", "text")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprints = with_computed_columns(
        texts, fingerprint_fn, "fingerprint long", bytes_or_empty()
    )
    fingerprints = materialize(fingerprints.drop("text").distinct(), "fingerprints")
    first_doc = F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc), "distinct"
    )

    buckets = _assign_buckets(distinct_df, radius, max_bucket)
    buckets = buckets.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    edges = map_partitions(
        buckets, partial(_find_spanning_edges, radius), "one long, other long"
    )
    roots = find_component_roots(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )

    members = distinct_df.join(roots, "fingerprint", "left")
    members = materialize(
        members.withColumn("root", coalesce("root", "fingerprint")), "members"
    )
    canonical_docs = members.groupBy("root").agg(F.min("first").alias("first"))
    members = members.drop("first")
    members = salted_left_join(
        members,
        canonical_docs,
        "root",
        find_hot_keys(members, "root"),
        spread_by="fingerprint",
    )
    return salted_left_join(
        fingerprints,
        members,
        "fingerprint",
        find_hot_keys(fingerprints, "fingerprint"),
        spread_by="id",
    )
