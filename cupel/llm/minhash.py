"""In-memory near-duplicate clustering with MinHash signatures (Broder, 1997).

Texts are near-duplicates if their word bigrams have a Jaccard similarity of about 0.5 or more.
Unlike a small SimHash Hamming distance, this also matches short texts with a word or two changed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from cupel.llm.arrays import RaggedArray

NUM_HASHES = 96
_NUM_BANDS = 32
_JACCARD_THRESHOLD = 0.5
_MULTIPLIERS = np.array(
    [xxh32_intdigest(bytes([n])) | 1 for n in range(NUM_HASHES)], np.uint32
)


def compute_signatures(words: RaggedArray, vocabulary: pa.Array) -> np.ndarray:
    """Return the MinHash signature of each text's word bigrams, or zeros if it has no words."""
    hashes = np.fromiter(
        map(xxh32_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint32
    )
    hashes = hashes[words.values]
    non_empty = words.lengths > 0
    starts = words.offsets[:-1][non_empty]
    previous = np.roll(hashes, 1)
    previous[starts] = 0
    bigrams = previous * np.uint32(0x9E3779B1) ^ hashes
    signatures = np.zeros((len(words), NUM_HASHES), np.uint32)
    for i, multiplier in enumerate(_MULTIPLIERS):
        signatures[non_empty, i] = np.minimum.reduceat(bigrams * multiplier, starts)
    return signatures.view(np.int32)


def cluster_near_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Return the lowest index in each signature's connected component of near-duplicates.

    Within an LSH bucket, each signature is compared only with the first and the previous one,
    so the number of comparisons is linear in the bucket size.
    """
    groups = np.arange(len(signatures))
    for band in np.hsplit(signatures, _NUM_BANDS):
        _, first_indices, buckets = np.unique(
            band, return_index=True, return_inverse=True, axis=0
        )
        order = buckets.ravel().argsort(kind="stable")
        buckets = buckets.ravel()[order]
        collisions = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
        for candidates in (first_indices[buckets[collisions]], order[collisions - 1]):
            is_similar = (signatures[order[collisions]] == signatures[candidates]).mean(
                axis=1
            ) >= _JACCARD_THRESHOLD
            groups = _merge_groups(
                groups, order[collisions][is_similar], candidates[is_similar]
            )
    return groups


def _merge_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (groups[left] != groups[right]).any():
        roots = groups[left], groups[right]
        np.minimum.at(groups, np.maximum(*roots), np.minimum(*roots))
        while (groups[groups] != groups).any():
            groups = groups[groups]
    return groups
