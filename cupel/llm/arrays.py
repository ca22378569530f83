"""NumPy views of Arrow batches for vectorized text processing within tasks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `n` is `values[offsets[n]:offsets[n + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_bytes(texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of a binary array, which must have no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return RaggedArray(values, offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        return self.slices(self.offsets[rows], self.offsets[rows + 1])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` per row. Expects one integer weight for each value."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])


class TokenizedTexts:
    """Texts tokenized into words, the maximal runs of bytes that are not in `separators`."""

    def __init__(self, texts: RaggedArray, separators: bytes = WHITESPACE):
        is_word_byte = bytes(byte not in separators for byte in range(256))
        self._texts = texts
        self._inside = np.frombuffer(
            texts.values.tobytes().translate(is_word_byte), bool
        )
        continues_word = np.zeros(len(self._inside) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def numbered(self) -> tuple[RaggedArray, pa.Array]:
        """Dictionary-encode the words, returning each text's token ids and the vocabulary."""
        words = RaggedArray(
            self._texts.values[self._inside],
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = words.to_binary().dictionary_encode()
        return (
            RaggedArray(encoded.indices.to_numpy().astype(np.int64), self.offsets),
            encoded.dictionary,
        )
