"""Public tokeniser vocabularies, applied one word at a time so that results can be cached."""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from cupel.llm.arrays import RaggedArray, lengths_to_offsets

# Pre-tokenisation regex that byte-level BPE rank files expect.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_LENGTH = 32
# BPE merging takes superlinear time, so very long words are tokenised in chunks.
_PART_LENGTH = 1024

Encoder = Callable[[str], list[int]]


def _load_sentencepiece(content: bytes) -> tuple[Encoder, list[bool]]:
    processor = SentencePieceProcessor(model_proto=content)
    return processor.encode, [
        processor.is_byte(n) or processor.is_unknown(n) for n in range(len(processor))
    ]


def _load_tiktoken(content: bytes) -> tuple[Encoder, list[bool]]:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = [False] * encoding.n_vocab
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return lambda word: encoding.encode_ordinary(f" {word}"), is_fallback


_LOADERS_BY_EXTENSION = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}


class Tokeniser:
    """Wraps a SentencePiece `.model` or `.tiktoken` rank file, read eagerly and parsed lazily in tasks."""

    def __init__(self, path: str | Path):
        path = Path(path)
        if path.suffix not in _LOADERS_BY_EXTENSION:
            raise ValueError(f"{path} is none of: {', '.join(_LOADERS_BY_EXTENSION)}")
        self.name = path.stem
        self._load = _LOADERS_BY_EXTENSION[path.suffix]
        self._content = path.read_bytes()
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _parsed(self) -> tuple[Encoder, list[bool]]:
        return self._load(self._content)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Mask, indexed by token id, of the byte-fallback tokens for out-of-vocabulary characters."""
        return np.array(self._parsed[1])

    def encode(self, words: Sequence[bytes]) -> RaggedArray:
        """Return the token ids of each word, encoded as if preceded by a space."""
        if len(self._known) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            while len(self._known) > _MAX_CACHED_WORDS // 2:
                self._known.popitem()
        get_cached = self._known.get
        packed = [get_cached(word) or self._learn(word) for word in words]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return RaggedArray(
            np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
        )

    def _learn(self, word: bytes) -> bytes:
        encode = self._parsed[0]
        text = word.decode(errors="replace")
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            return self._known.setdefault(word, array("i", encode(text)).tobytes())
        chunks = (
            text[start : start + _PART_LENGTH]
            for start in range(0, len(text), _PART_LENGTH)
        )
        return array("i", chain.from_iterable(map(encode, chunks))).tobytes()
