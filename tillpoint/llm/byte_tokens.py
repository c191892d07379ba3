"""Byte-level BPE token ids of whole texts, and their bytes back, by a tree of joins.

A text is encoded by halves, each as if it stood alone, down to short leaves.
Neighbours are joined by encoding a window around their cut anew. The window grows
until nothing outside it can change: up to a space that follows another character.
No word of the split pattern goes on past such a place, whatever surrounds it, and
words are encoded separately. Decoding concatenates the bytes up the same tree.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How texts are split into words, which are encoded separately. No word has white
# space after another character; joining relies on it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters of a leaf, and ids of one when decoding.
LEAF = 2048

# Longer stretches without a place to cut may exhaust the encoder's own splitting.
LONGEST_STRETCH = 1 << 16

# Results are handed back to Spark in groups of about this many tokens.
GROUP_TOKENS = 1 << 20


class ByteTokenizer:
    """Encodes texts by a table of byte strings and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._leaf = tiktoken.Encoding("leaf", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._opens = {rank for token, rank in ranks.items() if token[:1] == b" "}
        # Tokens that surely end with something other than white space.
        self._closes = {rank for token, rank in ranks.items() if 0x20 < token[-1] < 0x7F}

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF:
            return self._encode_at_once(text)
        half = len(text) // 2
        return self._join(self.encode(text[:half]), self.encode(text[half:]))

    def _encode_at_once(self, text: str) -> list[int]:
        if len(text) <= LONGEST_STRETCH:
            return self._leaf.encode_ordinary(text)
        words = regex.findall(SPLIT_PATTERN, text)
        return [number for word in words for number in self._leaf._encode_single_piece(word)]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two neighbouring texts as one."""
        first, stop = len(left) - 1, 1
        while first > 0 and not self._is_cut(left, first):
            first -= 1
        while stop < len(right) and not self._is_cut(right, stop):
            stop += 1
        window = self.decode(left[first:] + right[:stop]).decode()
        left[first:] = self._encode_at_once(window)
        left += right[stop:]
        return left

    def _is_cut(self, ids: list[int], at: int) -> bool:
        return ids[at] in self._opens and ids[at - 1] in self._closes

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF:
            return b"".join(map(self._bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(maxsize=2)
def load_tokenizer(rank_lines: bytes) -> ByteTokenizer:
    """A tokenizer from the content of a rank file: a token in base64 and its rank on each line."""
    fields = (line.split() for line in rank_lines.splitlines() if line.strip())
    return ByteTokenizer({base64.b64decode(token): int(rank) for token, rank in fields})


def _with_column(
    docs: DataFrame, source: str, out: str, kind: T.DataType, convert: Callable[[pa.Array], Iterator[pa.Array]]
) -> DataFrame:
    """`docs` with a column made from `source`, a group of rows at a time."""
    kept = [name for name in docs.columns if name != out]
    rows = docs.select(*kept, docs[source].alias("_source_of_tokens"))
    schema = T.StructType([docs.schema[name] for name in kept] + [T.StructField(out, kind)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for made in convert(batch.column(len(kept))):
                part = batch.slice(row, len(made))
                row += len(made)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], made], [*kept, out])

    return rows.mapInArrow(add, schema)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of every whole text as an array of integers.

    `rank_file` names the vocabulary: a token in base64 and its rank on each
    line. It is read once and sent to the tasks. Strings of special tokens are plain text.
    Null and empty texts have no tokens. An existing column `out` is replaced.
    """
    rank_lines = Path(rank_file).read_bytes()

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(rank_lines)
        ids, bounds = [], [0]
        for value in texts:
            ids.append(np.array(tokenizer.encode(value.as_py() or ""), np.int32))
            bounds.append(bounds[-1] + len(ids[-1]))
            if bounds[-1] >= GROUP_TOKENS:
                yield pa.ListArray.from_arrays(np.array(bounds, np.int32), np.concatenate(ids))
                ids, bounds = [], [0]
        if ids:
            yield pa.ListArray.from_arrays(np.array(bounds, np.int32), np.concatenate(ids))

    return _with_column(docs, text, out, T.ArrayType(T.IntegerType()), encode)


def decode_tokens(docs: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """`docs` with the bytes that each array of token ids stands for; null gives none.

    An id without a token, or a null one, is an error. An existing column `out` is replaced.
    """
    rank_lines = Path(rank_file).read_bytes()

    def decode(arrays: pa.Array) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(rank_lines)
        made, size = [], 0
        for value in arrays:
            made.append(tokenizer.decode(value.values.to_numpy().tolist() if value.is_valid else []))
            size += len(made[-1])
            if size >= GROUP_TOKENS:
                yield pa.array(made, pa.binary())
                made, size = [], 0
        if made:
            yield pa.array(made, pa.binary())

    return _with_column(docs, ids, out, T.BinaryType(), decode)
