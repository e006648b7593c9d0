"""Byte-level BPE tokenization with tiktoken and a local rank file.

Token ids are packed as little-endian unsigned 32-bit integers into one binary value per text, the layout
that training data loaders memory-map: `numpy.frombuffer(token_ids, "<u4")`.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from searoom.llm.frames import Chunks, add_python_columns, column, sanitize_text_column

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Splitting here is safe: no match or lookahead crosses from a non-whitespace character into whitespace.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


class ByteBpe:
    """A byte-level BPE tokenizer that encodes texts in parts of about `part_chars` characters."""

    def __init__(self, ranks: dict[bytes, int], part_chars: int = 1 << 15) -> None:
        self._ranks = ranks
        self._part_chars = part_chars

    @classmethod
    def from_file(cls, path: str, **options: int) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, **options
        )

    def encode(self, text: str) -> bytes:
        """Encode a text as packed ids, without special tokens. The result does not depend on `part_chars`."""
        return b"".join(
            ids.astype("<u4", copy=False).tobytes() for ids in self._encode_parts(text)
        )

    def decode(self, token_ids: bytes) -> bytes | None:
        """Decode packed ids to raw bytes, which may end mid-character. Return None if any id is invalid."""
        try:
            return self._splitting.decode_bytes(
                np.frombuffer(token_ids, "<u4").tolist()
            )
        except (KeyError, ValueError):
            return None

    def _encode_parts(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + self._part_chars)
            part = text[start : boundary.start() if boundary else None]
            start += len(part)
            if len(part) <= 4 * self._part_chars:
                yield self._splitting.encode_to_numpy(part, disallowed_special=())
                continue
            # tiktoken's regex engine overflows its stack on a very long run of one character class.
            for piece in regex.findall(SPLIT_PATTERN, part):
                yield self._unsplit.encode_to_numpy(piece, disallowed_special=())

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )


def encode(docs: DataFrame, bpe: ByteBpe, text_column: str = "text") -> DataFrame:
    """Add `token_ids` and `n_tokens` for each text, without truncation. Null and empty texts have no tokens.

    Preserves all rows, including duplicates, and replaces same-named columns. Empty input gives empty output.
    """

    def encode_texts(chunks: Chunks) -> Iterator[list]:
        for (texts,) in chunks:
            yield [(ids, len(ids) // 4) for ids in map(bpe.encode, texts)]

    return add_python_columns(
        docs,
        [sanitize_text_column(text_column)],
        encode_texts,
        "token_ids binary, n_tokens bigint",
    )


def decode(df: DataFrame, bpe: ByteBpe, ids_column: str = "token_ids") -> DataFrame:
    """Add `decoded`, the raw bytes of the ids. It is null if they are null, truncated or out of vocabulary."""

    def decode_ids(chunks: Chunks) -> Iterator[list]:
        for (packed_ids,) in chunks:
            yield [(None if ids is None else bpe.decode(ids),) for ids in packed_ids]

    return add_python_columns(df, [column(ids_column)], decode_ids, "decoded binary")


def round_trip(docs: DataFrame, bpe: ByteBpe, text_column: str = "text") -> DataFrame:
    """Encode and then decode in a single Python UDF, to show that tokenization is lossless."""

    def encode_and_decode(chunks: Chunks) -> Iterator[list]:
        for (texts,) in chunks:
            yield [
                (ids, len(ids) // 4, bpe.decode(ids)) for ids in map(bpe.encode, texts)
            ]

    schema = "token_ids binary, n_tokens bigint, decoded binary"
    return add_python_columns(
        docs, [sanitize_text_column(text_column)], encode_and_decode, schema
    )
