"""Byte-level BPE tokenization with tiktoken and a local rank file. Requires no shuffle.

Long texts are chunked at boundaries of the split pattern, so the tokenizer processes one chunk at a
time but produces the same ids as for the whole text. Decoding returns raw bytes, because a token
sequence may start or end inside a multi-byte character.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from fornada.llm.corpus import make_text_udf, text_bytes

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern that the public rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

# No match crosses from a word into whitespace, or from a letter into these digits or punctuation.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[A-Za-z\u4E00-\u9FA5])(?=[0-9,.;，。])"
)
# A whitespace run is one match, excluding its last character if a word follows. Long runs overflow
# the stack of tiktoken's regex engine, so they are matched here and encoded without the pattern.
_LONG_WHITESPACE = regex.compile(r"(?<!\s)(\s{1024,})(?!\S)")


class Tokenizer:
    """A BPE tokenizer whose vocabulary is loaded once and broadcast. Usable inside tasks.

    `rank_file` defaults to the multilingual ranks in the TOKENIZER_DIR directory. Texts longer than
    `piece_chars` characters are chunked, which does not change their token ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        piece_chars: int = 1 << 16,
    ):
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        entries = map(bytes.split, path.read_bytes().strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._splitting, self._whole = (
            spark.sparkContext.broadcast(
                tiktoken.Encoding(
                    path.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
                )
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        )
        self.name = path.name
        self.first_free_id = max(ranks.values()) + 1
        self._piece_chars = piece_chars

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Invalid bytes are replaced with U+FFFD."""
        chunks = self._encoded_pieces(text.decode(errors="replace"))
        return np.concatenate([np.array(ids, ID_TYPE) for ids in chunks])

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Raise KeyError for an out-of-vocabulary id."""
        chunk_size = self._piece_chars
        chunks = (
            ids[start : start + chunk_size].tolist()
            for start in range(0, len(ids), chunk_size)
        )
        return b"".join(map(self._splitting.value.decode_bytes, chunks))

    def _encoded_pieces(self, text: str) -> Iterator[list[int]]:
        parts = (
            _LONG_WHITESPACE.split(text) if len(text) > self._piece_chars else [text]
        )
        for index, part in enumerate(parts):
            if index % 2:
                yield self._whole.value.encode_ordinary(part)
            else:
                yield from map(self._splitting.value.encode_ordinary, self._cut(part))

    def _cut(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._piece_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids`, packed as little-endian unsigned 32-bit integers, and `n_tokens`.

    With `round_trip`, also add `decoded` as `decode` does, without a second Python worker per task.

    Special token strings are encoded as ordinary text. Null text is treated as empty and yields no
    tokens. Rows are encoded independently, so null document ids and duplicate rows pass through.
    Existing columns with the same names as the output columns are replaced.
    """
    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded binary" if round_trip else ""
    )

    def encode_texts(texts: list[bytes]) -> Sequence:
        ids = [tokenizer.encode(text) for text in texts]
        encoded = [row.tobytes() for row in ids], [len(row) for row in ids]
        return (*encoded, list(map(tokenizer.decode, ids))) if round_trip else encoded

    result = make_text_udf(encode_texts, schema)(text_bytes())
    return docs.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `decoded` with the raw bytes decoded from `token_ids`, preserving nulls."""

    @arrow_udf("binary")
    def decode_ids(packed: pa.Array) -> pa.Array:
        decoded = (
            (
                tokenizer.decode(np.frombuffer(ids.as_buffer(), ID_TYPE))
                if ids.is_valid
                else None
            )
            for ids in packed
        )
        return pa.array(decoded, pa.binary(), size=len(packed))

    return df.withColumn("decoded", decode_ids("token_ids"))
