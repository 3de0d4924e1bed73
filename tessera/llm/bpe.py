"""Byte-level BPE: whole texts to token ids and back, by a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_CHARS = 1 << 18

# No match of the split pattern goes on from a letter to anything but a letter, so a text may be
# cut there without changing its tokens.
_SAFE_CUT = regex.compile(r"(?<=\p{L})(?=[ \n\p{N}\p{P}])")

# The split pattern takes a run of white space as one match, up to its last character if other text
# follows. The library's matcher overflows its stack on very long runs, so they are matched here.
_LONG_SPACE = regex.compile(r"\s{10000,}+")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's bytes; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe places, the first one after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    parts, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += map(encoding.encode_ordinary, pieces(text[start:run.start()]))
        parts.append(encoding._encode_single_piece(text[run.start():end]))
        start = end
    parts += map(encoding.encode_ordinary, pieces(text[start:]))
    return b"".join(np.array(p, "<u4").tobytes() for p in parts)


def encode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as binary: little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. A null or empty text has no tokens. A column named like
    ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encoding = _encoding(shared.value)
        return pa.array((encode_text(encoding, t.as_py() or "") for t in texts), pa.binary())

    return small_batches(df).withColumn(ids, encoded(text))


def decode(df: DataFrame, ranks: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give no bytes.

    The result is binary, as a run of tokens may begin or end within a character.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        encoding = _encoding(shared.value)
        return pa.array(
            (encoding.decode_bytes(np.frombuffer(r.as_py() or b"", "<u4").tolist()) for r in rows), pa.binary())

    return small_batches(df).withColumn(out, decoded(ids))
