"""Byte-level BPE of whole texts, with a table of the pieces met so far.

The splitter of these vocabularies never lets a token run past a place where one
space stands before another character, so texts are cut there and each distinct
piece is encoded once.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES_HELD = 400_000
#: What these rank files were built with; it is not part of the files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"(?= \S)")


class Pieces(dict):
    """Piece of text -> its token ids as packed unsigned 16-bit integers."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.end = len(table)
        if self.end >= 1 << 16:
            raise ValueError("ids of this vocabulary need more than 16 bits")
        self.core = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_HELD:
            self.clear()
        ids = self[piece] = np.array(self.core.encode_ordinary(piece), np.uint16).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, CUT.split(text or "")))


@lru_cache(maxsize=2)
def pieces(ranks: bytes) -> Pieces:
    return Pieces(ranks)


def rank_file(spark, tokenizer_dir: str | None):
    """The rank file's content for all executors, which may not see its folder."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return spark.sparkContext.broadcast(path.read_bytes())
