"""Byte-level BPE ids, the way a Python worker needs them.

A rank file gives the ids of nearly all texts fastest. Texts that spell the vocabulary's special
token, or that hold very long runs of white space, go to the full tokenizer.
"""

from __future__ import annotations

import base64
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import SparkFiles
from tokenizers import Tokenizer

RANKS, VOCABULARY = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: Ends every document.
END = 0
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+")
_SPECIAL = "<|endoftext|>"
#: The pattern's look-ahead fails on white space of some 400,000 characters.
_LONG_SPACE = 100_000


class TextTokenizer:
    """Gives texts their ids; ``folder`` holds the vocabulary's files."""

    def __init__(self, folder: str) -> None:
        self._folder = Path(folder)
        lines = (self._folder / RANKS).read_text().splitlines()
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, lines)}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _full(self) -> Tokenizer:
        return Tokenizer.from_file(str(self._folder / VOCABULARY))

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text; NULL has none."""
        if not text:
            return np.array([], "int64")
        if _SPECIAL in text or len(text) > _LONG_SPACE and any(
                m.end() - m.start() > _LONG_SPACE for m in re.finditer(r"\s+", text)):
            return np.array(self._full.encode(text, add_special_tokens=False).ids, "int64")
        return self._fast.encode_to_numpy(text)


def ship_vocabulary(spark, tokenizer_dir: str) -> None:
    """Send the vocabulary's files to all executors, for :func:`worker_tokenizer`."""
    for name in (RANKS, VOCABULARY):
        spark.sparkContext.addFile(str(Path(tokenizer_dir) / name))


def worker_tokenizer() -> TextTokenizer:
    return TextTokenizer(SparkFiles.getRootDirectory())
