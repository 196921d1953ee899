"""Stretches of text that repeat with a fixed period, such as looping model output.

A run is a stretch of consecutive words in which words ``period`` apart are identical, at
least two periods and ``SHORTEST`` words long, that cannot be extended either way.

Words are read from left to right. Where a word and those after it occurred earlier, the
distance is a lag whose match becomes active; a match that ends long enough is a run. Only
few of the earlier occurrences have to be looked at: the match of a run is at least as long
as its lag, so it holds a window of half its length that starts at a multiple of the other
half. That keeps the work near ``n log n`` even for one word repeated a million times.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakeshore.llm.text import py_words

SHORTEST = 12
_BLOCK = 1 << 14
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _needed(lag: np.ndarray | int):
    """Equal words that a match needs to make a run."""
    return np.maximum(lag, SHORTEST - lag)


def _window_names(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the windows of 4, 8, 16 ... words that start at each word."""
    name = ids.astype("uint64")
    names, width = [], 1
    while 2 * width <= max(4, longest):
        name = (name[:-width] * _MIX ^ (name[:-width] >> np.uint64(29))) + name[width:] * np.uint64(0xC2B2AE3D27D4EB4F)
        width *= 2
        if width >= 4:
            names.append(name)
    return names


def _earlier_occurrences(names: list[np.ndarray], words: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """``(word, lag)`` where a window starts again after ``lag`` words, by word, for the block
    of words from ``low`` on.

    Every match that is long enough for a run has one of them at least.
    """
    found = []
    for level, name in enumerate(names):
        width = 4 << level
        # Matches of 1.5 to 3 widths are searched with this width.
        lags = np.arange(1 if level == 0 else width * 3 // 2, min(width * 3, words // 2 + 1))
        step = _needed(lags) - width + 1
        first = -(-np.maximum(low, lags) // step) * step
        count = np.maximum(0, (min(low + _BLOCK, len(name)) - 1 - first) // step + 1)
        lag = np.repeat(lags, count)
        nth = np.arange(len(lag)) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(first, count) + nth * np.repeat(step, count)
        same = name[at] == name[at - lag]
        found.append((at[same], lag[same]))
    at, lag = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((lag, at))
    return at[order], lag[order]


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words agree from the start on."""
    size, done, piece = min(len(a), len(b)), 0, 32
    while done < size:
        upto = min(size, done + piece)
        differ = a[done:upto] != b[done:upto]
        if differ.any():
            return done + int(differ.argmax())
        done += piece
        piece *= 2
    return size


def find_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period."""
    if len(words) < SHORTEST:
        return []
    ids = pd.factorize(np.array(words, dtype=object))[0]
    names = _window_names(ids, len(words) // 3)
    reached: dict[int, int] = {}
    runs: dict[tuple[int, int], int] = {}
    current: list[tuple[int, int, int]] = []
    for low in range(0, len(words), _BLOCK):
        ats, lags = _earlier_occurrences(names, len(words), low)
        # In a run of a shorter period, its multiples match too; they are no periods.
        for start, end, period in current:
            other = (lags % period != 0) | (ats - lags < start) | (ats >= end)
            ats, lags = ats[other], lags[other]
        for at, lag in zip(ats.tolist(), lags.tolist()):
            if at < reached.get(lag, 0):
                continue
            current = [run for run in current if run[1] > at]
            if any(lag % period == 0 and start <= at - lag for start, _, period in current):
                continue
            end = at + _equal_words(ids[at:], ids[at - lag:])
            begin = at - _equal_words(ids[:at][::-1], ids[:at - lag][::-1])
            reached[lag] = end
            if end - begin >= _needed(lag):
                span = (begin - lag, end - begin + lag)
                runs[span] = min(lag, runs.get(span, lag))
                current.append((begin - lag, end, lag))
    return sorted((start, length, period) for (start, length), period in runs.items())


_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


@F.pandas_udf(StructType().add("runs", ArrayType(_RUN)).add("collapsed", StringType()))
def _repetitions(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = py_words(text)
        runs = find_runs(words)
        if runs:
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        rows.append(([dict(zip(_RUN.names, run)) for run in runs], " ".join(words)))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def repetitions(text: Column | str) -> Column:
    """The ``runs`` of a text and the text ``collapsed`` to the first period of each.

    ``runs`` is an array of ``start`` (a word's number, from 0), ``length`` and ``period``, all
    in words, by start and period; ``collapsed`` joins the other words by single spaces. A NULL
    text or one without words has no runs and gives an empty text. It is a column, so
    repeated rows, missing ids and other columns of the table do not matter.
    """
    return _repetitions(text)
