"""Periodic runs of words: stretches that repeat themselves two times or more.

A run has a smallest period q, holds at least two periods and can't be extended
by a neighbouring word without losing the period. Short periods are found by
comparing the words with themselves at every short lag. For longer ones, each
scale of periods picks the smallest hash among neighbouring word groups
(minimizers): inside a run the picks repeat at period distance, so two equal
picks that far apart seed a comparison that extends to both ends of the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Periods below this are found by comparing at each lag; scales double from here on.
FIRST_SCALE = 16
LEAST_WORDS = 12
# Documents are searched together up to about this many words; a longer one is searched alone.
WORDS_AT_ONCE = 300_000
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
BASE = 0x9E3779B97F4A7C15

FOUND = "struct<start: long, length: long, period: long>"


def runs_at_lag(codes: np.ndarray, lag: int) -> np.ndarray:
    """Rows (start, length, lag) of the longest stretches of at least two lags whose words repeat at ``lag``."""
    same = np.zeros(max(len(codes) - lag, 0) + 2, np.int8)
    same[1:-1] = codes[lag:] == codes[:len(codes) - lag] if lag < len(codes) else 0
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= lag]
    return np.column_stack([edges[:, 0], edges[:, 1] - edges[:, 0] + lag, np.full(len(edges), lag)])


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row per stretch, with the smallest of the periods it was found under."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


class _Hashes:
    """Hashes of any stretch of words, and how far two places agree."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        power = np.full(n + 1, BASE, np.uint64)
        power[0] = 1
        undo = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
        undo[0] = 1
        self.undo = np.cumprod(undo)
        spread = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        spread = (spread ^ (spread >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread * np.cumprod(power)[:n], dtype=np.uint64)])
        self.n = n

    def of(self, start: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.undo[start]

    def agreement(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` (``a`` < ``b``) on, or before them, are the same."""
        most = a if backwards else self.n - b
        length = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            step = 1 << bit
            at = np.flatnonzero(length + step <= most)
            shift = -length[at] - step if backwards else length[at]
            length[at[self.of(a[at] + shift, step) == self.of(b[at] + shift, step)]] += step
        return length


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def _minimizer_pairs(hashes: _Hashes, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags from ``scale`` to below twice that at which equal minimizers lie.

    Word groups that repeat themselves within half their length are never
    picked: a text of one repeated word would otherwise pair all its places.
    Equal picks are therefore at least half a group apart, and few are in reach.
    """
    group, width = scale // 4, scale // 4 + 1
    keys = hashes.of(np.arange(hashes.n - group + 1), group)
    inner = runs[(runs[:, 2] <= group // 2) & (runs[:, 1] >= group)]
    depth = np.zeros(len(keys) + 1, np.int64)
    np.add.at(depth, inner[:, 0], 1)
    np.add.at(depth, inner[:, 0] + inner[:, 1] - group + 1, -1)
    keys[np.cumsum(depth[:-1]) > 0] = NEVER
    lowest = _sliding(np.minimum, keys, width)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    places = np.flatnonzero((_sliding(np.maximum, padded, width) == keys) & (keys != NEVER))
    places = places[np.argsort(keys[places], kind="stable")]
    keys, starts, lags, ahead = keys[places], [], [], 1
    while ahead < len(places):
        lag = places[ahead:] - places[:-ahead]
        near = (keys[ahead:] == keys[:-ahead]) & (lag < 2 * scale)
        if not near.any():
            break
        far = near & (lag >= scale)
        starts.append(places[:-ahead][far])
        lags.append(lag[far])
        ahead += 1
    none = [np.empty(0, np.int64)]
    return np.concatenate(starts or none), np.concatenate(lags or none)


def _junction_pairs(hashes: _Hashes, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of repetitions whose every period is itself a run of a far shorter period.

    They have no minimizers, but lie where two runs of equal period meet.
    """
    long = runs[(runs[:, 2] <= scale // 8) & (runs[:, 1] >= scale)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    end = long[:, 0] + long[:, 1]
    meets = (long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= end[:-1]) if len(long) > 1 else np.zeros(0, bool)
    starts, lags = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i in np.flatnonzero(meets):
        period, place = long[i, 2], end[i]
        offsets = np.arange(period)
        match = offsets[hashes.of(place - period - offsets, period) == hashes.of(np.array([place]), period)]
        for offset in match:
            lag = np.arange(period + offset, min(2 * scale, long[i, 1] + 1), period)
            lag = lag[lag >= scale]
            starts.append(place - lag)
            lags.append(lag)
    return np.concatenate(starts), np.concatenate(lags)


def periodic_runs(codes: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs (start, length, period) of at least two periods among word codes, by start and length.

    ``longest`` is the length of the longest text among the codes, where texts are
    set apart by codes that occur once.
    """
    n = len(codes) if longest is None else longest
    runs = _smallest_periods(np.concatenate([runs_at_lag(codes, lag) for lag in range(1, FIRST_SCALE)]))
    scale = FIRST_SCALE
    hashes = _Hashes(codes) if 2 * scale <= n else None
    while 2 * scale <= n:
        pairs = [_minimizer_pairs(hashes, runs, scale), _junction_pairs(hashes, runs, scale)]
        place, lag = (np.concatenate(p) for p in zip(*pairs))
        start = place - hashes.agreement(place, place + lag, backwards=True)
        length = place - start + hashes.agreement(place, place + lag) + lag
        found = np.unique(np.column_stack([start, length, lag])[length >= 2 * lag], axis=0)
        # Hashes only propose: a run they got wrong is looked for again word by word.
        wrong = {q for s, m, q in found if not np.array_equal(codes[s:s + m - q], codes[s + q:s + m])}
        found = [found[~np.isin(found[:, 2], list(wrong))], *(runs_at_lag(codes, q) for q in wrong)]
        runs = _smallest_periods(np.concatenate([runs, *found]))
        scale *= 2
    return runs


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and collapsed text of each text, given as words; all are searched at once."""
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    codes = np.empty(starts[-1], np.int64)
    ends = starts[1:] - 1
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    every = np.empty(int(sizes.sum()), object)
    every[:] = [w for t in texts for w in t]
    codes[inside] = pd.factorize(every)[0]
    codes[ends] = -1 - np.arange(len(ends))
    runs = periodic_runs(codes, int(sizes.max(initial=0)))
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    dropped = np.zeros(len(codes) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(dropped[:-1]) == 0
    bounds = np.searchsorted(runs[:, 0], starts)
    for i, words in enumerate(texts):
        own = runs[bounds[i]:bounds[i + 1]] - [starts[i], 0, 0]
        kept = keep[starts[i]:ends[i]]
        words = words if kept.all() else [w for w, k in zip(words, kept) if k]
        yield own[np.lexsort((own[:, 2], own[:, 0]))], b" ".join(words).decode()


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def searched(ids: list, texts: list) -> pa.RecordBatch:
        found, collapsed = zip(*_search(texts))
        runs = pa.array([[{"start": s, "length": m, "period": q} for s, m, q in own.tolist()] for own in found],
                        pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), runs, pa.array(collapsed, pa.string())],
                                          ["doc_id", "runs", "collapsed"])

    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(*batch.columns):
            words = (text.as_py() or "").encode().split()
            if ids and size + len(words) > WORDS_AT_ONCE:
                yield searched(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(doc_id.as_py())
            texts.append(words)
            size += len(words)
        if ids:
            yield searched(ids, texts)


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of each document (doc_id, text), and its text with each run cut to its first period.

    Words are separated by ASCII white space and compared exactly. A run is a
    stretch of words with smallest period q (words q apart are the same), at
    least 12 words and two periods long, that no neighbouring word extends.
    Returns doc_id, runs (start, length and period in words, by start and period) and collapsed:
    the words outside all runs or in a run's first period only, joined by one
    space.

    A NULL text or one without words has no runs and an empty collapsed text.
    Repeated rows are searched each; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(_described, f"doc_id long, runs array<{FOUND}>, collapsed string")


def summarised_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests to compare results by.

    Returns doc_id, n_runs, start, length, period and exponent_milli (1000 times
    length by period, rounded down) of the longest run, the first one if several
    are as long, or NULL without runs; runs_sha256 of all runs as lines
    ``start,length,period``; and collapsed_sha256 of the collapsed text.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return find_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", (-F.col("best.shortness")).alias("length"),
        "best.period", F.expr("-1000 * best.shortness div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
