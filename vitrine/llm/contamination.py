"""Benchmark passages inside documents, found despite small edits.

Texts are compared as word sequences. A CGK random walk reads words one after the
other, staying on a word or moving on by a coin that depends on the word and the
step; two texts a few edits apart soon read the same words at the same steps, so
edit distance becomes Hamming distance (Chakraborty, Goldenberg and Koucky,
2016). A few sampled steps of a walk make a key under which an edited passage
still meets its item in some of many repeats, each of which reads another part of
the item. Every window that meets an item is then compared with it exactly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shingles import SPACELESS, mixed

MOST_EDITS = 0.2
# With so many repeats fewer than one passage in 1000 with the most edits is missed, and hardly any with fewer.
REPEATS = 32
# Steps of a walk, how many of them make its key, and how many words it should read.
STEPS = 6
SAMPLES = 4
LEAST_READ = 3
BLOCK_BYTES = 1_000_000
BATCH_WORDS = 1_000_000
FILTER_BITS = 18

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WIDE_PUNCTUATION = re.compile("[\u3000-\u3004\u3008-\u303f\u30fb\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")

MATCHES = "array<struct<item_id: bigint, start: int, edits: int>>"
_MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("edits", pa.int32())]))


def plain_words(text: str | None) -> list[bytes]:
    """Words of a text without punctuation and with A-Z in lower case.

    In scripts without spaces between words every character counts as a word.
    """
    text = text or ""
    if not text.isascii():
        text = SPACELESS.sub(r" \g<0> ", _WIDE_PUNCTUATION.sub(" ", text))
    return text.encode().translate(_LOWER, _PUNCTUATION).split()


def least_edits(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some run of ``words``, and where that run ends."""
    places = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (words != word))
        row = np.minimum.accumulate(np.concatenate(([i], best)) - places) + places
    return int(row.min()), int(row.argmin())


class _Walk:
    """One repeat: where it reads each item, the keys it gets there, and filters on the keys' beginnings."""

    def __init__(self, numbers: list[int], items: list[np.ndarray], steps: int, seed: int, coins: np.ndarray):
        """``numbers`` are those of the ``items`` among all, which have ``steps`` words or more."""
        random = np.random.default_rng(seed)
        self.steps = steps
        between = random.permutation(np.arange(1, steps - 1))[:SAMPLES - 2].tolist()
        self.sampled = sorted({0, *between, steps - 1})
        self.coins = mixed(coins + np.array([seed], np.uint64) * _STEP)
        words = np.concatenate([*items, np.zeros(STEPS, np.int32)])
        ends = np.cumsum([len(i) for i in items])
        owner = np.repeat(np.arange(len(items)), [len(i) for i in items])
        at = np.arange(len(owner))
        for step in range(steps - 1):
            at = at + self._moves(words[at], step)
        # Of each item's places a random one is read, out of those where the walk stays inside and reads enough words.
        read = np.minimum(at - np.arange(len(owner)), LEAST_READ - 1)
        place = np.lexsort((random.random(len(owner)), -np.where(at < ends[owner], read, -1), owner))
        starts = place[ends - [len(i) for i in items]]
        self.skipped = dict(zip(numbers, (starts - (ends - [len(i) for i in items])).tolist(), strict=True))
        self.first = np.zeros(len(coins), bool)
        self.first[words[starts]] = True
        self.filters = [np.ones(1 << FILTER_BITS, bool) for _ in self.sampled]
        reached: list[np.ndarray] = []
        _, keys = self.keys(words, starts, reached)
        for held, short in zip(self.filters, reached, strict=True):
            held[:] = False
            held[short] = True
        self.items = defaultdict(list)
        for item, key in zip(numbers, keys.tolist(), strict=True):
            self.items[key].append(item)

    def _moves(self, words: np.ndarray, step: int) -> np.ndarray:
        """1 where the walk goes on to the next word after ``step``, by a coin that depends on the word and the step."""
        return ((self.coins[words] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)

    def keys(self, words: np.ndarray, starts: np.ndarray, reached: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The starts of windows whose key may be an item's, with their keys.

        A window is dropped at the first sampled step at which no item has the
        same beginning of a key; ``reached`` receives these beginnings.
        """
        at, keys = starts, np.zeros(len(starts), np.uint64)
        for step in range(self.steps):
            if step in self.sampled:
                keys = mixed(keys * _STEP + words[at].astype(np.uint64) + np.uint64(1))
                short = keys >> np.uint64(64 - FILTER_BITS)
                if reached is not None:
                    reached.append(short)
                held = np.flatnonzero(self.filters[self.sampled.index(step)][short])
                starts, at, keys = starts[held], at[held], keys[held]
            at = at + self._moves(words[at], step)
        return starts, keys


class PassageFinder:
    """Finds passages of a block of benchmark items (item_id, text) in texts."""

    def __init__(self, items: list[tuple[int, str]], most_edits: float = MOST_EDITS, repeats: int = REPEATS):
        split = [(i, words) for i, words in ((i, plain_words(t)) for i, t in items) if words]
        # Words that no item has are all 0.
        self.ids = {w: n for n, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        coins = np.array([0, *map(xxhash.xxh3_64_intdigest, self.ids)], np.uint64)
        self.items = [(i, np.array([self.ids[w] for w in words], np.int32)) for i, words in split]
        self.distinct = [set(item.tolist()) for _, item in self.items]
        self.most_edits = most_edits
        # A walk reads no more words than it has steps, so those for short items take fewer.
        by_steps = defaultdict(list)
        for n, (_, item) in enumerate(self.items):
            by_steps[min(len(item), STEPS)].append(n)
        self.walks = [_Walk(own, [self.items[n][1] for n in own], steps, seed, coins)
                      for steps, own in by_steps.items() for seed in range(repeats)]

    def find(self, texts: Iterable[str | None]) -> Iterator[list[dict]]:
        """For each text, its best match of each item it holds: item_id, first word and edits."""
        batch, size = [], 0
        for text in texts:
            words = plain_words(text)
            batch.append(np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words)))
            size += len(batch[-1])
            if size >= BATCH_WORDS:
                yield from self._find(batch)
                batch, size = [], 0
        yield from self._find(batch)

    def _find(self, texts: list[np.ndarray]) -> Iterator[list[dict]]:
        ends = np.cumsum([0, *map(len, texts)])
        words = np.concatenate([*texts, np.zeros(STEPS, np.int32)])
        found: list[dict[int, tuple]] = [{} for _ in texts]
        tried = set()
        for walk in self.walks:
            starts, keys = walk.keys(words, np.flatnonzero(walk.first[words[:-STEPS]]))
            for start, key in zip(starts.tolist(), keys.tolist(), strict=True):
                for n in walk.items.get(key, ()):
                    text = int(np.searchsorted(ends, start, "right")) - 1
                    item_id, item = self.items[n]
                    first = start - int(ends[text]) - walk.skipped[n]
                    if (text, item_id, first) in tried or found[text].get(item_id, (1,))[0] == 0:
                        continue
                    tried.add((text, item_id, first))
                    allowed = int(self.most_edits * len(item))
                    low = max(0, first - allowed)
                    window = texts[text][low:max(0, first + len(item) + allowed)]
                    # Each word of the item that the window lacks takes an edit.
                    if len(self.distinct[n].difference(window.tolist())) > allowed:
                        continue
                    edits, end = least_edits(item, window)
                    if edits <= allowed:
                        match = (edits, max(0, low + end - len(item)))
                        found[text][item_id] = min(match, found[text].get(item_id, match))
        for matches in found:
            yield [{"item_id": i, "start": s, "edits": e} for i, (e, s) in sorted(matches.items())]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_passages(text: F.Column, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> F.Column:
    """Benchmark items (item_id, text) that each text holds: an array of item_id, start (word) and edits.

    An item is held if some run of the text's words is at most ``most_edits``
    word edits per item word away from it; case and punctuation don't count.
    Per item the match with the fewest edits is given. Unedited passages are
    always found, and of those with the most edits all but about one in 1000. Items of fewer than five
    words must be held word by word, and items without words are held nowhere.
    Scripts without spaces between words are compared character by character.
    NULL and empty texts hold nothing, and repeated items are each reported.

    The items travel to the tasks in blocks of about a megabyte, each a function
    of its own over the same texts, so no block grows with the benchmark.
    """

    def matches(block: list[tuple[int, str]]) -> F.Column:
        @F.arrow_udf(MATCHES)
        def held(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = PassageFinder(block, most_edits)
            for texts in batches:
                yield pa.array(finder.find(t.as_py() for t in texts), _MATCHES)

        return held(text)

    return F.concat(F.array().cast(MATCHES), *map(matches, _blocks(benchmark)))


def contaminated(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """One row per document (doc_id, text) and benchmark item it holds: doc_id, item_id, start, edits."""
    return docs.select("doc_id", F.explode(benchmark_passages(F.col("text"), benchmark, most_edits)).alias("m")).select(
        "doc_id", "m.*")


def decontaminated(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no benchmark item."""
    return docs.where(F.size(benchmark_passages(F.col("text"), benchmark, most_edits)) == 0)
