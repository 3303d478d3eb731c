"""Language identification by character n-gram models with Kneser-Ney smoothing.

Each language has an interpolated Kneser-Ney model of character 4-grams, counted
over all of its documents. The models are stored as sorted arrays of hashed
n-grams, which tasks read. A text gets the language under which its cross-entropy per character is
lowest, and counts as unusual if that is higher than for nearly all documents of
the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.shingles import mixed
from vitrine.plans.lineage import checkpointed, run_dir
from vitrine.sources import storage_of

ORDER = 4
DISCOUNT = 0.75
USUAL_SHARE = 0.999
# Width of the cells in which cross-entropies are counted.
CELL = 0.001
# Characters whose evidence counts fully towards the score's certainty.
SCORE_CHARS = 20
BATCH_CHARS = 1_000_000
PENDING_NGRAMS = 500_000
INDEX_BITS = 18
FIRST_BIT = np.uint64(1 << 63)
UNKNOWN = "und"

PREDICTION = "struct<lang: string, score: double, cross_entropy: double>"
_PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("cross_entropy", pa.float64())])


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the texts in lower case as 16-bit codes, and where each text starts, with the end as the last start.

    Letters beyond 16 bits share the 6,400 codes of the private use area.
    Non-letters become spaces, one for each run of them. Every text starts with
    three spaces, so each of its letters ends a 4-gram; the next start closes it.
    """
    pad = ORDER - 1
    lower = [(t or "").lower() for t in texts]
    gap = " " * pad
    points = np.frombuffer(f"{gap}{gap.join(lower)}{gap}".encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0, *(len(t) + pad for t in lower)])
    points = np.where(_letters()[points], points, np.uint32(32))
    points = np.where(points > 0xFFFF, 0xE000 + points % 6400, points)
    kept = np.ones(len(points), bool)
    kept[1:] = (points[1:] != 32) | (points[:-1] != 32)
    kept[(starts[:, None] + np.arange(pad)).ravel()] = True
    return points[kept], (np.cumsum(kept) - 1)[starts]


def _hashes(columns: Iterable[np.ndarray], rows: int) -> np.ndarray:
    """One hash per n-gram, given its characters column by column."""
    found = np.zeros(rows, np.uint64)
    for column in columns:
        found = found * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1)
    return mixed(found)


def own_windows(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the 4-grams that lie in one text, and how many each text has."""
    own = np.ones(len(points) - ORDER + 1, bool)
    own[(starts[1:, None] - np.arange(1, ORDER - 1)).ravel()] = False
    return np.flatnonzero(own), np.maximum(np.diff(starts) - (ORDER - 2), 0)


def _batches(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text or "")
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, ngram, n) of (lang, text) rows, summed over as many rows as memory allows."""
    pending: Counter = Counter()

    def rows() -> pa.RecordBatch:
        keys, counts = list(pending), list(pending.values())
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()),
                                           pa.array([k[1] for k in keys], pa.string()),
                                           pa.array(counts, pa.int64())], ["lang", "ngram", "n"])

    for batch in batches:
        langs = batch.column(0)
        for lang in langs.unique():
            texts = batch.column(1).filter(pa.compute.equal(langs, lang))
            for part in _batches(t.as_py() for t in texts):
                points, starts = code_points(part)
                at, _ = own_windows(points, starts)
                packed = np.sort(sum(points[i:len(points) - ORDER + 1 + i].astype(np.uint64) << np.uint64(16 * i)
                                     for i in range(ORDER))[at])
                first = np.flatnonzero(np.diff(packed, prepend=~packed[:1]))
                text = packed[first].tobytes().decode("utf-16-le")
                for i, n in enumerate(np.diff(first, append=len(packed)).tolist()):
                    pending[lang.as_py(), text[ORDER * i:ORDER * (i + 1)]] += n
            if len(pending) > PENDING_NGRAMS:
                yield rows()
                pending.clear()
    yield rows()


def ngram_counts(docs: DataFrame) -> DataFrame:
    """(lang, size, ngram, n): 4-gram counts, and for shorter n-grams the number of characters seen before them."""
    longest = checkpointed(docs.select("lang", "text").mapInArrow(_count, "lang string, ngram string, n long")
                           .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    orders, grams = longest.withColumn("size", F.lit(ORDER)), longest
    for size in range(ORDER - 1, 0, -1):
        grams = grams.groupBy("lang", F.expr(f"substring(ngram, 2, {size})").alias("ngram")).agg(F.count("n").alias("n"))
        orders = orders.unionByName(grams.withColumn("size", F.lit(size)))
    return orders


def _per_lang(rows: DataFrame, key: str, value: F.Column, langs: list[str], default: float) -> DataFrame:
    """(key, values): ``value`` of each key in every language, in the order of ``langs``, or ``default``.

    ``rows`` has each key at most once per language.
    """
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", value)))
    return rows.groupBy(key).agg(by_lang.alias("by_lang")).select(key, F.transform(
        F.array(*map(F.lit, langs)), lambda lang: F.coalesce(F.col("by_lang")[lang], F.lit(default))).alias("values"))


def ngram_probabilities(counts: DataFrame, langs: list[str], characters: int) -> DataFrame:
    """(kind, text, values): Kneser-Ney models as arrays with one value per language.

    For each of the ``ngrams`` in ``counts`` (lang, size, ngram, n) the values are
    the probabilities of its last character after the others. For each of their
    ``contexts``, the characters before the last, they are the weights of what
    an n-gram without the first character gives. ``characters`` is the number of
    different ones.
    """
    before = F.expr("substring(ngram, 1, length(ngram) - 1)").alias("before")
    own = counts.select("lang", "ngram", "n", before)
    contexts = own.groupBy("lang", "before").agg(F.sum("n").alias("total"), F.count("n").alias("kinds"))
    weights = checkpointed(_per_lang(contexts, "before", DISCOUNT * F.col("kinds") / F.col("total"), langs, 1.0))
    share = F.greatest(F.col("n") - DISCOUNT, F.lit(0)) / F.col("total")
    shares = _per_lang(own.join(contexts, ["lang", "before"]), "ngram", share, langs, 0.0)
    shares = checkpointed(shares.select("*", before).join(weights.toDF("before", "weights"), "before"))
    even = F.array_repeat(F.lit(1 / (characters + 1)), len(langs))
    shorter = counts.sparkSession.range(1).select(F.lit("").alias("rest"), even.alias("shorter"))
    models = weights.select(F.lit("contexts").alias("kind"), F.col("before").alias("text"), "values")
    for size in range(1, ORDER + 1):
        rest = shares.where(F.length("ngram") == size).withColumn("rest", F.substring("ngram", 2, size - 1))
        found = checkpointed(rest.join(shorter, "rest").select("ngram", F.transform(
            "values", lambda p, i: p + F.get("weights", i) * F.get("shorter", i)).alias("values")))
        models = models.unionByName(found.select(F.lit("ngrams").alias("kind"), F.col("ngram").alias("text"), "values"))
        shorter = found.toDF("rest", "shorter")
    return models


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, size, hash, values) of (kind, text, values) rows, where size is the text's length.

    The hashes' first bit is flipped, so that they sort as signed numbers too.
    """
    for batch in batches:
        sizes = pa.compute.utf8_length(batch.column(1)).to_numpy()
        for size in np.unique(sizes):
            kinds, texts, values = batch.filter(pa.array(sizes == size)).columns
            chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(texts), size)
            hashes = (_hashes(chars.T, len(chars)) ^ FIRST_BIT).view(np.int64)
            yield pa.RecordBatch.from_arrays([kinds, pa.array(np.full(len(texts), size, np.int32)), pa.array(hashes),
                                              values.cast(pa.list_(pa.float32()))], ["kind", "size", "hash", "values"])


class _Table:
    """Values by hash: a sorted array of hashes and one row of values, a value per language, for each."""

    def __init__(self, address: str, width: int):
        files, path = storage_of(address)
        # Each file is sorted, and so are the files by their names.
        stored = parquet.read_table(path, filesystem=files)
        self.hashes = stored["hash"].to_numpy().view(np.uint64) ^ FIRST_BIT
        # Where the hashes with the same first bits begin: most look-ups end there.
        self.begins = np.searchsorted(self.hashes, np.arange(1 << INDEX_BITS, dtype=np.uint64) << np.uint64(64 - INDEX_BITS))
        self.begins = np.minimum(self.begins, len(self.hashes) - 1).astype(np.int32)
        self.values = np.ones((len(self.hashes) + 1, width), np.float32)
        self.values[:-1] = pa.compute.list_flatten(stored["values"]).to_numpy().reshape(-1, width)

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash; the last row, of ones, for hashes that aren't there."""
        at = self.begins[hashes >> np.uint64(64 - INDEX_BITS)]
        rest = np.flatnonzero(self.hashes[at] != hashes)
        later = np.minimum(np.searchsorted(self.hashes, hashes[rest]), len(self.hashes) - 1)
        at[rest] = np.where(self.hashes[later] == hashes[rest], later, len(self.hashes))
        return at


@lru_cache(maxsize=1)
def _load(folder: str, width: int) -> tuple[dict[int, _Table], dict[int, _Table], np.ndarray]:
    """The tables stored in ``folder``, read once by each process: n-grams, contexts and log-probabilities of all 4-grams."""
    ngrams = {size: _Table(f"{folder}/kind=ngrams/size={size}", width) for size in range(1, ORDER + 1)}
    contexts = {size: _Table(f"{folder}/kind=contexts/size={size - 1}", width) for size in range(1, ORDER + 1)}
    return ngrams, contexts, np.log(ngrams[ORDER].values[:-1])


class LanguageModels:
    """Interpolated Kneser-Ney models of several languages over the same hashed n-grams.

    An object holds only the models' address. The tables stay in the shared
    folder until a process scores its first text.
    """

    def __init__(self, folder: str, langs: list[str]):
        self.folder, self.langs = folder, langs

    @property
    def ngrams(self) -> dict[int, _Table]:
        return _load(self.folder, len(self.langs))[0]

    @property
    def contexts(self) -> dict[int, _Table]:
        return _load(self.folder, len(self.langs))[1]

    @property
    def known(self) -> np.ndarray:
        return _load(self.folder, len(self.langs))[2]

    def probabilities(self, chars: np.ndarray) -> np.ndarray:
        """Of each row's last character after the others, per language."""
        p = np.full((len(chars), len(self.langs)), 1 / (len(self.ngrams[1].hashes) + 1))
        for size in range(1, ORDER + 1):
            ngram = chars.T[ORDER - size:]
            rows = self.ngrams[size].rows(_hashes(ngram, len(chars)))
            weights = self.contexts[size].values[self.contexts[size].rows(_hashes(ngram[:-1], len(chars)))]
            seen = (rows < len(self.ngrams[size].hashes))[:, None]
            p = np.where(seen, self.ngrams[size].values[rows], weights * p)
        return p

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log-probability per character of each text and language, and each text's characters."""
        points, starts = code_points(texts)
        at, counts = own_windows(points, starts)
        last = len(points) - ORDER + 1
        rows = self.ngrams[ORDER].rows(_hashes((points[i:last + i] for i in range(ORDER)), last)[at])
        new = np.flatnonzero(rows == len(self.known))
        logs = self.known[np.minimum(rows, len(self.known) - 1)]
        logs[new] = np.log(self.probabilities(points[at[new][:, None] + np.arange(ORDER)]))
        sums = np.add.reduceat(logs, np.cumsum([0, *counts[:-1]]), axis=0, dtype=np.float64)
        letters = np.diff(np.concatenate(([0], np.cumsum(points != 32)))[starts])
        return -sums / counts[:, None], np.where(letters > 0, counts, 0)

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, float | None]]:
        """Language, score and cross-entropy of each text."""
        for batch in _batches(texts):
            if not self.langs:
                yield from ((UNKNOWN, 0.0, None) for _ in batch)
                continue
            entropy, chars = self.cross_entropies(batch)
            best = entropy.argmin(axis=1)
            lowest = entropy[np.arange(len(batch)), best]
            odds = np.exp((lowest[:, None] - entropy) * np.minimum(chars, SCORE_CHARS)[:, None])
            for lang, score, low, n in zip(best.tolist(), (1 / odds.sum(axis=1)).tolist(), lowest.tolist(), chars.tolist(),
                                           strict=True):
                yield (self.langs[lang], score, low) if n else (UNKNOWN, 0.0, None)


def language_of(text: F.Column, models: LanguageModels) -> F.Column:
    """lang, score and cross_entropy of each text under the models."""

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = list(models.predict(t.as_py() for t in texts))
            columns = zip(*found, strict=True) if found else [()] * 3
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PREDICTION, strict=True)],
                                             fields=list(_PREDICTION))

    return predict(text)


def learn_languages(docs: DataFrame) -> LanguageModels:
    """Models of the languages that ``docs`` (lang, text) name, from all of their texts. A NULL lang teaches nothing.

    Tasks compute the probabilities and store them, sorted by hash, in the
    session's shared folder; of the n-grams none passes through the driver.
    """
    folder = run_dir(docs.sparkSession, "language-models")
    counts = checkpointed(ngram_counts(docs.where("lang IS NOT NULL AND text IS NOT NULL")))
    langs, characters = counts.where("size = 1").agg(F.sort_array(F.collect_set("lang")), F.count_distinct("ngram")).first()
    if langs:
        order = ["kind", "size", "hash"]
        ngram_probabilities(counts, langs, characters).mapInArrow(
            _hashed, "kind string, size int, hash long, values array<float>").repartitionByRange(*order).sortWithinPartitions(
            *order).write.partitionBy("kind", "size").parquet(folder)
    return LanguageModels(folder, langs)


def usual_limits(scored: DataFrame) -> dict[str, float]:
    """Per language the cross-entropy that 99.9 % of all ``scored`` texts (lang, cross_entropy) reach at most.

    Texts are counted in narrow cells first, so only those in the cells around the limit are put in order.
    """
    cell = F.floor(F.col("cross_entropy") / CELL).alias("cell")
    values = checkpointed(scored.where("cross_entropy IS NOT NULL").groupBy("lang", "cross_entropy").agg(
        F.count(F.lit(1)).alias("n")))
    lang = Window.partitionBy("lang")
    cells = values.groupBy("lang", cell).agg(F.sum("n").alias("rows")).select(
        "*", F.sum("rows").over(lang.orderBy("cell")).alias("up_to"),
        (USUAL_SHARE * (F.sum("rows").over(lang) - 1)).alias("place"))
    around = cells.where((F.col("up_to") > F.floor("place")) & (F.col("up_to") - F.col("rows") <= F.ceil("place")))
    ranked = values.select("*", cell).join(around, ["lang", "cell"]).withColumn(
        "end", F.min(F.col("up_to") - F.col("rows")).over(lang) + F.sum("n").over(lang.orderBy("cross_entropy")))
    at = lambda place: F.min(F.when(F.col("end") > place(F.col("place")), F.col("cross_entropy")))
    limits = ranked.groupBy("lang").agg(F.first("place").alias("place"), at(F.floor).alias("low"), at(F.ceil).alias("high"))
    between = (F.ceil("place") - F.col("place")) * F.col("low") + (F.col("place") - F.floor("place")) * F.col("high")
    return dict(map(tuple, limits.select("lang", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between)).collect()))


def identify_languages(docs: DataFrame, learned: DataFrame) -> DataFrame:
    """Language of each document (doc_id, text), learned from ``learned`` (doc_id, lang, text).

    Returns one row per document: doc_id, lang_pred, score (0 to 1, the share of
    the best language among all), cross_entropy and ``usual``. The last says
    whether the cross-entropy is no higher than that of 99.9 % of the
    language's documents, measured on all learned ones; callers who would rather
    have no answer than a doubtful one drop the rest.

    NULL texts and texts without a letter are ``und`` with score 0 and not
    usual, as is everything when nothing could be learned. Languages that tie go
    by name. Repeated rows get equal answers; an empty table gives an empty result.
    """
    models = learn_languages(learned)
    limit = F.lit(None).cast("double")
    scored = learned.select(language_of(F.col("text"), models).alias("p")).select("p.*")
    for lang, most in sorted(usual_limits(scored).items()):
        limit = F.when(F.col("p.lang") == lang, F.lit(most)).otherwise(limit)
    return docs.select("doc_id", language_of(F.col("text"), models).alias("p")).select(
        "doc_id", F.col("p.lang").alias("lang_pred"), "p.score", "p.cross_entropy",
        F.coalesce(F.col("p.cross_entropy") <= limit, F.lit(False)).alias("usual"))
