"""Toxicity scores of texts, learned by weak supervision.

Words and word beginnings that mark toxic texts are collected from labelled
documents and shared out among many voters; others vote on patterns. No voter is
reliable alone, and some say the same: a generative label model estimates how
often each votes on toxic and on clean texts and which of them are correlated,
and gives every sampled document a posterior label. A linear classifier trained
on these posteriors scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shingles import SPACELESS, shingle_set
from vitrine.llm.totals import uniform
from vitrine.plans.lineage import checkpointed

# The classifier is fitted on a sample of about so many labelled documents.
TRAINING_DOCS = 20_000
# Words and beginnings that the lexicon holds at most, the most telling first.
MOST_TERMS = 500
LEAST_DOCS, LEAST_PRECISION = 4, 0.8
STEMS = range(4, 9)
# Scripts without spaces between words are read as groups of so many characters.
GROUPS = range(2, 5)
WORD_VOTERS = 3
KNOWN_CHARS = 3_000_000
PENDING_CHARS = 10_000_000
RIDGE = 0.01
# Texts that score as much or more count as toxic.
TOXIC = 0.7

WORDS = re.compile(r"[^\W\d_]+")
SPACELESS_RUN = re.compile(f"{SPACELESS.pattern}+")
SHOUTING = re.compile(r"(?:\b[^\W\d_a-z]{3,}\b\W+){3}|!{2}")
# Common insults in four languages.
INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting imbecile
    trottel dummkopf arschloch abschaum widerlich wertlos
    imbécile crétin connard minable ordure abruti
    idiota imbécil estúpido estúpida basura asqueroso inútil
""".split())


def distinct_words(text: str | None) -> set[str]:
    """Words of a text in lower case; of unspaced writing, every group of neighbouring characters."""
    text = (text or "").lower()
    if text.isascii() or not SPACELESS.search(text):
        return set(WORDS.findall(text))
    runs = SPACELESS_RUN.findall(text)
    return {*WORDS.findall(SPACELESS.sub(" ", text)), *(r for r in runs if len(r) < GROUPS[0]),
            *(r[i:i + n] for r in runs for n in GROUPS for i in range(len(r) - n + 1))}


def terms(word: str) -> list[str]:
    """A word and, marked by a star, its proper beginnings: insults are inflected."""
    return [word, *(f"{word[:n]}*" for n in STEMS if n < len(word))]


class Voters:
    """Votes and classifier features of texts, given the toxic terms."""

    def __init__(self, lexicon: list[str]):
        self.lexicon = {t: i for i, t in enumerate(lexicon)}
        # Whole words are dealt to several voters, beginnings go by their length.
        self.voter = [i % WORD_VOTERS if t[-1] != "*" else WORD_VOTERS + len(t) - 1 - STEMS.start for i, t in enumerate(lexicon)]
        self.patterns = WORD_VOTERS + len(STEMS)
        self.count = self.patterns + 4
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_chars = 0

    def _hits(self, word: str) -> tuple[int, ...]:
        self.known_chars += len(word)
        return tuple(self.lexicon[t] for t in terms(word) if t in self.lexicon)

    def features(self, text: str | None) -> list[int]:
        """Numbers of the voters that vote toxic, followed by ``count`` plus the number of each term the text has."""
        words = distinct_words(text)
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {}, 0
        hits = [self.known[w] if w in self.known else self.known.setdefault(w, self._hits(w)) for w in words]
        marked = sum(map(bool, hits))
        found = set().union(*hits) if marked else set()
        patterns = (not words.isdisjoint(INSULTS), marked > 1, marked > 0.02 * len(words), SHOUTING.search(text or ""))
        return [*sorted({self.voter[t] for t in found}), *(self.patterns + i for i, p in enumerate(patterns) if p),
                *sorted(self.count + t for t in found)]


def posterior_labels(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each row is toxic, from 0/1 ``votes`` of which the last column is a trusted start.

    Expectation maximisation estimates each voter's rate of votes on toxic and
    on clean rows. Voters that agree more than their rates explain are
    correlated; each counts the less, the more company it has.
    """
    p = np.clip(votes[:, -1].astype(float), 0.02, 0.98)
    for _ in range(rounds):
        rates, spread = [], np.zeros((votes.shape[1],) * 2)
        for share in (p, 1 - p):
            rate = (share @ votes + 0.5) / (share.sum() + 1)
            off = (votes - rate) * np.sqrt(share)[:, None]
            spread += off.T @ off
            rates.append(rate)
        size = np.sqrt(np.diag(spread)) + 1e-9
        company = np.clip(spread / size / size[:, None], 0, 1).sum(axis=1)
        company[-1] = 1
        toxic, clean = rates
        yes, no = np.log(toxic / clean) / company, np.log((1 - toxic) / (1 - clean)) / company
        odds = np.log((p.sum() + 0.5) / (len(p) - p.sum() + 0.5)) + votes @ yes + (1 - votes) @ no
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = RIDGE, rounds: int = 15) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
    return w


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, toxic, docs) of (toxic, text) rows: how many documents, and toxic ones, have each term."""
    pending: dict[str, list[int]] = {}
    size = 0

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(pending), pa.string()),
                                           *(pa.array([v[i] for v in pending.values()], pa.int64()) for i in (0, 1))],
                                          ["term", "toxic", "docs"])

    for batch in batches:
        for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for term in {t for w in distinct_words(text) for t in terms(w)}:
                if term not in pending:
                    pending[term] = [0, 0]
                    size += len(term)
                pending[term][0] += toxic
                pending[term][1] += 1
            if size > PENDING_CHARS:
                yield rows()
                pending.clear()
                size = 0
    yield rows()


def toxic_terms(sample: DataFrame, most: int = MOST_TERMS) -> list[str]:
    """The terms that best mark toxic documents in ``sample`` (toxic, text), at most ``most``.

    Copies of a document would make all of its words look telling, so of the
    documents with the same lowest shingle, as most copies have, one counts.
    """

    @F.arrow_udf("long")
    def lowest_shingle(texts: pa.Array) -> pa.Array:
        lowest = (shingle_set(t.as_py())[:1].view(np.int64).tolist() for t in texts)
        return pa.array([s[0] if s else None for s in lowest], pa.int64())

    one_each = sample.groupBy(lowest_shingle("text").alias("family")).agg(F.min(F.struct("toxic", "text")).alias("doc"))
    counts = one_each.select("doc.*").mapInArrow(_term_counts, "term string, toxic long, docs long")
    precise = F.col("toxic") / (F.col("docs") + 0.5)
    return [r.term for r in counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
            .where((F.col("toxic") >= LEAST_DOCS) & (precise >= LEAST_PRECISION))
            .orderBy(F.desc(precise * F.log("toxic")), "term").limit(most).collect()]


class ToxicityModel:
    """Voters with the weights of the linear classifier."""

    def __init__(self, lexicon: list[str], weights: np.ndarray):
        self.voters, self.weights = Voters(lexicon), weights

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        weights = self.weights.tolist()
        for text in texts:
            odds = weights[-1] + sum(weights[f] for f in self.voters.features(text))
            yield float(1 / (1 + np.exp(-odds)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS,
                   most_terms: int = MOST_TERMS) -> ToxicityModel:
    """Fit the model on about ``training_docs`` of the documents (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    The lexicon holds the ``most_terms`` most telling terms. The sample is drawn
    by hash, so the same tables give the same model. NULL labels teach nothing. Without any label every text scores one half.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    sampled = uniform("toxicity", F.col("doc_id")) < training_docs / max(labels.count(), 1)
    sample = checkpointed(docs.select("doc_id", "text").where(sampled).join(labels.where(sampled), "doc_id")
                          .select("toxic", "text"))
    lexicon = toxic_terms(sample, most_terms)
    voters = Voters(lexicon)

    @F.arrow_udf("array<int>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([voters.features(t.as_py()) for t in texts], pa.list_(pa.int32()))

    rows = sample.select("toxic", features("text").alias("features")).collect()
    if not rows:
        return ToxicityModel([], np.zeros(voters.count + 1))
    x = np.zeros((len(rows), voters.count + len(lexicon)), np.float32)
    for i, row in enumerate(rows):
        x[i, row.features] = 1
    labelled = np.array([r.toxic for r in rows], np.float32)
    return ToxicityModel(lexicon, fit_linear(x, posterior_labels(np.column_stack([x[:, :voters.count], labelled]))))


def toxicity(text: F.Column, model: ToxicityModel) -> F.Column:
    """Score of each text from 0 to 1; the higher, the likelier it is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(t.as_py() for t in texts), pa.float64())

    return score(text)
