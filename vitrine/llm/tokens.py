"""Exact token counts of whole texts under a SentencePiece model."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from unicodedata import is_normalized

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = re.compile(r" +[^ ]+| +$")
BATCH_BYTES = 4_000_000
LONG_WORD = 100_000
KNOWN_CHARS = 20_000_000


class TokenCounter:
    """Token counts of texts, with the counts of common words kept between calls.

    The model writes a space as a mark in front of the word that follows, and
    none of its pieces holds such a mark after another character, so no merge
    crosses the start of a run of spaces: a text's tokens are those of its
    words, each encoded with the spaces before it. Very long words, as in scripts
    without spaces, are split between characters that no piece holds in a row.
    """

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size()))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces that span several words")
        self.known, self.known_chars = {"": 1}, 0

    @staticmethod
    def chunks(text: str) -> list[str]:
        """Words with the spaces before them, less the one space that the encoder adds itself."""
        if not text:
            return []
        text = " " + text.replace("▁", " ")
        words = text.split(" ")[1:]
        return words if "" not in words else [c[1:] for c in CHUNK.findall(text)]

    @cached_property
    def neighbours(self) -> set[str]:
        """All pieces of one character and all pairs of characters within pieces."""
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        return {p for p in pieces if len(p) == 1} | {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}

    def _parted(self, before: str, after: str) -> bool:
        """Whether no token can span the two characters, nor ``after`` and the mark that the encoder puts before a text."""
        held = self.neighbours
        return (before in held and after in held and before + after not in held and "▁" + after not in held
                and is_normalized("NFKC", before + after))

    def parts(self, word: str, most: int = LONG_WORD) -> list[str]:
        """A word in parts of about ``most`` characters, each after the first with one token more than it has in the word."""
        found, start = [], 0
        while len(word) - start > most:
            end = next((i for i in range(start + most, len(word)) if self._parted(word[i - 1], word[i])), len(word))
            found.append(word[start:end])
            start = end
        return [*found, word[start:]] if start < len(word) else found

    def count(self, texts: Iterable[str]) -> list[int]:
        split, added = [], []
        for text in texts:
            words = self.chunks(text)
            parts = [p for w in words for p in (self.parts(w) if len(w) > LONG_WORD else [w])] if len(text) > LONG_WORD else words
            split.append(parts)
            added.append(len(parts) - len(words))
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {"": 1}, 0
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, map(len, self.encoder.encode(new, num_threads=1)), strict=True))
        self.known_chars += sum(map(len, new))
        return [sum(map(self.known.__getitem__, parts)) - more for parts, more in zip(split, added, strict=True)]


def _batches(texts: Iterable[str], sizes: Iterable[int], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Group texts so that each group holds about ``most`` bytes, or one longer text; ``sizes`` are those of the texts."""
    batch, held = [], 0
    for text, size in zip(texts, sizes, strict=True):
        if batch and held + size > most:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += size
    if batch:
        yield batch


def token_count(text: F.Column, model_path: str) -> F.Column:
    """Tokens of each text under the SentencePiece model at ``model_path``, without begin or end tokens.

    Only the lengths come back from the Python workers. The model file is read
    once where the job is defined and travels with the function.
    """
    model = Path(model_path).read_bytes()

    @F.pandas_udf("long")
    def lengths(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        counter = TokenCounter(model)
        for texts, sizes in series:
            yield pd.Series([n for batch in _batches(texts, sizes) for n in counter.count(batch)], dtype="int64")

    return lengths(F.coalesce(text, F.lit("")), F.coalesce(F.octet_length(text), F.lit(0)))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``.

    A NULL or empty text has no tokens. Repeated rows are counted each; an empty
    table gives an empty result.
    """
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col("text"), model_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
