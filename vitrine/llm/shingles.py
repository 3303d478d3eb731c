"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Characters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
SPACELESS = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of a text.

    A-Z are lower-cased and words are separated by ASCII white space. A text of
    fewer words has its whole word sequence as its one shingle; a text without
    words, or NULL, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    shingles = np.zeros(count, np.uint64)
    for i in range(width):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    # Sorting in place and dropping repeats takes a fraction of np.unique's time, which hashes integers first.
    shingles = mixed(shingles)
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]
