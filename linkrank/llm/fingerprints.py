"""Weighted fingerprints of texts by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For every
sample k a word draws r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1) from a hash of the
word and k, and gets (Ioffe, 2010)

    t = floor(ln(weight) / r + b),    ln a = ln c - r * (t - b + 1)

The word with the smallest ``a``, with its ``t``, is the sample. Two texts share a
sample with a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.

The draws depend on the word alone, so tasks remember them for a bounded number of
words. Texts are fingerprinted where they lie, without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard error of a likeness is at most 0.5 / sqrt(SAMPLES), here 0.045.
SAMPLES = 128
# Hex digits kept per sample: unlike samples agree by chance once in 16**4.
DIGITS = 4
# Words whose draws a task remembers, about 2 kB each.
REMEMBERED = 1 << 15
# Distinct words weighed at a time, which bounds memory on very long texts.
CHUNK = 1 << 12
# Equal samples added up in one expression: one long sum nests too deep for Spark's planner.
BLOCK = 16


def _mix(bits: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit values (the finaliser of SplitMix64)."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def _uniform(bits: np.ndarray, shift: int, width: int) -> np.ndarray:
    part = (bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return (part.astype(np.float64) + 0.5) * 2.0**-width


class WordDraws:
    """r, ln c and b of words for every sample."""

    def __init__(self, samples: int):
        seeds = _mix(np.arange(1, 2 * samples + 1, dtype=np.uint64))
        self.one, self.two = seeds[:samples], seeds[samples:]
        self.places: dict[bytes, int] = {}
        self.hashes = np.zeros(REMEMBERED, np.uint64)
        # ``once`` is ln a of a word that occurs once, for which t is 0.
        self.r, self.log_c, self.b, self.once = np.zeros((4, REMEMBERED, samples), np.float32)

    def places_of(self, words: list[bytes]) -> np.ndarray:
        """Rows of at most :data:`CHUNK` distinct words."""
        new = [word for word in words if word not in self.places]
        if len(self.places) + len(new) > REMEMBERED:
            self.places.clear()
            new = words
        if new:
            start = len(self.places)
            self.places.update(zip(new, range(start, start + len(new)), strict=True))
            rows = slice(start, start + len(new))
            self.hashes[rows] = hashes = np.array([xxhash.xxh64_intdigest(word) for word in new], np.uint64)
            one, two = _mix(hashes[:, None] ^ self.one), _mix(hashes[:, None] ^ self.two)
            r = -np.log(_uniform(one, 0, 32) * _uniform(one, 32, 32))
            log_c = np.log(-np.log(_uniform(two, 0, 24) * _uniform(two, 24, 24)))
            b = _uniform(two, 48, 16)
            self.r[rows], self.log_c[rows], self.b[rows], self.once[rows] = r, log_c, b, log_c - r * (1 - b)
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def smallest(self, words: list[bytes], weight: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """ln a and a name of the sampled pair, for every sample. No ``weight`` means 1."""
        at = self.places_of(words)
        if weight is None:
            t, log_a = None, self.once[at]
        else:
            r, b = self.r[at], self.b[at]
            t = np.floor(np.log(weight)[:, None] / r + b)
            log_a = self.log_c[at] - r * (t - b + 1)
        first = log_a.argmin(axis=0)
        column = np.arange(log_a.shape[1])
        steps = 0 if t is None else t[first, column].astype(np.uint64)
        return log_a[first, column], _mix(self.hashes[at[first]] + steps)

    def fingerprint(self, text: bytes | None) -> str:
        counts = Counter((text or b"").split())
        if not counts:
            return ""
        single = [word for word, n in counts.items() if n == 1]
        several = [word for word, n in counts.items() if n > 1]
        found = [self.smallest(single[i : i + CHUNK], None) for i in range(0, len(single), CHUNK)]
        for i in range(0, len(several), CHUNK):
            part = several[i : i + CHUNK]
            found.append(self.smallest(part, np.array([counts[word] for word in part], np.float32)))
        least, names = found[0]
        for log_a, others in found[1:]:
            names = np.where(log_a < least, others, names)
            least = np.minimum(log_a, least)
        return (names >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """The fingerprint of a text, :data:`DIGITS` hex digits a sample. Words part at ASCII
    white space. A null, empty or blank text has an empty fingerprint."""

    @F.arrow_udf("string")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        draws = WordDraws(samples)
        for batch in batches:
            yield pa.array([draws.fingerprint(t.as_py()) for t in batch.cast(pa.binary())], pa.string())

    return of_texts(text)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1: the estimate of the
    texts' generalised Jaccard similarity. Two texts without words are alike (1)."""
    equal = [
        (F.substring(a, 1 + k * DIGITS, DIGITS) == F.substring(b, 1 + k * DIGITS, DIGITS)).cast("int")
        for k in range(samples)
    ]
    same = sum(sum(equal[k : k + BLOCK]) for k in range(0, samples, BLOCK))
    return (
        F.when((a == "") & (b == ""), F.lit(1.0))
        .when((a == "") | (b == ""), F.lit(0.0))
        .otherwise(same / F.lit(float(samples)))
    )


def text_fingerprints(docs: DataFrame, key: str, text: str, samples: int = SAMPLES) -> DataFrame:
    """``key`` and ``fingerprint`` of every row, repeated rows and keys included."""
    return docs.select(key, fingerprint(F.col(text), samples).alias("fingerprint"))
