"""Stretches of words that repeat with a period, found with an enhanced suffix array.

A run is a stretch that repeats its first q words over and over and cannot be made
longer. Its last two periods form a square whose halves part right after q words. In the
suffix array these halves are two suffixes that share exactly q words, so they lie in
different children of the LCP interval of depth q. For every interval, each suffix of all
children but the largest looks up, through the inverse suffix array, whether the suffix
q words before or after it lies in the interval too (Stoye and Gusfield, 2002). A square
found this way is rotated to the left as far as it goes, which gives the whole run.

Short documents share one suffix array, in which words of different documents never
compare as equal. Every document is handled whole, in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_EXPONENT = 4
MIN_LENGTH = 6
# Words after which a suffix array takes no further document.
ARRAY_WORDS = 1 << 17
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class SuffixArray:
    """Suffixes of ``codes`` in order, with the LCP of neighbours.

    ``levels[i]`` numbers the suffixes so that two numbers are equal exactly when the
    suffixes share their first 2**i codes. The last level is the inverse suffix array.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.order = np.argsort(codes, kind="stable")
        self.lcp = np.zeros(n, np.int64)
        rank = np.full(n + 1, -1, np.int64)  # the empty suffix comes before all others
        sorted_codes = codes[self.order]
        new = np.ones(n, bool)
        new[1:] = sorted_codes[1:] != sorted_codes[:-1]
        rank[self.order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        self.levels = [rank]
        while not new.all():
            # Only suffixes that still tie with a neighbour are sorted again.
            tied = np.flatnonzero(~(new & np.append(new[1:], True)))
            width, rank = 1 << (len(self.levels) - 1), self.levels[-1]
            at = self.order[tied]
            keys = rank[at] * (n + 1) + rank[at + width] + 1
            by_key = np.argsort(keys, kind="stable")
            at, keys = at[by_key], keys[by_key]
            self.order[tied] = at
            parted = np.ones(len(at), bool)
            parted[1:] = keys[1:] != keys[:-1]
            fresh = np.flatnonzero(parted & ~new[tied])
            self.lcp[tied[fresh]] = width + self.common(at[fresh - 1] + width, at[fresh] + width)
            new[tied] |= parted
            rank = rank.copy()
            rank[at] = np.maximum.accumulate(np.where(parted, tied, 0))
            self.levels.append(rank)

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many codes agree from ``a`` and ``b`` on or, with ``back``, right before them.
        The places must differ within the codes that the last level tells apart."""
        shared = np.zeros(len(a), np.int64)
        for i in reversed(range(len(self.levels))):
            step, rank = 1 << i, self.levels[i]
            if back:
                x, y = a - shared - step, b - shared - step
                same = (x >= 0) & (y >= 0) & (rank[np.maximum(x, 0)] == rank[np.maximum(y, 0)])
            else:
                same = rank[np.minimum(a + shared, len(rank) - 1)] == rank[np.minimum(b + shared, len(rank) - 1)]
            shared += step * same
        return shared


def _intervals(lcp: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last suffix and depth of every LCP interval deeper than 0, and the
    interval of each place in ``lcp`` (-1: none)."""
    first, last, depths, of = [], [], [], []
    open_depths, open_ids = [0], [-1]
    for place, depth in enumerate(lcp.tolist()):
        start = place - 1
        while open_depths[-1] > depth:
            open_depths.pop()
            closed = open_ids.pop()
            last[closed], start = place - 1, first[closed]
        if open_depths[-1] < depth:
            open_depths.append(depth)
            open_ids.append(len(first))
            first.append(start)
            last.append(len(lcp) - 1)
            depths.append(depth)
        of.append(open_ids[-1])
    return tuple(np.array(x, np.int64) for x in (first, last, depths, of))


def _squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word does not continue."""
    first, last, depths, of = _intervals(suffixes.lcp)
    n, rank = len(suffixes.order), suffixes.levels[-1]
    places = np.flatnonzero(of >= 0)
    ids = np.concatenate([np.arange(len(first)), of[places]])
    starts = np.concatenate([first, places])
    by_start = np.argsort(ids * n + starts, kind="stable")
    ids, starts = ids[by_start], starts[by_start]
    final = np.append(ids[1:] != ids[:-1], True)[: len(ids)]
    ends = np.where(final, last[ids], np.append(starts[1:], 0)[: len(ids)] - 1)
    sizes = ends - starts + 1
    # The last child by size is the largest of its interval and is left out.
    by_size = np.argsort(ids * (n + 1) + sizes, kind="stable")
    small = by_size[~final]
    sizes = sizes[small]
    child = np.repeat(small, sizes)
    offset = np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, depth = suffixes.order[starts[child] + offset], depths[ids[child]]
    found = []
    for other, start in ((at + depth, at), (at - depth, at - depth)):
        place = rank[np.clip(other, 0, n)]
        inside = (other >= 0) & (first[ids[child]] <= place) & (place <= last[ids[child]])
        branching = inside & ((place < starts[child]) | (place > ends[child]))
        found.append(start[branching] * (n + 1) + depth[branching])
    found = np.unique(np.concatenate(found))
    return found // (n + 1), found % (n + 1)


def find_runs(codes: np.ndarray, min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> np.ndarray:
    """``start, length, period`` of every run in ``codes``, by start, then period. A run
    has its smallest period and at least ``min_exponent`` (2 or more) periods."""
    if len(codes) < 2:
        return np.zeros((0, 3), np.int64)
    suffixes = SuffixArray(codes)
    start, period = _squares(suffixes)
    end = start + 2 * period
    start = start - suffixes.common(start, start + period, back=True)
    # A multiple of a run's period gives the same stretch again.
    by_period = np.lexsort((period, end, start))
    start, end, period = start[by_period], end[by_period], period[by_period]
    keep = np.ones(len(start), bool)
    keep[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep &= end - start >= np.maximum(min_length, min_exponent * period)
    runs = np.stack([start, end - start, period], axis=1)[keep]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` words that some run holds after its first period."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps)[:n] > 0


def _collapse(texts: list[list[bytes]], min_exponent: int, min_length: int) -> Iterator[tuple]:
    """Number of words, runs and collapsed text of each document, given by its words."""
    lengths = np.array([len(words) for words in texts], np.int64)
    known: dict[bytes, int] = {}
    words = np.array([known.setdefault(w, len(known)) for text in texts for w in text], np.int64)
    codes = words + np.repeat(np.arange(len(texts)), lengths) * max(len(known), 1)
    runs = find_runs(codes, min_exponent, min_length)
    kept = ~_repeated_words(runs, len(codes))
    starts = np.cumsum(lengths) - lengths
    cuts = np.searchsorted(runs[:, 0], np.append(starts, len(codes)))
    for i, text in enumerate(texts):
        own = runs[cuts[i] : cuts[i + 1]] - [starts[i], 0, 0]
        if len(own):
            text = compress(text, kept[starts[i] : starts[i] + lengths[i]].tolist())
        yield int(lengths[i]), own, b" ".join(text)


def periodic_runs(docs: DataFrame, min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space and compared exactly. ``runs`` lists
    ``start`` (word number from 0), ``length`` and ``period``, by start, then period.
    ``collapsed`` is the text with each run cut to its first period, its words joined by
    single spaces. A null, empty or blank text has no words, no runs and an empty
    ``collapsed``. Repeated rows and null ids are kept.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done: list[tuple] = []
            waiting: list[list[bytes]] = []
            size = 0
            for text in batch.column(1):
                waiting.append((text.as_py() or b"").split())
                size += len(waiting[-1])
                if size >= ARRAY_WORDS:
                    done += _collapse(waiting, min_exponent, min_length)
                    waiting, size = [], 0
            done += _collapse(waiting, min_exponent, min_length)
            counts, runs, texts = zip(*done) if done else ((), (), ())
            table = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
            offsets = np.cumsum([0, *map(len, runs)])
            fields = pa.StructArray.from_arrays([pa.array(c) for c in table.T], fields=list(RUNS.value_type))
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields, type=RUNS),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        search,
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_digests(found: DataFrame) -> DataFrame:
    """One flat row per document of :func:`periodic_runs`: the number of runs, the longest
    one (of equally long ones the first, then that of smallest period; nulls without any)
    and digests of all runs and of the collapsed text."""
    longest = F.sort_array(
        F.transform("runs", lambda r: F.struct((-r.length).alias("l"), r.start.alias("start"), r.period.alias("period")))
    )
    best = found.withColumn("_best", F.try_element_at(longest, F.lit(1)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_best.start").alias("start"),
        (-F.col("_best.l")).alias("length"),
        F.col("_best.period").alias("period"),
        F.expr("-_best.l * 1000 div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
