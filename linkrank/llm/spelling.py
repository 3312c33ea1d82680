"""Spelling variants: words one typing error apart, and the usual form of each.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such words share their first or their last half, so the vocabulary is dealt into groups
with a common half and a like length, and groups into cells of bounded size.

A cell is searched with a bit-sliced index. For every position and letter a bitset holds
the words with that letter there. All words of a length then read their letters together,
and four sets per word move along: words equal so far, and words with one error so far,
which go on at the same position (a replaced letter), one before it (a letter too many)
or one after it (a letter too few).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.ordering import join_per_key

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A form occurs at least this many times as often as its variant.
DOMINANCE = 2
# Words in one cell. Larger groups are cut into blocks, and each pair of blocks is a cell.
CELL_WORDS = 4096
# Groups of longer words are not packed together, as an index grows with its positions.
PACKED_LENGTH = 48
# Words that read their letters at a time.
READERS = 256


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters in every text, with A to Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.select("doc_id", F.translate("word", upper, upper.lower()).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the vocabulary of a table with one row per occurrence of ``word``."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def near_words(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of all near words in a list of distinct words, each pair both ways."""
    lengths = np.array([len(w) for w in words])
    longest = int(lengths.max(initial=1))
    letters = np.array(words, f"<U{longest}").view(np.uint32).reshape(len(words), longest)
    alphabet, letters = np.unique(letters, return_inverse=True)
    letters = letters.reshape(len(words), longest)
    places = np.arange(longest) * len(alphabet) + letters
    used = np.arange(longest) < lengths[:, None]
    slices, at = np.unique(places[used], return_inverse=True)
    # One bitset per position and letter; the last one is empty.
    width = -(-len(words) // 64) * 64
    members = np.zeros((len(slices) + 1, width), bool)
    members[at, np.nonzero(used)[0]] = True
    index = np.packbits(members, axis=1, bitorder="little").view("<u8")

    def slice_of(shift: int) -> np.ndarray:
        wanted = places + shift * len(alphabet)
        found = np.minimum(np.searchsorted(slices, wanted), len(slices) - 1)
        return np.where(slices[found] == wanted, found, len(slices))

    before, here, after = (slice_of(shift) for shift in (-1, 0, 1))

    def of_length(n: int) -> np.ndarray:
        return np.packbits(np.append(lengths == n, np.zeros(width - len(words), bool)), bitorder="little").view("<u8")

    for n in np.unique(lengths[lengths > 0]):
        readers = np.flatnonzero(lengths == n)
        for start in range(0, len(readers), READERS):
            rows = readers[start : start + READERS]
            equal = np.full((len(rows), width // 64), ~np.uint64(0))
            replaced, added, missing = (np.zeros_like(equal) for _ in range(3))
            for i in range(n):
                same = index[here[rows, i]]
                missing = (missing | equal) & index[after[rows, i]]
                added = (added & index[before[rows, i]]) | equal
                replaced = (replaced & same) | (equal & ~same)
                equal &= same
            near = (replaced & of_length(n)) | (added & of_length(n - 1)) | ((missing | equal) & of_length(n + 1))
            row, block = np.nonzero(near)
            bits = np.unpackbits(near[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, bit = np.nonzero(bits)
            yield rows[row[which]], block[which] * 64 + bit


def _search_cell(cell: pa.Table) -> pa.Table:
    """Near pairs of a cell. A pair may share both halves and lie in cells for two lengths;
    it counts for the shorter word's length, and by the last half only if the first ones differ."""
    rows = cell.to_pydict()
    numbers: dict[str, int] = {}
    for word in rows["word"]:
        numbers.setdefault(word, len(numbers))
    words = list(numbers)
    counts = dict(zip(rows["word"], rows["n"], strict=True))
    # The groups and blocks through which a word came into this cell.
    entries: dict[str, dict[tuple[int, bool], tuple[int, bool]]] = {}
    for word, size, last, block, crossed in zip(*(rows[c] for c in ("word", "size", "last", "block", "crossed")), strict=True):
        entries.setdefault(word, {})[size, last] = (block, crossed)
    found: list[tuple[str, str]] = []
    for a, b in near_words(words):
        for word, near in zip((words[i] for i in a), (words[i] for i in b), strict=True):
            size = min(len(word), len(near))
            last = word[: size // 2] != near[: size // 2]
            own, other = entries[word].get((size, last)), entries[near].get((size, last))
            if own and other and (own[0] != other[0]) == own[1]:
                found.append((word, near))
    return pa.table(
        {"word": pa.array([w for w, _ in found], pa.string()), "near": pa.array([x for _, x in found], pa.string()),
         "near_n": pa.array([counts[x] for _, x in found], pa.int64())}
    )


def near_pairs(counts: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, near, near_n``: all pairs of near words in the vocabulary ``word, n``, both ways."""
    # A near pair whose shorter word has ``size`` letters shares the first size // 2 letters
    # or the last size - size // 2; the longer word has at most one letter more.
    size = F.explode(F.sequence(F.greatest(F.length("word") - 1, F.lit(1)), F.length("word")))
    sized = counts.where(F.length("word") > 0).select("word", "n", size.alias("size"))
    half = F.expr("if(last, right(word, size - size div 2), left(word, cast(size div 2 as int)))")
    dealt = sized.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("last")).withColumn(
        "group", F.xxhash64("size", "last", half)
    )
    sizes = dealt.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    total, large = sizes.agg(F.sum("members"), F.max("members")).first()
    cells = max(1, -(-(total or 0) // cell_words))
    blocks = F.lit(1)
    if (large or 0) > cell_words:
        hot = sizes.where(F.col("members") > cell_words).select(F.col("group").alias("_group"), "members").checkpoint()
        dealt = join_per_key(dealt, hot, F.col("group") == F.col("_group"), "left")
        blocks = F.coalesce(F.ceil(F.col("members") * 2 / cell_words), F.lit(1))
    dealt = dealt.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    packed = F.when((F.col("blocks") == 1) & (F.col("size") <= PACKED_LENGTH), F.pmod("group", F.lit(cells))).otherwise(F.col("group"))
    placed = dealt.select(
        "word", "n", "size", "last", "block", packed.alias("cell"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).select(
        "word", "n", "size", "last", "block", "cell",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") != F.col("other")).alias("crossed"),
    )
    return placed.groupBy("cell", "low", "high").applyInArrow(_search_cell, "word string, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where following forms ends. Each round doubles the
    steps; a form is at least twice as common as its variant, so chains are short."""
    known = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = known.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ).checkpoint()
        known = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return known


def spelling_variants(counts: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of a vocabulary ``word, n``.

    ``n_near`` counts the near words. ``form`` is the most common of them (of equally
    common ones the smallest) if it is at least :data:`DOMINANCE` times as common as the
    word, ``form_n`` its count; both are null otherwise. ``root`` is where following forms
    ends, the word itself if it has none. Words must be distinct; a null word is left out.
    Words and lengths go by code points.
    """
    counts = counts.where("word is not null").select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    nearest = near_pairs(counts, cell_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= F.col("n") * DOMINANCE
    forms = counts.join(nearest, "word", "left").select(
        "word",
        F.when(usual, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    ).checkpoint()
    return forms.join(_last_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
