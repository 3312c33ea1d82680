"""Finding short benchmark items inside long documents.

An item is contained in a document if the document has at least 80% of the item's
five-word shingles. Against a whole long document the similarity of a short item is
close to zero, so the search is partitioned by size: items are grouped by their
number of shingles, and for each size class documents are cut into overlapping
windows about as long as its items. MinHash signatures then bring up the candidates,
and every candidate is verified on the shingles themselves. Items with few distinct
shingles for their class are too unlike any window; their shingles are looked up as
they are.

Documents are read once and never shuffled. Benchmarks go to the tasks in blocks of
bounded size, so a large benchmark means more passes and not a larger broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.files import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# A window shares at least 19% of its shingles with a contained item, so all of 64
# independent minima miss it once in about 700,000 cases.
SIGNATURE = 64
SMALLEST_CLASS = 16
# Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 32_000_000
# Shingles hashed at a time, a power of two; it bounds memory on very long texts.
CHUNK = 1 << 13
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
PLAIN = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))

_rng = np.random.default_rng(5)
_MULTIPLIERS = _rng.integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, SIGNATURE, dtype=np.uint64)
_PLACES = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[bytes]:
    """Words without ASCII case and punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).lower().split()


def shingles_of(words: list[bytes]) -> set[bytes]:
    """All runs of five words; fewer words are one shingle, no words none."""
    if not words:
        return set()
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    return {b" ".join(words[i : i + SHINGLE_WORDS]) for i in range(n)}


class WordHashes(dict):
    """Word hashes, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _shingle_hashes(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    one = np.array([hashes[w] for w in words], dtype=np.uint64)
    n = len(one) - SHINGLE_WORDS + 1
    if n < 1:
        return (one * _PLACES[: len(one)]).sum(dtype=np.uint64, keepdims=True)
    total = one[:n] * _PLACES[0]
    for i in range(1, SHINGLE_WORDS):
        total += one[i : i + n] * _PLACES[i]
    return total ^ (total >> np.uint64(32))


def _minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Signature of every ``width`` consecutive shingles, one row each."""
    parts = []
    for at in range(0, len(hashes), CHUNK):
        mixed = hashes[at : at + CHUNK, None] * _MULTIPLIERS + _OFFSETS
        parts.append(np.minimum.reduceat(mixed, np.arange(0, len(mixed), width), axis=0))
    return np.concatenate(parts)


class Lookup:
    """Items by hash value."""

    def __init__(self, values: dict[int, list[int]]):
        # A table over the values' low bits turns most look-ups into one read.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[np.fromiter(values, np.uint64) & np.uint64(len(self.seen) - 1)] = True
        self.values = dict(values)

    def items_of(self, hashes: np.ndarray) -> set[int]:
        hits = hashes[self.seen[hashes & np.uint64(len(self.seen) - 1)]]
        return {item for value in hits.tolist() for item in self.values.get(value, ())}


class ItemIndex:
    """Signatures and shingles of a block of benchmark items."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.items = []
        found: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        single: dict[int, list[int]] = defaultdict(list)
        hashes = WordHashes()
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            shingles = shingles_of(words)
            size = SMALLEST_CLASS
            while size < len(words) - SHINGLE_WORDS + 1:
                size *= 2
            mine = _shingle_hashes(words, hashes)
            if len(shingles) <= size // 2:
                # A document that contains the item has at least one of any so many shingles.
                enough = len(shingles) - int(CONTAINMENT * len(shingles)) + 1
                for value in np.unique(mine)[:enough]:
                    single[int(value)].append(len(self.items))
            else:
                for value in _minima(mine, len(mine)).min(axis=0):
                    found[size][int(value)].append(len(self.items))
            self.items.append((item_id, shingles))
        self.single = Lookup(single) if single else None
        self.classes = {size: Lookup(values) for size, values in sorted(found.items())}

    def search(self, text: str | None, hashes: WordHashes) -> list[tuple[int | None, float]]:
        """``(item_id, containment)`` of every item that the text contains."""
        words = words_of(text)
        if not words or not self.items:
            return []
        own_hashes = _shingle_hashes(words, hashes)
        candidates = self.single.items_of(own_hashes) if self.single else set()
        width = SMALLEST_CLASS
        blocks = _minima(own_hashes, width) if self.classes else None
        for size, lookup in self.classes.items():
            while width < size:
                if len(blocks) % 2:
                    blocks = np.concatenate([blocks, blocks[-1:]])
                blocks = np.minimum(blocks[::2], blocks[1::2])
                width *= 2
            # A window is two blocks long and starts at every block.
            windows = np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
            candidates |= lookup.items_of(windows)
        if not candidates:
            return []
        own = shingles_of(words)
        result = []
        for i in sorted(candidates):
            item_id, shingles = self.items[i]
            share = len(shingles & own) / len(shingles)
            if share >= CONTAINMENT:
                result.append((item_id, share))
        return result


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[ItemIndex]:
    """Indexes of ``items`` (``item_id, text``), about ``block_chars`` characters each."""
    texts = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    chars = texts.agg(F.sum(F.length("text") + 100)).first()[0] or 0
    n_blocks = -(-chars // block_chars)
    for block in range(n_blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        yield ItemIndex([tuple(row) for row in part.toLocalIterator()])


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, containment``: one row for each item that a document contains.

    Null and empty texts, of documents or items, contain nothing and are in nothing. An
    item of fewer than five words is one shingle and so only found in a document that
    has the same words and no others. Repeated rows give repeated results.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, containment double"
    result = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search_batches(batches, shared=shared):
            hashes = WordHashes()
            for batch in batches:
                rows = [
                    (doc_id.as_py(), item_id, share)
                    for doc_id, text in zip(*batch.columns, strict=True)
                    for item_id, share in shared.value.search(text.as_py(), hashes)
                ]
                ids, found, shares = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.record_batch(
                    [pa.array(ids, pa.int64()), pa.array(found, pa.int64()), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "containment"],
                )

        result = result.unionByName(texts.mapInArrow(search_batches, schema))
    return result


def document_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`contained_items` of the ``benchmark`` table in the whole ``documents`` table."""
    return contained_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the documents that contain an item of the ``benchmark`` table."""
    for index in item_blocks(read_table(spark, tables_dir, "benchmark")):
        shared = spark.sparkContext.broadcast(index)

        def clean_batches(batches, shared=shared):
            hashes = WordHashes()
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text"))
                yield batch.filter(pa.array([not shared.value.search(t.as_py(), hashes) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean_batches, docs.schema)
    return docs
