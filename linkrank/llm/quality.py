"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector. A word's own vector is the sum of
those of its neighbours over the whole corpus, so words used alike have like vectors.
A document is the mean and spread of its word vectors; a small network turns that
into a probability, which a temperature then calibrates on rows the network has not
seen.

Words are hashed into a fixed number of rows, which bounds the vector table whatever
the corpus holds. The network learns from at most ``max_rows`` labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.files import read_table

ROWS = 1 << 13
WIDTH = 32
NEIGHBOURS = 2
MAX_LABELLED = 10_000
# Words whose vectors are held at a time, which bounds memory on very long texts.
CHUNK = 1 << 16
# Runs of letters, digits or other signs: marks glued to words count by themselves.
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class WordRows(dict):
    """The vector row of each word, remembered for a bounded number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = row = zlib.crc32(word.encode("utf-8", "surrogatepass")) % ROWS
        return row

    def of(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, TOKEN.findall(text or "")), np.int32)


def index_vectors() -> np.ndarray:
    """The sparse random vectors: four entries of +1 or -1 in each row."""
    rng = np.random.default_rng(17)
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    places = rng.random((ROWS, WIDTH)).argsort(axis=1)[:, :4]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), (ROWS, 4)), axis=1)
    return vectors


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, index = WordRows(), np.vstack([index_vectors(), np.zeros((1, WIDTH), np.float32)])
    sums = np.zeros((ROWS + 1, WIDTH))

    def add(ids: np.ndarray) -> None:
        near = np.zeros((len(ids), WIDTH), np.float32)
        vectors = index[ids]
        for step in range(1, NEIGHBOURS + 1):
            near[step:] += vectors[:-step]
            near[:-step] += vectors[step:]
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=-1))
        sums[ids[order[first]]] += np.add.reduceat(near[order], first, axis=0)

    # Between texts lie places without a word, so only words of one text are neighbours.
    gap = np.full(NEIGHBOURS, ROWS, np.int32)
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for text in batch.column(0):
            ids = rows.of(text.as_py())
            for at in range(0, len(ids), CHUNK):
                held += [ids[at : at + CHUNK], gap]
                size += len(held[-2])
                if size >= CHUNK:
                    add(np.concatenate(held))
                    held, size = [], 0
    if held:
        add(np.concatenate(held))
    sums = sums[:ROWS]
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [pa.array(used, pa.int32()), *[pa.array(sums[used, i]) for i in range(WIDTH)]],
        ["row", *[f"v{i}" for i in range(WIDTH)]],
    )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word rows, summed over the whole corpus on the executors.
    The result has ``ROWS`` rows, so it fits the driver and a broadcast."""
    names = [f"v{i}" for i in range(WIDTH)]
    schema = "row int, " + ", ".join(f"{n} double" for n in names)
    sums = docs.select("text").mapInArrow(_sum_neighbours, schema)
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    for row in sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect():
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word vectors; zeros for a text without words."""
    total, squares = np.zeros(WIDTH), np.zeros(WIDTH)
    for at in range(0, len(ids), CHUNK):
        part = vectors[ids[at : at + CHUNK]]
        total += part.sum(axis=0)
        squares += np.einsum("ij,ij->j", part, part)
    mean = total / max(len(ids), 1)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / max(len(ids), 1) - mean**2, 0))])


@dataclass
class Network:
    """Two layers over pooled vectors, with a calibration temperature."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 16, rounds: int = 400) -> Network:
    """Fit the network on four fifths of the rows by Adam and the temperature on the
    rest. Without labels of both kinds every score is the share of label 1 (0.5 if
    there are none)."""
    rng = np.random.default_rng(3)
    width = x.shape[1]
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
    order = rng.permutation(len(y))
    cut = max(1, len(y) * 4 // 5)
    fit, rest = order[:cut], order[cut:]
    net = Network(
        x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6,
        rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), 0.0,
    )
    z, target = (x[fit] - net.centre) / net.scale, y[fit]
    weights = [net.w1, net.b1, net.w2, np.array([net.b2])]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        inner = np.tanh(z @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -50, 50))) - target) / len(target)
        back = np.outer(error, weights[2]) * (1 - inner**2)
        slopes = [z.T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    net.w1, net.b1, net.w2, net.b2 = *weights[:3], float(weights[3][0])
    if len(rest):
        logits, truth = net.logits(x[rest]), y[rest]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, texts: Iterator[str | None], rows: WordRows) -> np.ndarray:
        pooled = [pool(rows.of(text), self.vectors) for text in texts]
        return self.network.scores(np.array(pooled).reshape(-1, 2 * WIDTH))


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from ``labels`` (``doc_id,
    quality``) that are not held out. Rows without label or id are not learnt from."""
    usable = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("_y"))
        .where(~held_out() & F.col("_y").isNotNull() & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool_batches(batches):
        rows = WordRows()
        for batch in batches:
            pooled = [pool(rows.of(t.as_py()), shared.value).tolist() for t in batch.column(0)]
            yield pa.record_batch([pa.array(pooled, pa.list_(pa.float64())), batch.column(1), batch.column(2)], ["x", "_y", "doc_id"])

    # At most max_rows small rows on either side of the join's broadcast.
    sample = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(F.broadcast(usable), "doc_id")
        .select("text", "_y", "doc_id")
        .mapInArrow(pool_batches, "x array<double>, _y double, doc_id long")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    x = np.array(sample["x"].tolist(), dtype=np.float64).reshape(-1, 2 * WIDTH)
    return QualityModel(vectors, train(x, sample["_y"].to_numpy()))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``. A text without
    words is scored like any other, from a zero vector."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches):
        rows = WordRows()
        for batch in batches:
            scores = shared.value.score((t.as_py() for t in batch.column(1)), rows)
            yield pa.record_batch([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score_batches, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_scores(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the documents that score below 0.5."""
    shared = spark.sparkContext.broadcast(fit_quality(docs, read_table(spark, tables_dir, "labels")))

    def keep_batches(batches):
        rows = WordRows()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array(shared.value.score((t.as_py() for t in texts), rows) >= 0.5))

    return docs.mapInArrow(keep_batches, docs.schema)
