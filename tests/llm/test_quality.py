import zlib

import numpy as np
from pyspark.sql import functions as F

from linkrank.llm.quality import document_quality, drop_low_quality, fit_quality, quality_scores, train, word_vectors
from linkrank.sources.files import read_table


def rank_share(scores, truth):
    """How often a row of label 1 scores above one of label 0."""
    good, bad = scores[truth == 1], scores[truth == 0]
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2) if len(good) and len(bad) else None


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = {r.doc_id: r for r in document_quality(spark, folder).collect()}
    labels = read_table(spark, folder, "labels").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in scores.items())
    held = [(scores[r.doc_id].score, r.quality) for r in labels if r.doc_id in scores and scores[r.doc_id].held_out]
    score, truth = np.array(held).T
    assert len(held) > 500 and rank_share(score, truth) > 0.9
    assert ((score >= 0.5) == truth).mean() > 0.9


def test_odd_rows_are_scored(spark, docs, rows, tmp_path):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality_scores(docs, fit_quality(docs, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    nothing = fit_quality(docs.limit(0), labels.limit(0))
    assert {r.score for r in quality_scores(docs, nothing).collect()} == {0.5}
    assert quality_scores(docs.where(F.lit(False)), nothing).count() == 0
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = drop_low_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and 0 < kept.count() <= len(rows)


def test_word_vectors_do_not_depend_on_the_split(docs):
    texts = docs.where("length(text) < 20000")
    assert (word_vectors(texts.coalesce(1)) == word_vectors(texts.repartition(7))).all()


def test_network_learns_a_curved_border():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 4))
    y = (np.abs(x[:, 0]) > 0.7).astype(float)
    net = train(x[:1500], y[:1500])
    assert ((net.scores(x[1500:]) >= 0.5) == y[1500:]).mean() > 0.9
