import random

from linkrank.llm.decontamination import ItemIndex, WordHashes, contained_items, drop_contaminated, shingles_of, words_of

from .conftest import made_up_text


def test_containment_equals_a_comparison_of_all_shingles(spark, docs, rows):
    rng = random.Random(1)
    longest = max((t or "" for _, t, _ in rows), key=len).split(" ")
    part = longest[70_001:70_061]
    items = [
        (0, " ".join(part)), (1, " ".join(part[:50] + ["changed"] + part[51:])), (2, " ".join(part[:20]).upper() + "!"),
        (3, " ".join(w if i % 5 else "new" for i, w in enumerate(part))), (4, made_up_text(rng, 40)),
        (5, None), (6, ""), (7, "one"), (7, "One."), (8, " ".join(longest[5:3000])), (None, " ".join(part[:30])),
    ]
    own = {id(r): shingles_of(words_of(r[1])) for r in rows}
    wanted = []
    for row in rows:
        for item, text in items:
            s = shingles_of(words_of(text))
            if s and len(s & own[id(row)]) >= 0.8 * len(s):
                wanted.append((row[0], item, len(s & own[id(row)]) / len(s)))
    assert len(wanted) == 6
    table = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in contained_items(docs, table).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert contained_items(docs.limit(0), table).count() == 0
    assert contained_items(docs, table.limit(0)).count() == 0


def test_items_with_few_shingles_are_found_in_long_documents():
    rng = random.Random(3)
    texts = [made_up_text(rng, 500).split() for _ in range(300)]
    items = []
    for i, words in enumerate(texts):
        at = (0, 495, rng.randrange(200, 495))[i % 3]
        items.append((i, " ".join(words[at : at + 5 + i % 2])))
        # One phrase over and over: many words, but only three different shingles.
        words[200:200] = phrase = made_up_text(rng, 3).split() * 20
        items.append((1000 + i, " ".join(phrase)))
    index, hashes = ItemIndex(items), WordHashes()
    for i, words in enumerate(texts):
        assert {(i, 1.0), (1000 + i, 1.0)} <= set(index.search(" ".join(words), hashes))


def test_documents_with_an_item_go(spark, docs, rows, tmp_path):
    text = made_up_text(random.Random(2), 50)
    item = " ".join(rows[10][1].split()[:80])
    spark.createDataFrame([(1, item), (2, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == len(rows) - 1
    assert 10 not in {r.doc_id for r in kept.collect()}
