"""Spelling variants against an edit distance computed for every pair of words."""

import random

from linkrank.llm.spelling import count_words, near_words, spelling_variants, text_words


def one_error(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def plain_variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [x for x in counts if one_error(word, x)]
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        if form is not None and counts[form] < 2 * n:
            form = None
        rows[word] = (form, n, len(near), counts.get(form))
    wanted = set()
    for word, (form, n, near, form_n) in rows.items():
        root = word
        while rows[root][0] is not None:
            root = rows[root][0]
        wanted.add((word, form, root, n, near, form_n))
    return wanted


def made_up_counts(rng, size):
    words = {"".join(rng.choices("abé\U0001f600", [8, 8, 2, 1], k=rng.randint(1, 9))) for _ in range(size)}
    long = "ab" * 40
    words |= {long, long[:-1], long + "b", "x" + long, long[:30] + "x" + long[31:], "a" * 3000, "a" * 3001, "a" * 1500 + "b" + "a" * 1500}
    return {w: rng.choice([1, 2, 3, 5, 8, 20, 50]) for w in words}


def test_near_words_equal_a_plain_comparison():
    words = list(made_up_counts(random.Random(1), 600))
    found = {(words[i], words[j]) for a, b in near_words(words) for i, j in zip(a, b)}
    assert found == {(a, b) for a in words for b in words if one_error(a, b)}


def test_variants_do_not_depend_on_the_size_of_cells(spark):
    counts = made_up_counts(random.Random(2), 500)
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    wanted = plain_variants(counts)
    for cell_words in (30, 4096):
        found = [tuple(r) for r in spelling_variants(table, cell_words).collect()]
        assert len(found) == len(wanted) and set(found) == wanted
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark, docs, rows):
    words = {r.word: r.n for r in count_words(text_words(docs), 1, 1).collect()}
    assert words["word"] == 5000 and words["one"] == 1 and "" not in words
    texts = spark.createDataFrame([(1, "ÀB-éZ x1y ÀB"), (2, None), (None, "")], "doc_id long, text string")
    assert sorted(r.word for r in text_words(texts).collect()) == ["x", "y", "Àb", "Àb", "éz"]
