import math
import random

from linkrank.llm.token_counts import PrefixScores, count_tokens, piece_scores

PIECES = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -4.0, "▁ab": -3.5, "bc": -3.0, "c": -3.5, "abc": -3.9, "é": -4.0}


def best_count(word):
    """Fewest pieces among the best splits, scored anew for every word."""
    scores = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(scores[i][0] + PIECES[word[i:end]], -scores[i][1] - 1) for i in range(end) if word[i:end] in PIECES]
        width = len(word[end - 1].encode())
        unknown = (scores[-1][0] + (min(PIECES.values()) - 10) * width, -scores[-1][1] - width)
        score, tokens = max(options) if options else unknown
        scores.append((score, -tokens))
    return scores[-1][1]


def test_shared_prefixes_change_no_count():
    rng = random.Random(3)
    words = ["▁" + "".join(rng.choices("abcéxß", k=rng.randint(0, 90))) for _ in range(500)]
    for most in (20, 10**6):
        trie = PrefixScores(PIECES, most)
        assert [trie.count(w) for w in words] == [best_count(w) for w in words]


def test_counts_of_odd_texts(spark, docs, rows):
    wanted = [(i, len((t or "").split()), sum(best_count("▁" + w) for w in (t or "").split())) for i, t, _ in rows if len(t or "") < 10**5]
    found = [tuple(r) for r in count_tokens(docs.where("text is null or length(text) < 100000"), PIECES).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert count_tokens(docs.limit(0), PIECES).count() == 0
    assert math.isfinite(PrefixScores({}).byte_score)


def test_only_ranks_are_turned_into_probabilities():
    assert piece_scores(PIECES) == PIECES
    assert piece_scores({"b": -1.0, "a": 0.0, "c": -1.0}) == {"a": -math.log(2), "b": -math.log(3), "c": -math.log(4)}
