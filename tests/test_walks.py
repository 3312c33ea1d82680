"""Visits of random walks against the exact chances."""

import pytest

from linkrank.operators.walks import walk_visits


def test_many_walkers_are_dealt_out_evenly(edges):
    # A page holds the number of its walkers, so many of them cost no more than a few.
    links = [("A", "B"), ("A", "C"), ("A", "C"), ("B", "C"), ("B", ""), ("B", "D"), (None, "A"), ("A", None)]
    found = {r.page: r.visits for r in walk_visits(edges(links), walks_per_page=3_000_000).collect()}
    to_b = 1 + 0.85 / 2
    exact = {"A": 1, "B": to_b, "C": 1 + 0.85 / 2 + 0.85 * to_b / 3, "": 1 + 0.85 * to_b / 3, "D": 1 + 0.85 * to_b / 3}
    assert found == {page: pytest.approx(3_000_000 * share, abs=3) for page, share in exact.items()}
    assert walk_visits(edges([])).count() == 0
