"""Permutations and shards."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from markbook.llm.sharding import Permutation, shuffle_into_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 65_537])
def test_every_place_is_taken_once(size):
    order = Permutation(size, seed=3)
    places = order.place(np.arange(size))
    assert sorted(places) == list(range(size))
    assert order.row(places).tolist() == list(range(size))


def test_neighbours_are_scattered():
    places = Permutation(100_000, seed=1).place(np.arange(100_000))
    assert abs(np.corrcoef(np.arange(100_000), places)[0, 1]) < 0.02
    assert (places != Permutation(100_000, seed=2).place(np.arange(100_000))).mean() > 0.99


def test_shards_are_even_gapless_and_reproducible(odd_documents, no_documents):
    first, again = (shuffle_into_shards(docs, 7).collect() for docs in (odd_documents, odd_documents.repartition(3)))
    assert Counter((row.doc_id, row.text, row.shard, row.slot) for row in first) == Counter((row.doc_id, row.text, row.shard, row.slot) for row in again)
    slots = defaultdict(list)
    for row in first:
        slots[row.shard].append(row.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert shuffle_into_shards(no_documents).count() == 0
