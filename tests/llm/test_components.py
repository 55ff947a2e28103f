"""Connected components: the smallest node of each, in no more steps than needed."""

import pytest

from tillroll.llm.components import connected_components

CHAIN = [(i, i + 1) for i in range(100, 140)]


@pytest.mark.parametrize("edges, steps", [
    ([], 0),
    ([(7, 3), (3, 7), (5, 5), (9, 3), (20, 21)], 0),
    ([(1, 9), (9, 4), (4, 30), (30, 31), *CHAIN], None),
])
def test_roots_and_steps(spark, monkeypatch, edges, steps):
    taken, checkpoint = [], type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda self: taken.append(self) or checkpoint(self))
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    assert sorted(map(tuple, found.collect())) == sorted((n, r) for n, r in root.items() if n != r)
    assert steps is None or len(taken) == steps + 1
