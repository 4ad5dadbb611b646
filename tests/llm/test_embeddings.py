"""Near-duplicate vectors against all pairs in double precision."""

from __future__ import annotations

import numpy as np

from tripcraft.llm.embedding_dedup import near_vectors


def test_links_and_components_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 16))
    x = (centres[draw.integers(0, 30, 900)] + draw.normal(size=(900, 16)) * draw.choice([0.1, 0.3], (900, 1))).astype(np.float32)
    x[:200] = x[0]  # one vector with many copies
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(900)[:, None] % 2 == np.arange(900) % 2)
    np.fill_diagonal(linked, False)
    root = np.arange(900)
    for _ in range(900):
        low = np.minimum(root, np.where(linked, root, 900).min(axis=1))
        if np.array_equal(low, root):
            break
        root = low
    assert [found[i].n_links for i in range(900)] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(900)] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(1000, 1006), 2000])
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
