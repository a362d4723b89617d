"""Near-duplicate vectors against brute force, on vectors made up here."""

from __future__ import annotations

import numpy as np

from quarry.llm import vectors


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(vectors, "TILE_ROWS", 16)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rng.normal(size=24) * rng.choice([0.05, 0.2])).tolist(), int(i % 3)) for i in range(150)]
    rows += [(200 + i, rows[0][1], 0) for i in range(40)] + [(5, rows[5][1], 2)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, [None, 1.0], 1), (304, rows[0][1], None),
             (305, [], 1), (306, [1e30] * 24, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in vectors.near_duplicate_vectors(table).collect())

    unit = np.zeros((len(rows), 24))
    for i, (_, v, label) in enumerate(rows):
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            unit[i] = np.array(v) / np.abs(v).max()
            unit[i] /= np.linalg.norm(unit[i])
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    links = (unit @ unit.T >= vectors.MIN_COSINE) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    reach = links | np.eye(len(rows), dtype=bool)
    for _ in range(8):
        reach = reach.astype(float) @ reach > 0
    ids = np.array([r[0] for r in rows])
    assert got == sorted((i, int(n), int(ids[near].min()), bool(ids[near].min() == i)) for i, n, near in zip(ids.tolist(), links.sum(axis=1), reach))
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0
