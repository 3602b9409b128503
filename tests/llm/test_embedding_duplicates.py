"""Near-duplicate embeddings against all pairs compared by brute force."""

import numpy as np
import pytest

from orderlake.llm import embedding_duplicates as near

SCHEMA = "vec_id long, embedding array<double>, label int, cell string, code string"


def brute(rows):
    """Links and components of all pairs."""
    fine = {}
    for vec_id, vector, label in rows:
        if vector is not None and label is not None and vector and all(v is not None and np.isfinite(v) for v in vector) and any(vector):
            fine[vec_id] = (label, np.array(vector) / np.linalg.norm(vector))
    links = {vec_id: set() for vec_id, _, _ in rows}
    for a, (la, x) in fine.items():
        for b, (lb, y) in fine.items():
            if a < b and la == lb and len(x) == len(y) and x @ y >= 0.98:
                links[a].add(b)
                links[b].add(a)
    smallest = {}
    for start in sorted(links):
        reached = [start] if start not in smallest else []
        while reached:
            i = reached.pop()
            if i not in smallest:
                smallest[i] = start
                reached += links[i]
    return {i: (len(links[i]), smallest[i]) for i in links}


def found(spark, rows, **sizes):
    df = spark.createDataFrame([(i, v, label, "a", "b") for i, v, label in rows], SCHEMA)
    out = near.near_duplicates(df, **sizes).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in out) and len(out) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in out}


@pytest.mark.parametrize("sizes", [{}, {"cell_rows": 8, "block_rows": 16}])
def test_all_links_of_clustered_vectors(spark, sizes):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    rows = []
    for i in range(600):
        spread = (0.02, 0.1, 1.0)[i % 3]
        v = centres[i % 12 if i % 2 else 0] + rng.normal(size=6) * spread
        rows.append((i * 7, [float(x) for x in v * rng.uniform(0.1, 9)], i % 2))
    rows += [(10_000 + i, rows[3][1], 1) for i in range(40)]
    assert found(spark, rows, **sizes) == brute(rows)


def test_odd_vectors(spark):
    one = [1.0, 2.0, 3.0]
    rows = [
        (1, one, 1), (2, one, 1), (3, one, 2), (4, one, None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0, 0.0], 1),
        (8, [1.0, None, 3.0], 1), (9, [1.0, float("nan"), 3.0], 1), (10, [float("inf"), 1.0, 1.0], 1),
        (11, [1.0, 2.0], 1), (12, [1e300, 2e300, 3e300], 1), (13, [-1.0, -2.0, -3.0], 1),
    ]
    got = found(spark, rows)
    assert got[1] == (2, 1) and got[2] == (2, 1) and got[12] == (2, 1)
    assert all(got[i] == (0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11, 13))


def test_no_vectors(spark):
    assert found(spark, []) == {}


def test_splitting_loses_no_near_pair():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 5))
    x /= np.linalg.norm(x, axis=1)[:, None]
    centres = near.fit_centres(x, 16, 0.9)
    home, meets = near.visits(x, centres, np.sqrt(1 - 0.9**2))
    for a, b in np.argwhere(x @ x.T >= 0.9):
        assert home[a] == home[b] or (meets[a, home[b]] and meets[b, home[a]])
