"""Embedding links against all cosines."""

import numpy as np

from slotwise.llm.near_vectors import near_vector_groups, table_plan

SCHEMA = "vec_id bigint, embedding array<float>, label int, keys int, component int"


def made(count, seed=1, length=24):
    """Random vectors, many of them near earlier ones."""
    random = np.random.default_rng(seed)
    vectors = random.normal(size=(count, length))
    for i in range(count // 3, count):
        vectors[i] = vectors[random.integers(0, i)] + random.normal(size=length) * random.uniform(0, 0.5)
    return vectors.astype(np.float32)


def brute(vectors, cosine=0.9):
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    close = unit @ unit.T >= cosine
    np.fill_diagonal(close, False)
    return close


def run(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 0, 1, 2) for i, v in rows], SCHEMA)
    return near_vector_groups(table, **options).collect()


def test_recall_and_no_false_links(spark):
    vectors = made(1500)
    close = brute(vectors)
    for tile in (2048, 50):
        rows = run(spark, enumerate(vectors.tolist()), tile=tile)
        links = np.array([r.n_links for r in sorted(rows)])
        assert (links <= close.sum(axis=1)).all()
        assert links.sum() >= 0.95 * close.sum()
        assert all(r.component_id <= r.vec_id for r in rows)
        assert all(r.component_id == r.vec_id for r in rows if not close[r.vec_id].any())


def test_copies_and_odd_vectors(spark):
    base = made(3)[0].tolist()
    odd = [None, [], [0.0] * 24, [float("nan")] + base[1:], [float("inf")] + base[1:], [None] + base[1:], base[:5]]
    rows = run(spark, [*enumerate([base] * 40 + [[2 * x for x in base]]), *enumerate(odd, 100), (None, base)])
    found = {r.vec_id: (r.n_links, r.component_id) for r in rows}
    assert found == {**{i: (40, 0) for i in range(41)}, **{i: (0, i) for i in range(100, 107)}, None: (0, None)}
    assert run(spark, []) == []


def test_more_vectors_need_more_projections():
    plans = [table_plan(n) for n in (0, 1, 10**4, 10**6, 10**9)]
    assert plans == sorted(plans)
