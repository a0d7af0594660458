import numpy as np

from ledger_audit.llm import embeddings


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 64)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(0, 0.09 * (i % 4), 16)).tolist()) for i in range(260)]
    rows += [(300 + i, rows[5][1]) for i in range(20)] + [(400, [2 * v for v in rows[5][1]])]
    bad = [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [None] + [1.0] * 15), (505, [1.0, 2.0])]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"))
    got = {r.vec_id: r for r in got.collect()}
    ids, units = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    np.fill_diagonal(close, False)
    low = ids.copy()
    for _ in ids:
        low = np.minimum(low, np.where(close, low, 10**6).min(axis=1))
    assert [got[i].n_links for i in ids] == close.sum(axis=1).tolist()
    assert [got[i].component_id for i in ids] == low.tolist()
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i, _ in bad)


def test_empty_table(spark):
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
