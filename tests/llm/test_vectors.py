"""Near-duplicate vectors and top-k search against comparisons of all pairs."""

from __future__ import annotations

import math

import numpy as np

from featurestream.llm import top_scores, vector_codes

SCHEMA = "vec_id long, embedding array<float>, score string"


def vectors(seed: int, n: int = 300, size: int = 24) -> list[list[float] | None]:
    """Random vectors, near copies of some, exact copies, and odd ones."""
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((n, size))
    near = rows[:40] + rng.normal(0, 0.25, (40, size)) * rng.uniform(0, 1.2, (40, 1))
    chain = rows[5] + np.cumsum(rng.normal(0, 0.1, (30, size)), axis=0)
    listed: list = np.concatenate([rows, near, chain, rows[:9], 3 * rows[9:12]]).astype(np.float32).tolist()
    odd = [None, [], [0.0] * size, [math.nan] * size, [math.inf] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0, 2.0]]
    return listed + odd


def usable(v: list | None) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_links_equal_those_of_all_pairs(spark):
    rows = vectors(1)
    found = {r.vec_id: r for r in vector_codes.near_vectors(spark.createDataFrame([(k, v, "x") for k, v in enumerate(rows)], SCHEMA)).collect()}
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if usable(a) and usable(b) and any(a) and any(b) and len(a) == len(b):
                x, y = np.float64(a), np.float64(b)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95:
                    links[i], links[j] = links[i] + 1, links[j] + 1
                    group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert sum(links) > 100
    assert [found[k].n_links for k in range(len(rows))] == links
    assert [found[k].component_id for k in range(len(rows))] == group
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_large_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 16)
    rows = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors(2, 120))], SCHEMA)
    whole = vector_codes.near_vectors(rows).collect()
    monkeypatch.undo()
    assert sorted(whole) == sorted(vector_codes.near_vectors(rows).collect())


def test_groups_hold_together_in_blocks_of_many_rows(spark):
    """Points on a sphere, dense enough for long chains of links, a thousand to a bucket."""
    rows = vector_codes.unit(np.random.default_rng(9).standard_normal((2000, 3)))
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>, score string")
    found = {r.vec_id: r.component_id for r in vector_codes.near_vectors(table, 0.9955).collect()}
    near, group = rows @ rows.T >= 0.9955, np.arange(len(rows))
    while (lower := np.where(near, group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = lower
    assert [found[k] for k in range(len(rows))] == group.tolist()


def test_a_link_lowers_whole_groups():
    # 0-7, 1-4 and 2-3-5 are groups; 3-4 and 5-7 then join all of them
    root = np.array([0, 1, 2, 2, 1, 2, 6, 0])
    assert vector_codes.joined(root, np.array([3, 5]), np.array([4, 7])).tolist() == [0, 0, 0, 0, 0, 0, 6, 0]


def test_estimates_are_unbiased():
    rng = np.random.default_rng(5)
    rows = vector_codes.unit(rng.standard_normal((2000, 64)))
    other = vector_codes.unit(0.8 * rows + 0.6 * vector_codes.unit(rng.standard_normal((2000, 64))))
    packed, factors, _ = vector_codes.encode(rows, 1, 1)
    codes = np.unpackbits(packed, axis=1)[:, :64] * 2.0 - 1
    estimate = ((other @ vector_codes.rotation(64, 0)) * codes).sum(axis=1) / 8 / factors
    assert abs((estimate - (rows * other).sum(axis=1)).mean()) < 0.01


def test_top_scores_equal_those_of_all_pairs(spark):
    rows = vectors(3) + [[0.5] * 24] * 20
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate(rows)], SCHEMA)
    searched = top_scores.quantised(table)
    found: dict[int, list] = {}
    for r in top_scores.top_scores(searched, searched.where("vec_id % 10 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {k: [math.floor(256 * x) for x in v] for k, v in enumerate(rows) if usable(v)}
    for k in range(0, len(rows), 10):
        scores = sorted(
            (-sum(a * b for a, b in zip(whole[k], v)), j) for j, v in whole.items() if k in whole and j != k and len(v) == len(whole[k])
        )
        assert sorted(found.get(k, [])) == [(n + 1, j, -s) for n, (s, j) in enumerate(scores[:5])]


def test_report_asks_for_every_fiftieth_vector(spark, tmp_path):
    rows = np.random.default_rng(8).standard_normal((160, 12)).astype(np.float32)
    table = spark.createDataFrame([(k - 10, v.tolist(), "x") for k, v in enumerate(rows)], SCHEMA)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_scores.top_neighbours(spark, str(tmp_path)).collect())
    whole, expected = np.floor(rows.astype(np.float64) * 256).astype(np.int64), []
    for query in (0, 50, 100):
        scores = whole @ whole[query + 10]
        order = sorted((-int(s), k - 10) for k, s in enumerate(scores) if k != query + 10)
        expected += [(query, n + 1, j, -s) for n, (s, j) in enumerate(order[:5])]
    assert found == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.near_vectors(none).count() == 0
    assert top_scores.top_scores(top_scores.quantised(none), top_scores.quantised(none)).count() == 0
