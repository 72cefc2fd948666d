import numpy as np
from pyspark.sql import functions as F

from drivelens.llm.graph_search import nearest_neighbours
from drivelens.llm.vector_dedup import encode, may_reach, near_duplicate_vectors, rotations, smallest_linked

SCHEMA = "vec_id bigint, embedding array<double>, label int, rank string"
ODD = [(900, None, 1, ""), (901, [0.0] * 16, 1, ""), (902, [float("nan")] + [1.0] * 15, 1, ""), (903, [None] + [1.0] * 15, 1, ""),
       (904, [float("inf")] * 16, 1, ""), (1000, [], 1, "")]


def table(spark, points, labels):
    return spark.createDataFrame([(i, p.tolist(), lab, "") for i, (p, lab) in enumerate(zip(points, labels))] + ODD, SCHEMA)


def points_with_copies():
    random = np.random.default_rng(1)
    points = random.normal(size=(420, 16))
    points[100:160] = points[0] + random.normal(size=(60, 16)) * 0.16
    points[200:215] = points[7]
    return points


def test_search_finds_the_nearest_rows(spark):
    points = points_with_copies()
    found = nearest_neighbours(table(spark, points, [None] * len(points)), F.col("vec_id") % 20 == 0, shard_rows=150)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(by_query) == list(range(0, 420, 20))
    hits = 0
    for query, rows in by_query.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        true = sorted((d, i) for i, d in enumerate(far) if i != query)[:10]
        assert len(rows) == 10 and rows == sorted(rows, key=lambda r: (r[1], r[0]))
        assert all(abs(far[i] - d) < 1e-12 for i, d in rows)
        hits += len({i for _, i in true} & {i for i, _ in rows})
    assert hits >= 0.97 * 10 * len(by_query)


def test_search_hands_tasks_one_graph_at_a_time(spark):
    points = points_with_copies()
    found = nearest_neighbours(table(spark, points, [None] * len(points)), F.col("vec_id") % 20 == 0, shard_rows=60, block_rows=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and " MapInArrow" not in plan and "BroadcastExchange" not in plan
    rows = found.collect()
    assert len(rows) == len({(r.query_id, r.vec_id) for r in rows}) == 10 * 21


def test_search_of_few_rows_returns_all_others(spark):
    few = table(spark, np.eye(16)[:3], [1, 1, 1])
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1), (0, 2)]
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_estimates_are_unbiased_and_bounds_hold():
    random = np.random.default_rng(2)
    unit = random.normal(size=(400, 64))
    unit[200:] = unit[:200] + random.normal(size=(200, 64)) * 0.7
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    _, factors = encode(unit, 8)
    turned, true = unit @ rotations(64, 64), unit @ unit.T
    estimate = np.sign(turned) @ turned.T / (8 * factors[:, None])
    apart = ~np.eye(400, dtype=bool)
    assert abs((estimate - true)[apart].mean()) < 0.002
    for threshold in (0.2, 0.6, 0.8):
        assert may_reach(unit, factors, threshold)[true >= threshold].all()


def test_links_match_comparison_of_all_pairs(spark):
    points = points_with_copies()
    labels = [i % 2 if i < 380 else None for i in range(len(points))]
    found = {r.vec_id: r for r in near_duplicate_vectors(table(spark, points, labels), block=16).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    known = np.array([-1 if lab is None else lab for lab in labels])
    linked = (unit @ unit.T >= 0.93) & (known[:, None] == known) & (known >= 0) & ~np.eye(len(points), dtype=bool)
    component = np.arange(len(points))
    for _ in range(len(points)):
        component = np.minimum(component, np.where(linked, component, len(points)).min(axis=1))
    assert linked.sum() > 1000
    for i in range(len(points)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), component[i], component[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, *_ in ODD)
    assert near_duplicate_vectors(table(spark, points[:1], [1]).limit(0)).count() == 0


def test_copies_linked_only_through_the_largest_id_are_one_component(spark):
    star = np.hstack([np.eye(15) * 0.3, np.full((15, 1), 0.95)])
    star = np.vstack([star, np.eye(16)[15]])
    unit = star / np.linalg.norm(star, axis=1, keepdims=True)
    assert (unit[:15] @ unit[15] > 0.93).all() and (unit[:15] @ unit[:15].T < 0.93)[~np.eye(15, dtype=bool)].all()
    found = near_duplicate_vectors(table(spark, star, [1] * 16)).filter("vec_id < 16").orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id, r.kept) for r in found] == [(1, 0, True)] + [(1, 0, False)] * 14 + [(15, 0, False)]


def test_smallest_linked_follows_chains_in_any_order():
    path = np.random.default_rng(4).permutation(300)
    least = smallest_linked(302, path[1:], path[:-1])
    assert (least[:300] == 0).all() and least[300:].tolist() == [300, 301]
