from drivelens.operators.components import connected_components


def test_path_in_awkward_order_is_one_component(spark):
    # Numbered so that the smallest node's number passes on by one node at a time.
    path = [0, *range(200, 0, -1)]
    edges = list(zip(path, path[1:])) + [(300, 301), (302, 301), (5, 5), (None, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(201)} | {n: 300 for n in (300, 301, 302)}


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
