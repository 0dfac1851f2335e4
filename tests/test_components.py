from streamenrich.operators.components import connected_components


def test_long_path_and_lone_node(spark):
    path = [*range(0, 300), *range(599, 299, -1)]
    edges = [*zip(path, path[1:]), (1000, 1000)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(600), 0), 1000: 1000}
