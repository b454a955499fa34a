import random

from storeloss.llm.components import connected_components
from tests.llm.corpus import classes, table

EDGE_SCHEMA = "node long, other long"


def test_components_match_brute_force_on_path_star_and_random_graphs(
    spark, without_broadcasts
):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((150, leaf) for leaf in range(100, 150)), (7, 7)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(30)]
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    expected = classes(
        {a for a, _ in symmetric_edges}, lambda a, b: (a, b) in symmetric_edges
    )

    actual = dict(connected_components(table(spark, edges, EDGE_SCHEMA)).collect())
    assert actual == {
        node: root for node, (_, root, is_root) in expected.items() if not is_root
    }


def test_empty_edge_list_returns_no_rows(spark):
    roots = connected_components(table(spark, [], EDGE_SCHEMA))
    assert (roots.columns, roots.count()) == (["node", "root"], 0)
