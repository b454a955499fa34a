import numpy as np
from pyspark.sql import functions as F

from storeloss.llm import jobs
from storeloss.llm.hamming_search import nearest_codes, sign_code
from tests.llm.corpus import table, with_conflicting_columns

CODE_SCHEMA = "vec_id long, code array<long>"


def brute_force_knn(bits, query_ids, k):
    return sorted(
        (query_id, rank, vec_id, distance)
        for query_id in query_ids
        for distances in [(bits != bits[query_id]).sum(axis=1).tolist()]
        for rank, (distance, vec_id) in enumerate(
            sorted(zip(distances, range(len(bits))))[:k], 1
        )
    )


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_supplied_embeddings_have_full_recall_against_brute_force(spark, supplied):
    rows = jobs.read(spark, supplied, "embeddings").orderBy("vec_id").collect()
    bits = np.array([row.embedding for row in rows]) > 0
    expected = brute_force_knn(bits, range(0, len(rows), 50), 10)
    assert collect_sorted(jobs.search_binary_codes(spark, supplied)) == expected


def test_long_codes_with_ties_duplicates_and_skewed_cells(spark, without_broadcasts):
    rng = np.random.default_rng(2)
    bits = rng.random((900, 128)) < 0.5
    bits[::3] = bits[0]
    bits[1::3] = bits[1] ^ (rng.random((300, 128)) < 0.02)
    codes = table(
        spark, enumerate(np.packbits(bits, axis=1).view(np.int64).tolist()), CODE_SCHEMA
    )
    actual = nearest_codes(codes, codes.filter("vec_id % 50 = 0"), 7, cell_rows=64)
    assert collect_sorted(actual) == brute_force_knn(bits, range(0, 900, 50), 7)


def test_handles_edge_case_rows_and_fewer_than_k_neighbours(spark):
    rows = [(1, [0]), (1, [0]), (2, [-1]), (3, None), (None, [0]), (4, []), (5, [1, 1])]
    codes = with_conflicting_columns(table(spark, rows, CODE_SCHEMA))
    actual = nearest_codes(codes, codes.filter("vec_id IN (1, 3)"), 10)
    assert collect_sorted(actual) == [
        (1, 1, 1, 0),
        (1, 2, 4, 0),
        (1, 3, 5, 2),
        (1, 4, 2, 64),
    ]


def test_empty_codes_or_queries_return_no_rows(spark):
    codes = table(spark, [(1, [5])], CODE_SCHEMA)
    empty_df = table(spark, [], CODE_SCHEMA)
    assert (
        nearest_codes(codes, empty_df).count()
        == nearest_codes(empty_df, codes).count()
        == 0
    )


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0],
        [-1.0] * 63 + [1.0, 1.0],
        [],
        None,
        [None],
        [float("nan")],
    ]
    df = table(spark, enumerate(vectors), "vec_id long, embedding array<double>").sort(
        "vec_id"
    )
    codes = [row[0] for row in df.select(sign_code(F.col("embedding"))).collect()]
    assert codes == [[9], [-(2**63), 1], None, None, None, None]
