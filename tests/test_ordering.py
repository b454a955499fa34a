from pyspark.sql import functions as F

from storeloss.operators.ordering import split_groups


def test_split_groups_produces_exact_sizes_without_interpreted_expressions(spark):
    rows = [("a", key) for key in (-9, 0, 3, 4, 70)] + [
        ("a", None),
        ("b", 1),
        ("c", 2),
        (None, 5),
    ]
    df = spark.createDataFrame(rows, "label string, key int")
    split_index, _ = split_groups(
        df, df.label, df.key, lambda _: {"a": [2, 0, 1, 2], "b": [1]}
    )
    result = df.select(split_index.alias("part"))
    assert [row.part for row in result.collect()] == [0, 0, 2, 3, 3, 0, 0, None, None]
    assert result.dtypes == [("part", "int")]
    assert (
        "lambdafunction" not in result._jdf.queryExecution().executedPlan().toString()
    )
