from collections import Counter

import duckdb
import numpy as np
import pytest

from storeloss.llm import jobs
from storeloss.llm.mixing import SourceMix
from tests.llm.corpus import table, uses_python, with_conflicting_columns
from tests.support import assert_frames_equal, to_pandas

DOC_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "weights, volume, expected",
    [
        ({"a": 1, "b": 1, "c": 1}, 0.03, [10, 10, 10]),
        # Source a is capped immediately; b is capped only after a's excess is redistributed.
        ({"a": 1, "b": 1, "c": 1}, 0.5, [20, 180, 300]),
        ({"a": 1, "b": 1, "c": 9}, 1.0, [20, 98, 882]),
        ({"a": 1, "b": 1, "c": 1}, 5.0, [20, 180, 1800]),
        ({"a": 0.1, "b": 0.2}, 1.0, [20, 180, 0]),
        ((1, 2), 0.04, [10, 20, 10]),
    ],
)
def test_targets_match_worked_examples(spark, weights, volume, expected):
    sources_df = table(
        spark, [("a", 10), ("b", 90), ("c", 900)], "source string, source_size long"
    )
    targets = SourceMix(weights, volume).targets(sources_df).orderBy("source").collect()
    assert [row.target for row in targets] == pytest.approx(expected)


def test_uncapped_targets_are_proportional_to_weights_with_many_sources(spark):
    sources_df = spark.range(50_000).selectExpr(
        "string(id) AS source", "id % 997 AS source_size"
    )
    targets_pdf = to_pandas(SourceMix((3, 1, 2), 1.5).targets(sources_df)).sort_values(
        "source"
    )
    target_per_weight = targets_pdf.target / np.resize([3, 1, 2], len(targets_pdf))
    below_cap = targets_pdf.target < 2 * targets_pdf.source_size
    assert targets_pdf.target.sum() == pytest.approx(
        1.5 * targets_pdf.source_size.sum()
    )
    assert (
        targets_pdf.target <= 2 * targets_pdf.source_size
    ).all() and 0.2 < below_cap.mean() < 0.8
    assert np.allclose(target_per_weight[below_cap], target_per_weight.max())


def test_sampled_sizes_approximate_sql_targets_on_supplied_sources(spark, supplied):
    plan_pdf = to_pandas(jobs.mix_sources(spark, supplied))
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{supplied}/documents.parquet'")
        expected_pdf = conn.sql(jobs.MIX_TARGETS_SQL).df()
    assert_frames_equal(plan_pdf[list(expected_pdf)], expected_pdf, ["doc_id"])

    sources_pdf = plan_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert sources_pdf.target.sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
    assert sources_pdf.taken.tolist() == pytest.approx(
        sources_pdf.target.tolist(), rel=0.03
    )
    assert (plan_pdf.taken == plan_pdf.copies * plan_pdf["size"]).all()
    assert (
        (plan_pdf.copies - plan_pdf.target // plan_pdf.source_size).isin([0, 1]).all()
    )
    assert plan_pdf.copies.max() == 2


def test_sampling_depends_on_seed_not_partitioning(spark, configured):
    rows = [
        (n, "word " * (1 + n % 17), "hot" if n % 4 else f"s{n % 3}") for n in range(900)
    ]

    def get_copy_counts(seed, num_partitions):
        plan_df = SourceMix((1, 2), 1.2, seed=seed).plan(
            table(spark, rows, DOC_SCHEMA, num_partitions)
        )
        return dict(plan_df.select("doc_id", "copies").collect())

    baseline = get_copy_counts(1, 2)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(shuffle_conf):
        assert get_copy_counts(1, 7) == baseline
    assert get_copy_counts(2, 2) != baseline


def test_edge_case_rows(spark):
    rows = [(1, None, "a"), (2, " \t", "a"), (3, "one\N{NO-BREAK SPACE}word two", "B")]
    rows += [
        (4, "x " * 50_000, None),
        (5, "x y", "é"),
        (5, "x y", "é"),
        (None, "x y z", ""),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOC_SCHEMA))
    mix = SourceMix((3, 1, 2), 1.0002)
    plan_rows = (
        mix.plan(docs_df).select("doc_id", "size", "source_size", "copies").collect()
    )
    assert Counter(map(tuple, plan_rows)) == Counter(
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 2, 2, 2),
            (4, 50_000, 50_000, 1),
            (None, 3, 3, 2),
        ]
        + [(5, 2, 4, 2)] * 2
    )
    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert not uses_python(mixed_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        3: 2,
        4: 1,
        5: 4,
        None: 2,
    }


def test_empty_table(spark):
    assert SourceMix((1,)).apply(table(spark, [], DOC_SCHEMA)).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        SourceMix({"a": -1})
