"""The documents injected by these tests, including the spam, are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeloss.llm import jobs
from storeloss.llm.frames import materialize
from tests.llm.corpus import random_text, table, with_conflicting_columns

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, supplied):
    """Build new clean texts by reversing the words of long, high-quality supplied documents."""
    docs_df, labels_df = (
        jobs.read(spark, supplied, name) for name in ("documents", "labels")
    )
    high_quality_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND n_chars > 3000"
    )
    high_quality_df = high_quality_df.groupBy("lang").agg(F.min_by("text", "doc_id"))
    a, b, c, passage = (
        " ".join(text.split()[300::-1]) for _, text in sorted(high_quality_df.collect())
    )
    spam = " ".join(f"{word.upper()}!!" for word in a.split())
    texts = [a, a, f"{a} more", f"{b}\n{passage}", f"{c}\n{passage}", spam, None, ""]
    return dict(enumerate(texts, 9000))


@pytest.fixture(scope="module")
def outputs(spark, supplied, planted):
    rows = [(doc_id, text, None, None, None) for doc_id, text in planted.items()]
    rows += [rows[0], (None, random_text(30_000, 1), "en", "src1", 0)]
    docs_df = jobs.read(spark, supplied, "documents").union(
        table(spark, rows, DOC_SCHEMA)
    )
    results = [with_conflicting_columns(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], supplied)))
    return results


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(output_df.dtypes == outputs[0].dtypes for output_df in outputs[:-1])


def test_each_stage_handles_its_injected_documents(outputs, planted):
    filtered, deduped, trimmed, mixed = (
        sorted(
            output_df.filter("doc_id >= 9000")
            .select("doc_id", "text", "n_chars")
            .collect()
        )
        for output_df in outputs[1:5]
    )
    assert [row.doc_id for row in filtered] == [9000, 9000, 9001, 9002, 9003, 9004]
    assert [row.doc_id for row in deduped] == [9000, 9003, 9004]
    assert [row.text for row in trimmed[:2]] == [planted[9000], planted[9003]]
    assert trimmed[2].text == planted[9004].split("\n")[0]
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert mixed == sorted(trimmed * 2)


def test_every_mixed_row_is_packed(outputs):
    mixed_df, chunks_df = outputs[-2:]
    assert Counter(chunks_df.filter("start = 0").select("doc_id").collect()) == Counter(
        mixed_df.select("doc_id").collect()
    )


def test_run_fills_all_sequences_except_last(spark, supplied):
    sequence_lengths = (
        corpus_pipeline.run(spark, supplied)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert sorted(sequence_lengths)[:-1] == [
        (i, 2048) for i in range(len(sequence_lengths) - 1)
    ]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_classifier", [3, 3, 4, None]),
        ("ngram_jaccard_join", [1, 2, 3, 4]),
        ("suffix_array_dedup", [3, 3, 4]),
        ("source_mixing", [3, 3, 3, 3, 4, None, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, supplied, planted, name, expected
):
    text = planted[9000]
    long_text = "\n".join([planted[9003]] * 100)
    rows = [
        (1, None, None, "blank", None),
        (2, "", "en", "blank", 0),
        (4, long_text, "en", "a", 1),
    ]
    rows += [(doc_id, text, None, None, None) for doc_id in (3, 3, None)]
    docs_df = with_conflicting_columns(table(spark, rows, DOC_SCHEMA))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, supplied)
    per_doc_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert Counter(row.doc_id for row in per_doc_df.collect()) == Counter(expected)


def test_empty_table_stays_empty(spark, supplied):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [], DOC_SCHEMA), supplied).count() == 0


@pytest.mark.parametrize("words", [50, 51])
def test_repeated_short_word_passage_is_removed_only_above_fifty_words(spark, words):
    passage = " ".join(word[0] for word in random_text(words, 1).split())
    texts = {1: f"first {passage} one", 2: f"second\n{passage}\ntwo"}
    docs_df = table(
        spark,
        [(doc_id, text, "en", "a", 0) for doc_id, text in texts.items()],
        DOC_SCHEMA,
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "").select(
        "doc_id", "text"
    )
    assert dict(deduped_df.collect()) == texts | (
        {2: "second\n\ntwo"} if words > 50 else {}
    )
