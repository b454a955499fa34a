"""Quality and toxicity classifier tests. All text here, including insults and spam, is synthetic."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storeloss.llm import jobs
from storeloss.llm.passages import NUM_FEATURES, extract_passage_features
from storeloss.llm.quality import QualityClassifier, QualityModel
from storeloss.llm.toxicity import ToxicityClassifier
from storeloss.llm.training import SampleLimits, sample_labelled_documents
from tests.llm.corpus import random_text, table, with_conflicting_columns
from tests.support import to_pandas

LABELLED_SCHEMA = "doc_id long, text string, label int"
CLASSIFIERS = {
    "quality": QualityClassifier(label_column="label"),
    "toxic": ToxicityClassifier(label_column="label"),
}
JOBS = {"quality": jobs.score_quality, "toxic": jobs.score_toxicity}


def fit_classifier(spark, classifier, examples):
    train_df = table(
        spark, [(n, *example) for n, example in enumerate(examples)], LABELLED_SCHEMA
    )
    return classifier.fit(train_df, train_df)


def spam_text(seed):
    return " ".join(f"{word.upper()}$$" for word in random_text(48, seed).split())


@pytest.mark.parametrize("label", JOBS)
def test_held_out_accuracy_on_supplied_documents(spark, supplied, label):
    data_dir = supplied.replace("sf0.01", "sf0.1")
    labels = jobs.read(spark, data_dir, "labels")
    scored = to_pandas(JOBS[label](spark, data_dir).join(labels, "doc_id", "left"))
    assert len(scored) == jobs.read(spark, data_dir, "documents").count()
    assert scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].dropna()
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.mean() >= 0.99
    # Some low-quality documents are labelled toxic even though no toxic word remains in the text.
    has_reliable_label = (held_out.quality == 1) | (label == "quality")
    assert is_correct[has_reliable_label].groupby(held_out[label]).mean().min() >= 0.98


@pytest.mark.parametrize("label", JOBS)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, supplied, tmp_path, label
):
    flipped = F.when(jobs.held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels = jobs.read(spark, supplied, "labels").withColumn(label, flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        jobs.read(spark, supplied, "documents").select("doc_id", "text").repartition(5)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        dict(JOBS[label](spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (supplied, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-5)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_edge_case_rows(spark, name):
    rows = [
        (1, None, 1),
        (2, "", 0),
        (3, " \n", 1),
        (None, "no id", 1),
        (4, "no label", None),
    ]
    rows += [
        (5, random_text(200_000, 1), 1),
        (6, "!!! 😀", 0),
        (6, "!!! 😀", 0),
        (7, "a", 0),
        (7, "b", 1),
    ]
    docs = with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    model = CLASSIFIERS[name].fit(docs, docs)
    scores = docs.select("doc_id", model.score()).collect()
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_empty_training_set_predicts_probability_one_half(spark, name):
    model = fit_classifier(spark, CLASSIFIERS[name], [])
    assert model.score_texts(pa.array(["some words"])).tolist() == [0.5]
    assert table(spark, []).select(model.score()).count() == 0


def test_sample_respects_limits_and_weights_preserve_label_distribution(spark):
    rows = [
        (n, f"{n:0100}" if n % 10 else f"{n:010}", int(n % 10 == 0))
        for n in range(1000)
    ]
    rows = table(spark, rows, "id long, text string, label int")
    sample = sample_labelled_documents(
        rows.select("id", "text"), rows, SampleLimits(100, 4000), 1
    ).collect()
    assert Counter(row.label for row in sample) == {0: 20, 1: 50}
    assert sum(row.weight for row in sample if row.label) / len(
        sample
    ) == pytest.approx(0.1)


def test_passages_cover_every_word_evenly():
    features, sizes = extract_passage_features(
        pa.array(["", "a " * 9 + "B " * 9, "one"]), 10
    )
    assert sizes.tolist() == [0, 2, 1]
    assert np.array_equal(
        features[:2], extract_passage_features(pa.array(["a " * 9, "B " * 9]), 10)[0]
    )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = QualityClassifier(units=4, attention_units=3)._initial_weights(
        rng
    )
    model = QualityModel(
        {name: rng.normal(0, 0.5, w.shape) for name, w in initial_weights.items()}, 48
    )
    features = rng.random((9, NUM_FEATURES)) / 5
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    sample_weights = np.array([0.2, 0.5, 0.3])

    def compute_loss(name, step):
        perturbed = replace(
            model, weights=model.weights | {name: model.weights[name] + step}
        )
        logits = perturbed.run(features, sizes).logits
        return sample_weights @ (np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(
        features, sizes, labels, sample_weights
    ).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_attention_learns_to_locate_spam_passage_from_document_labels(spark):
    def make_document(seed, num_passages, spam_index=None):
        return " ".join(
            spam_text(seed) if i == spam_index else random_text(48, seed * 100 + i)
            for i in range(num_passages)
        )

    examples = [
        (make_document(n, 8, None if n % 2 else n % 7), n % 2) for n in range(200)
    ]
    model = fit_classifier(spark, CLASSIFIERS["quality"], examples)
    clean_doc = make_document(901, 60)
    spam_doc = make_document(902, 60, spam_index=59)
    assert (
        model.run(
            *extract_passage_features(pa.array([spam_doc]), 48)
        ).attention.argmax()
        == 59
    )
    docs = with_conflicting_columns(
        table(spark, [(1, clean_doc), (2, spam_doc), (3, None)])
    )
    assert model.filter(docs, 0.3).collect() == docs.where("doc_id = 1").collect()


def test_counterfactuals_swap_whole_terms_within_their_sentence(spark):
    classifier = ToxicityClassifier(identity_terms=[("cats", "dogs")])
    texts = table(spark, [(1, "Nothing here. Cats like cats, not bobcats! Fine.")])
    pairs = classifier.counterfactuals(texts).select("text", "swapped").collect()
    assert pairs == [("cats like cats, not bobcats!", "dogs like dogs, not bobcats!")]


def test_pairing_penalty_removes_identity_false_positives_and_still_detects_abuse(
    spark,
):
    rng = random.Random(5)
    insults = ("idiots", "morons", "scum")
    identity_terms = ("muslim", "gay")
    # These identity terms appear only in abusive examples, a third of which use a unique insult.
    examples = [
        (
            f"{random_text(6, n)} {rng.choice(identity_terms)} {rng.choice(insults) if n % 3 else f'{n}x'}.",
            1,
        )
        for n in range(150)
    ]
    examples += [(f"{random_text(8, n)}.", 0) for n in range(1000, 1450)]
    neutral = pa.array(
        [
            f"my {term} neighbour {random_text(4, n)}"
            for term in identity_terms
            for n in range(20)
        ]
    )
    abusive = pa.array(
        [f"{term} {insult}" for term in (*identity_terms, "all") for insult in insults]
    )

    baseline_model = fit_classifier(
        spark, replace(CLASSIFIERS["toxic"], fairness=0), examples
    )
    debiased_model = fit_classifier(spark, CLASSIFIERS["toxic"], examples)
    assert (baseline_model.score_texts(neutral) >= 0.5).mean() > 0.9
    assert (debiased_model.score_texts(neutral) >= 0.5).mean() == 0
    assert (debiased_model.score_texts(abusive) >= 0.5).all()
    assert (
        debiased_model.score_texts(
            pa.array([f"{random_text(20_000, 7)} SCUM, idiots, morons!"])
        )[0]
        >= 0.5
    )
