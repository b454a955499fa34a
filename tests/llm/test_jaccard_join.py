import random
from collections import Counter

import pytest

from storeloss.llm import jobs, linking
from storeloss.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    collect_by_id,
    classes,
    random_text,
    table,
    with_conflicting_columns,
)


def brute_force_duplicate_groups(texts, threshold=0.8):
    def build_shingles(text):
        words = (text or "").lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}

    def is_similar(a, b):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        overlap = (
            len(shingles[a] & shingles[b])
            if min_size >= max_size * threshold - 1
            else 0
        )
        return overlap > 0 and overlap / (min_size + max_size - overlap) >= threshold

    return classes(list(shingles), is_similar)


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999), (0.5, 0.9), (0.95, 0.99), (1, 0.9)]
)
def test_banding_meets_recall_with_minimum_bands(threshold, recall):
    bands, rows = JaccardJoin(threshold=threshold, recall=recall).banding()
    miss_probability = 1 - threshold**rows
    assert bands * rows <= 160
    assert 1 - miss_probability ** (bands - 1) < recall <= 1 - miss_probability**bands


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.1, max_hashes=4).banding()


def test_links_match_brute_force_on_supplied_documents(spark, supplied, documents):
    actual = collect_by_id(jobs.link_similar_documents(spark, supplied))
    assert actual == brute_force_duplicate_groups(documents)
    assert sum(not is_kept for _, _, is_kept in actual.values()) > 50


def test_splitting_large_group_into_blocks_preserves_links(spark, without_broadcasts):
    base_text = random_text(150, 1)
    chain_words = random_text(400, 2).split()
    texts = [apply_random_edits(base_text, i % 5, i) for i in range(120)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)]
    texts += [f"{random_text(60, 3)} {random_text(30, seed)}" for seed in range(10, 50)]
    texts = dict(enumerate(random.Random(0).sample(texts, len(texts))))

    linked_df = JaccardJoin(block_ngrams=2048, recall=0.999999).link(
        table(spark, texts.items())
    )
    assert collect_by_id(linked_df) == brute_force_duplicate_groups(texts)


def test_deduplicating_near_duplicates_skips_most_tiles_and_preserves_links(
    spark, monkeypatch
):
    base = random_text(200, 1)
    tail = random_text(40, 2)
    texts = [apply_random_edits(base, 1, seed) for seed in range(400)]
    # Add a near-duplicate of the base, a text similar only to that one, and a text with no match.
    texts += [
        f"{base} {tail[:100]}",
        f"{base} {tail} {random_text(25, 3)}",
        f"{base} {random_text(60, 4)}",
    ]
    texts = dict(enumerate(random.Random(0).sample(texts, len(texts))))
    tiled_row_counts = []
    into_tiles = linking.into_tiles

    def spy_into_tiles(variants_df):
        tiled_row_counts.append(into_tiles(variants_df).count())
        return into_tiles(variants_df)

    monkeypatch.setattr(linking, "into_tiles", spy_into_tiles)
    deduped_df = JaccardJoin(block_ngrams=2048).deduplicate(table(spark, texts.items()))
    expected = {
        doc_id
        for doc_id, (_, _, is_kept) in brute_force_duplicate_groups(texts).items()
        if is_kept
    }
    assert collect_by_id(deduped_df).keys() == expected and len(expected) == 2
    # An all-pairs comparison of the 39 blocks would replicate each text to 39 tiles.
    assert sum(tiled_row_counts) < 6 * len(texts)


def test_links_pair_at_threshold_but_not_below(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    actual = collect_by_id(JaccardJoin().link(table(spark, texts)))
    assert actual == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True)}


def test_edge_case_rows(spark):
    long_text = random_text(200_000, 4)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "words two"),
    ]
    rows += [(7, long_text), (8, f"{long_text} end"), (9, "twice"), (9, "twice")]
    rows += [(None, "two words"), (None, "alone")]
    docs_df = with_conflicting_columns(table(spark, rows))

    assert Counter(map(tuple, JaccardJoin().link(docs_df).collect())) == Counter(
        [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (6, 0, 6, True)]
        + [
            (4, 2, 4, True),
            (5, 2, 4, False),
            (None, 2, 4, False),
            (None, 0, None, True),
        ]
        + [(7, 1, 7, True), (8, 1, 7, False), (9, 1, 9, True), (9, 1, 9, True)]
    )
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, 4, 6, 7, 9, None]
    )


def test_empty_table(spark):
    assert JaccardJoin().link(table(spark, [])).count() == 0
