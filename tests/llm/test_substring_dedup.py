import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storeloss.llm import arrays, jobs, substring_dedup
from storeloss.llm.substring_dedup import SubstringDedup
from storeloss.llm.suffix_arrays import (
    bucket_suffixes,
    longest_previous_factors,
    sort_suffixes,
)
from tests.llm.corpus import collect_by_id, random_text, table, with_conflicting_columns

small_alphabet_bytes = st.text("ab", max_size=60).map(str.encode)


def brute_force_dedup(texts, min_length, keep_first):
    """Return the original byte count, removed spans and remaining bytes for each document ID."""
    texts = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}

    def hash_windows(text):
        return (
            hash(text[pos : pos + min_length])
            for pos in range(len(text) - min_length + 1)
        )

    occurrences = Counter(
        window_hash for text in texts.values() for window_hash in hash_windows(text)
    )
    seen, results = set(), {}
    for doc_id, text in texts.items():
        removed_mask = np.zeros(len(text), bool)
        for pos, window_hash in enumerate(hash_windows(text)):
            if occurrences[window_hash] > 1:
                removed_mask[pos : pos + min_length] |= (
                    window_hash in seen or not keep_first
                )
                seen.add(window_hash)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results[doc_id] = (
            len(text),
            list(zip(boundaries[::2], boundaries[1::2])),
            remaining,
        )
    return results


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 12))
def test_longest_previous_factors_match_brute_force(text, depth):
    padded = text + b"$" * depth
    starts = np.arange(len(text))
    order, lcp = sort_suffixes(np.frombuffer(padded, np.uint8), starts, depth)
    prefixes = [padded[pos : pos + depth] for pos in starts]
    assert [prefixes[pos] for pos in order] == sorted(prefixes)
    assert longest_previous_factors(order, lcp).tolist() == [
        max(
            (len(commonprefix([prefixes[pos], earlier])) for earlier in prefixes[:pos]),
            default=0,
        )
        for pos in order
    ]


@settings(deadline=None)
@given(
    st.lists(small_alphabet_bytes, min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(1, 12),
)
def test_suffixes_are_bucketed_once_and_equal_prefixes_share_a_bucket(
    texts, depth, reach
):
    data = b"".join(texts)
    offsets = arrays.counts_to_offsets([len(text) for text in texts])
    runs = bucket_suffixes(
        np.frombuffer(data, np.uint8), offsets, depth, min(reach, depth)
    )
    assignments = [
        (text_index, pos, bucket)
        for text_index, start, count, bucket, _ in zip(*runs)
        for pos in range(start, start + count)
    ]
    assert [entry[:2] for entry in assignments] == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - depth + 1)
    ]
    bucket_by_window = {}
    for text_index, pos, bucket in assignments:
        window = texts[text_index][pos : pos + depth]
        assert (
            window not in bucket_by_window
            or runs.visits[runs.bucket == bucket].sum() > 1
        )
        assert bucket_by_window.setdefault(window, bucket) == bucket


def test_dedup_matches_brute_force_on_supplied_documents(spark, supplied, documents):
    expected = {
        doc_id: (size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, (size, spans, remaining) in brute_force_dedup(
            documents, 400, False
        ).items()
    }
    assert collect_by_id(jobs.cut_repeated_substrings(spark, supplied)) == expected


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_suffixes", [16, 1 << 17])
def test_common_passages_and_periodic_texts(
    spark, without_broadcasts, keep_first, bucket_suffixes
):
    rng = random.Random(3)
    passage = random_text(20, 0)
    texts = [
        f"{random_text(8, seed)} {passage[seed % 9 :]} {random_text(8, -seed)}"
        for seed in range(1, 90)
    ]
    texts += [
        "a" * 700,
        "ab" * 200,
        "xyz" * 13 + "x",
        "xyz" * 14,
        "q" * 39,
        *[random_text(30, 99)] * 25,
    ]
    texts += ["".join(rng.choices(["né", "€€€€", "😀" * 3], k=40)) for _ in range(20)]
    texts = dict(enumerate(rng.sample(texts, len(texts))))

    result_df = SubstringDedup(40, keep_first, bucket_suffixes).cut(
        table(spark, texts.items())
    )
    assert collect_by_id(result_df) == brute_force_dedup(texts, 40, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_repeats_meeting_word_or_byte_threshold(
    spark, without_broadcasts, keep_first
):
    rng = random.Random(5)
    words = ["a ", "b ", "né\n", "ab \t", "abcdefgh "]
    texts = [
        "".join(rng.choices(words, k=rng.randint(0, 30))).strip() for _ in range(150)
    ]
    texts = dict(enumerate([*texts, "x " * 300, " \n"]))
    occurrences = {}
    for doc_id, text in texts.items():
        data = text.encode()
        matches = list(re.finditer(rb"\S+", data))
        word_spans = [
            (first.start(), last.end()) for first, last in zip(matches, matches[4:])
        ]
        byte_spans = [(pos, pos + 24) for pos in range(len(data) - 23)]
        for start, end in sorted({*word_spans, *byte_spans}):
            occurrences.setdefault(data[start:end], []).append((doc_id, start, end))
    repeats = [
        span
        for spans in occurrences.values()
        if spans[1:]
        for span in spans[keep_first:]
    ]

    actual = (
        SubstringDedup(24, keep_first, min_words=5)
        .cut(table(spark, texts.items()))
        .collect()
    )
    assert {
        (row.doc_id, pos)
        for row in actual
        for span in row.spans
        for pos in range(*span)
    } == {(doc_id, pos) for doc_id, start, end in repeats for pos in range(start, end)}


def test_shared_short_word_passage_emits_one_repeat_row_per_duplicate(
    spark, monkeypatch
):
    original_merge = substring_dedup._merged
    repeat_counts = []

    def spy_merge(repeats_df, depth):
        repeat_counts.append(repeats_df.count())
        return original_merge(repeats_df, depth)

    monkeypatch.setattr(substring_dedup, "_merged", spy_merge)
    shared_passage = " ".join(f"w{i}" for i in range(60))
    rows = [(doc_id, f"a{doc_id} {shared_passage} z{doc_id}") for doc_id in range(40)]
    deduped_df = SubstringDedup(min_words=5).deduplicate(table(spark, rows))
    assert sorted(deduped_df.collect()) == [
        rows[0],
        *((n, f"a{n}  z{n}") for n in range(1, 40)),
    ]
    assert repeat_counts == [39]


def test_oversized_bucket_emits_at_most_one_repeat_per_suffix_run(spark, monkeypatch):
    original_find_repeats = substring_dedup._judged
    row_counts = []

    def spy_find_repeats(runs_df, *args):
        output_df = original_find_repeats(runs_df, *args)
        row_counts.append((runs_df.count(), output_df.filter("bucket IS NULL").count()))
        return output_df

    monkeypatch.setattr(substring_dedup, "_judged", spy_find_repeats)
    texts = dict.fromkeys(range(60), random_text(120, 0))
    result_df = SubstringDedup(280, bucket_suffixes=2000).cut(
        table(spark, texts.items())
    )
    assert collect_by_id(result_df) == brute_force_dedup(texts, 280, True)
    assert len(row_counts) > 1 and all(
        num_repeats <= num_runs for num_runs, num_repeats in row_counts
    )


def test_overlapping_repeats_do_not_combine_to_reach_min_words(spark):
    rows = [
        (1, "a b c d"),
        (2, "b c d e"),
        (3, "a b c d e"),
        (3, "a b c d e"),
        (4, None),
    ]
    deduped_df = SubstringDedup(min_words=5).deduplicate(
        table(spark, [*rows, (None, "a b c d e f")])
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter([*rows, (None, " f")])


def test_matches_stay_within_documents_and_require_min_length(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "abcdefghij"),
        (4, "-bcdefghij"),
        (5, "+abcdefghij+"),
    ]
    deduped_df = SubstringDedup(10).deduplicate(table(spark, rows, partitions=1))
    assert dict(deduped_df.collect()) == dict(rows) | {5: "++"}


def test_removal_respects_utf8_character_boundaries(spark):
    # The characters before the repeat share their last byte; those after it share their first.
    rows = [(1, "é0123456789é"), (2, "ĩ0123456789è")]
    assert dict(SubstringDedup(10).deduplicate(table(spark, rows)).collect())[2] == "ĩè"


def test_edge_case_rows(spark):
    text = random_text(200, 1)
    long_text = random_text(150_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, f"{text}!"),
        (4, long_text * 2),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (4, "other"), (5, "z" * 500_000)])
    )
    deduped_df = SubstringDedup().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text").collect())
    ) == Counter([*rows[:4], (None, "!"), (4, long_text), (4, "other"), (5, "z")])


def test_empty_table(spark):
    assert SubstringDedup().cut(table(spark, [])).count() == 0
