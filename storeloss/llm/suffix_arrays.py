"""Task-local suffix, longest-common-prefix (LCP) and longest-previous-factor (LPF) arrays."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from storeloss.llm import arrays

_COMPARE_BATCH_SIZE = 1024


class SuffixRanges(NamedTuple):
    """Ranges of ``count`` consecutive suffixes of a ``text``, from ``start``, in one ``bucket``.

    ``visits`` exceeds 1 if the bucket's minimizer recurs within a run of suffixes, in which case
    the run may contain duplicates of its own text.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    bucket: np.ndarray
    visits: np.ndarray


def bucket_suffixes(
    data: np.ndarray, offsets: np.ndarray, depth: int, reach: int
) -> SuffixRanges:
    """Bucket all suffixes of at least ``depth`` bytes from the texts concatenated in ``data``.

    The first ``depth`` bytes of a suffix contain ``reach`` substrings of ``depth - reach + 1``
    bytes. The one with the smallest hash, the minimizer (Roberts et al. 2004), determines the
    bucket, so suffixes with the same ``depth``-byte prefix share a bucket. About ``reach / 2``
    consecutive suffixes also share one and can be shuffled as a single range. A range has at most
    ``reach`` suffixes.
    """
    width = depth - reach + 1
    if len(data) < depth:
        return SuffixRanges(*np.zeros((5, 0), np.int64))
    hashes = _rolling_reduce(data.astype(np.uint32), width, _hash_pair) * np.uint32(
        0x9E3779B1
    )
    sort_keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(sort_keys, reach, np.minimum).astype(np.uint32)

    is_run_start = arrays.run_start_mask(minimizers)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    limits = offsets[1:] - depth + 1
    starts, text_ids = (
        column[starts < limits[text_ids]] for column in (starts, text_ids)
    )
    view = memoryview(data)
    digests = (
        xxh3_64_intdigest(view[pos : pos + width])
        for pos in minimizers[starts].tolist()
    )
    buckets = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)

    # In periodic text the minimizer's position advances every period, but its bucket is unchanged.
    is_run_start = arrays.run_start_mask(text_ids, buckets)
    visits = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    starts, text_ids, buckets = (
        starts[is_run_start],
        text_ids[is_run_start],
        buckets[is_run_start],
    )
    ends = np.minimum(np.append(starts, len(data))[1:], limits[text_ids])
    ranges_per_run = -((starts - ends) // reach)
    run_ids = arrays.counts_to_run_ids(ranges_per_run)
    starts = starts[run_ids] + reach * arrays.concat_ranges(0, ranges_per_run)
    counts = np.minimum(ends[run_ids] - starts, reach)
    return SuffixRanges(
        text_ids[run_ids],
        starts - offsets[text_ids[run_ids]],
        counts,
        buckets[run_ids],
        visits[run_ids],
    )


def bucket_short_passages(
    data: np.ndarray, offsets: np.ndarray, depth: int, num_words: int
) -> SuffixRanges:
    """Bucket every passage of ``num_words`` whole words that is shorter than ``depth`` bytes.

    Each passage gets its own range. A range spans ``count + depth - 1`` bytes, so short passages
    are identified by a ``count`` below 1. Identical passages share a bucket.
    """
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    in_word = np.zeros(len(data) + 1, bool)
    in_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    in_word[offsets] = False
    ends = np.flatnonzero(is_word_byte & ~in_word[1:])[num_words - 1 :] + 1
    starts = np.flatnonzero(is_word_byte & ~in_word[:-1])[: len(ends)]
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    is_short_passage = (ends - starts < depth) & (ends <= offsets[text_ids + 1])
    starts, ends, text_ids = (
        starts[is_short_passage],
        ends[is_short_passage],
        text_ids[is_short_passage],
    )

    view = memoryview(data)
    digests = (
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    buckets = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
    counts = ends - starts - depth + 1
    return SuffixRanges(
        text_ids, starts - offsets[text_ids], counts, buckets, np.ones_like(counts)
    )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays for the suffixes at ``starts``, comparing ``depth`` bytes.

    The suffix array holds indices into ``starts``; ``lcp[i]`` compares entries ``i - 1`` and ``i``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int64)
    for batch_start in range(1, len(order), _COMPARE_BATCH_SIZE):
        rows = prefixes[order[batch_start - 1 : batch_start + _COMPARE_BATCH_SIZE]]
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[batch_start : batch_start + len(first_diff)] = np.where(
            (first_diff > 0) | differs[:, 0], first_diff, depth
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix that also starts earlier.

    The longest earlier match is the nearest entry on either side with a smaller position
    (Crochemore and Ilie 2008). Factors shorter than ``min_length`` are skipped and reported as 0.
    """
    left_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _match_with_previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each entry's LCP with the previous smaller position, using pointer jumping."""
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce sliding windows of ``width`` values by doubling; the last two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint32(0x85EBCA6B)
    mixed ^= mixed >> 15
    mixed += right
    return mixed
