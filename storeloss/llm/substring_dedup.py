"""Removing long repeated substrings with longest-previous-factor arrays.

The corpus's suffix array is never built in one piece. Suffixes that could agree on ``min_bytes``
share a bucket, and each task sorts the suffixes of a few buckets:

1. One scan lists the buckets of all suffixes. Those that occur once cannot hold a repeat.
2. The stretches of text behind the others are shuffled to their buckets.
3. A task sorts their suffixes and reads the repeats off the longest-previous-factor array.
4. A bucket too large for that is salted. Its parts are cut into finer buckets, equal stretches are
   reduced to the first, and what remains goes back to step 3.

Passages that have ``min_words`` in fewer than ``min_bytes`` are listed by the same scan. Their ends
are known, so those that share a bucket need no sorting and are grouped by their text.

Hashes only route suffixes. Whether two strings are equal is always decided on their bytes.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloss.llm import arrays, frames
from storeloss.llm.frames import Batches, materialize
from storeloss.llm.suffix_arrays import (
    bucket_short_passages,
    bucket_suffixes,
    longest_previous_factors,
    sort_suffixes,
)
from storeloss.operators.joins import join_lookup

# ``count`` suffixes of document (``id``, ``hash``) from byte ``start`` on. With a ``bucket`` they
# are still to be judged, on their ``text``; without one they are known to be repeats.
_SUFFIX_RANGE_SCHEMA = (
    "id long, hash long, start long, count long, bucket long, text binary"
)
_DOCUMENT_KEYS = ["id", "hash"]

_NARROWING_FACTOR = 8
_CHUNK_BYTES = 1 << 17
_SORT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every byte covered by a string of ``min_bytes`` that also starts somewhere earlier.

    Texts are UTF-8 bytes, ordered by id and then by offset. Matches may overlap and may lie in one
    document, but never cross documents, and all are judged on the input. Without ``keep_first``,
    the first occurrence goes too. ``bucket_suffixes`` bounds a task's memory at about twice that
    many times ``min_bytes``, and has no effect on the result.

    With ``min_words``, a repeated passage of so many whole words goes as well, however few bytes it
    has. Words are separated by ASCII white space.

    A null text is empty. Rows equal in id and text are one document, and each gets its result. A
    null id sorts after all others.
    """

    min_bytes: int = 400
    keep_first: bool = True
    bucket_suffixes: int = 1 << 17
    id_column: str = "doc_id"
    text_column: str = "text"
    min_words: int | None = None

    def __post_init__(self):
        if self.min_bytes < 1 or self.bucket_suffixes < 16:
            raise ValueError(
                "min_bytes must be 1 or more, and bucket_suffixes 16 or more."
            )
        if self.min_words is not None and self.min_words < 1:
            raise ValueError("min_words must be 1 or more.")

    def cut(self, docs: DataFrame) -> DataFrame:
        """Per row: the id, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

        Spans are the maximal removed runs, in order, from ``start`` up to but excluding ``end``.
        """
        return self._with_spans(docs.select(self.id_column, self.text_column)).select(
            F.col("row")[self.id_column].alias(self.id_column),
            F.length("text").cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(F.col("spans")).cast("binary").alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the repeats cut out of their texts; other texts, null included, stay.

        A character that a span covers only in part is kept, so the texts remain valid UTF-8.
        """
        original = F.col("row")[self.text_column]
        narrowed = F.transform("spans", _align_to_char_boundaries)
        spans = F.filter(narrowed, lambda span: span.start < span.end)
        rows = self._with_spans(docs).withColumn("spans", spans)
        text = F.when(F.size("spans") > 0, _remove_spans(F.col("spans"))).otherwise(
            original
        )
        rewritten = F.col("row").withField(f"`{self.text_column}`", text)
        return rows.select(rewritten.alias("row")).select("row.*")

    def _with_spans(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            frames.row_key(self.id_column, self.text_column), frames.row_struct()
        )
        rows = rows.select("key.*", "row")
        text = F.coalesce(
            F.col("row")[self.text_column].cast("binary"), F.lit(b"")
        ).alias("text")
        shared = _find_candidate_ranges(
            rows.select(*_DOCUMENT_KEYS, text), self.min_bytes, self.min_words
        )
        # The one shuffle of all texts. Those that share nothing are set aside and move no further.
        marked = _join_matches(rows, shared).withColumn(
            "shares", F.isnotnull("stretches")
        )
        marked = materialize(marked, partition_by="shares").withColumn("text", text)
        sharing = marked.filter("shares")
        cut = _join_matches(sharing, _find_spans_to_remove(sharing, self))
        rows = cut.unionByName(marked.filter("NOT shares"), allowMissingColumns=True)
        return rows.select("row", "text", F.coalesce("spans", F.array()).alias("spans"))


def _join_matches(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Join by hashing the findings, which are far smaller than the texts, so none is sorted."""
    return docs.join(findings.hint("shuffle_hash"), _DOCUMENT_KEYS, "left")


def _max_reach(depth: int) -> int:
    return max(1, 2 * depth // 3)


@frames.settled
def _find_candidate_ranges(
    texts: DataFrame, depth: int, words: int | None
) -> DataFrame:
    """Per document, the ``stretches`` that may begin a repeat of ``depth`` bytes or ``words``."""

    def list_stretches(batches: Batches) -> Batches:
        for docs in arrays.split_batches_by_text_size(batches, _CHUNK_BYTES):
            data, offsets = arrays.flatten_bytes(docs["text"])
            kinds = [bucket_suffixes(data, offsets, depth, _max_reach(depth))]
            if words:
                kinds.append(bucket_short_passages(data, offsets, depth, words))
            for stretches in kinds:
                found = stretches._asdict()
                rows = found.pop("text")
                yield pa.record_batch(
                    {name: docs[name].take(rows) for name in _DOCUMENT_KEYS} | found
                )

    schema = "id long, hash long, start long, count long, bucket long, visits long"
    listed = materialize(frames.map_batches(texts, list_stretches, schema))
    shared = (
        listed.groupBy("bucket")
        .agg(F.sum("visits").alias("visits"))
        .filter("visits > 1")
    )
    return (
        join_lookup(
            listed, materialize(shared.select("bucket")), ["bucket"], "id", "inner"
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "count", "bucket"))).alias(
                "stretches"
            )
        )
    )


@frames.settled
def _find_spans_to_remove(docs: DataFrame, dedup: SubstringDedup) -> DataFrame:
    text = F.substring("text", F.col("start") + 1, F.col("count") + dedup.min_bytes - 1)
    stretches = docs.select(*_DOCUMENT_KEYS, F.inline("stretches"), "text").withColumn(
        "text", text
    )
    pending = stretches.filter("count > 0") if dedup.min_words else stretches
    reach, repeats = _max_reach(dedup.min_bytes), []
    while not (repeats and pending.isEmpty()):
        reach = max(1, reach // _NARROWING_FACTOR)
        judged = materialize(_judged(pending, dedup, reach))
        repeats.append(judged.filter("bucket IS NULL"))
        pending = judged.filter("bucket IS NOT NULL")
    if dedup.min_words:
        repeats.append(
            _find_repeated_passages(docs, stretches.filter("count < 1"), dedup)
        )
    return _merged(reduce(DataFrame.union, repeats), dedup.min_bytes)


def _find_repeated_passages(
    docs: DataFrame, passages: DataFrame, dedup: SubstringDedup
) -> DataFrame:
    """The runs of short passages that are repeats.

    A repeated text has such a passage at every word. The few that stay are therefore sent to their
    document, where the others are merged, so that a repeat costs one row however long it is.
    """
    place = F.struct(*_DOCUMENT_KEYS, "start")
    kept = passages.groupBy("text").agg(
        F.min(place).alias("first"), F.max(place).alias("last")
    )
    if not dedup.keep_first:
        kept = kept.filter(F.col("first") == F.col("last"))
    kept = kept.selectExpr("first.*", "first.start + length(text) AS end").groupBy(
        *_DOCUMENT_KEYS
    )
    kept = kept.agg(F.collect_list(F.struct("start", "end")).alias("kept"))

    tail = dedup.min_bytes - 1
    short = docs.select(
        *_DOCUMENT_KEYS, F.filter("stretches", lambda s: s["count"] < 1).alias("own")
    )
    every_end = F.transform(
        "own", lambda passage: passage.start + passage["count"] + tail
    )
    repeats = short.join(kept, _DOCUMENT_KEYS, "left").select(
        *_DOCUMENT_KEYS,
        F.array_except("own.start", F.coalesce("kept.start", F.array())).alias(
            "starts"
        ),
        F.array_except(every_end, F.coalesce("kept.end", F.array())).alias("ends"),
    )
    # All have as many words, so they end in the order in which they start.
    opens = F.expr("filter(starts, (at, n) -> coalesce(at > get(ends, n - 1), true))")
    closes = F.expr("filter(ends, (at, n) -> coalesce(at < get(starts, n + 1), true))")
    runs = repeats.select(
        *_DOCUMENT_KEYS, F.inline(F.arrays_zip(opens, closes)).alias("start", "end")
    )
    count = f"end - start - {tail} AS count"
    return runs.selectExpr(
        *_DOCUMENT_KEYS, "start", count, "NULL AS bucket", "NULL AS text"
    )


def _judged(stretches: DataFrame, dedup: SubstringDedup, finer_reach: int) -> DataFrame:
    """The repeats of the buckets that fit a task, and finer stretches in place of the others."""
    parts = F.ceil(F.sum("count") / dedup.bucket_suffixes).alias("parts")
    crowded = materialize(stretches.groupBy("bucket").agg(parts).filter("parts > 1"))
    salt = F.coalesce(
        F.pmod(F.xxhash64(*_DOCUMENT_KEYS, "start"), "parts") + 1, F.lit(0)
    )
    salted = (
        join_lookup(stretches, crowded, ["bucket"], "id")
        .withColumn("salt", salt)
        .drop("parts")
    )

    def judge(batches: Batches) -> Batches:
        waiting, suffixes = [], 0
        for (salt, _), rows in frames.iter_groups(batches, ["salt", "bucket"]):
            if salt:
                yield from _split_skewed_bucket(
                    _sort_and_deduplicate_ranges([rows]), dedup, finer_reach
                )
                continue
            waiting.append(rows)
            suffixes += rows["count"].to_numpy().sum()
            if suffixes >= _SORT_BATCH_SIZE:
                yield _find_repeated_suffixes(
                    _sort_and_deduplicate_ranges(waiting), dedup
                )
                waiting, suffixes = [], 0
        if waiting:
            yield _find_repeated_suffixes(_sort_and_deduplicate_ranges(waiting), dedup)

    return frames.map_batches(
        frames.cluster_by_keys(salted, ["salt", "bucket"]), judge, _SUFFIX_RANGE_SCHEMA
    )


def _sort_and_deduplicate_ranges(stretches: list[pa.RecordBatch]) -> pa.RecordBatch:
    place = [*_DOCUMENT_KEYS, "start"]
    rows = pa.concat_batches(stretches).sort_by([(name, "ascending") for name in place])
    return rows.filter(
        arrays.run_start_mask(*(rows[name].to_numpy() for name in place))
    )


def _find_repeated_suffixes(
    stretches: pa.RecordBatch, dedup: SubstringDedup
) -> pa.RecordBatch:
    """The runs of repeated suffixes in some whole buckets."""
    data, offsets = arrays.flatten_bytes(stretches["text"])
    counts = stretches["count"].to_numpy()
    starts = arrays.concat_ranges(offsets[:-1], counts)
    positions, lcp = sort_suffixes(data, starts, dedup.min_bytes)
    factors = longest_previous_factors(positions, lcp, dedup.min_bytes)
    if not dedup.keep_first:
        factors = np.maximum(
            factors, longest_previous_factors(-positions, lcp, dedup.min_bytes)
        )
    repeated = np.zeros(len(starts), bool)
    repeated[positions] = factors >= dedup.min_bytes

    rows = arrays.counts_to_run_ids(counts)[repeated]
    return _merge_subranges(
        stretches, rows, starts[repeated] - offsets[rows], np.ones_like(rows)
    )


def _split_skewed_bucket(
    stretches: pa.RecordBatch, dedup: SubstringDedup, reach: int
) -> Batches:
    """Cut part of a crowded bucket finer. Of equal pieces, only the first is still to be judged."""
    data, offsets = arrays.flatten_bytes(stretches["text"])
    rows, starts, counts, buckets, _ = bucket_suffixes(
        data, offsets, dedup.min_bytes, reach
    )
    content = data.tobytes()
    begins = offsets[rows] + starts
    bounds = zip(begins.tolist(), (begins + counts + dedup.min_bytes - 1).tolist())
    pieces = pa.array([content[begin:end] for begin, end in bounds]).dictionary_encode()
    kinds = pieces.indices.to_numpy()
    _, firsts, copies = np.unique(kinds, return_index=True, return_counts=True)
    repeated = copies[kinds] > 1
    if dedup.keep_first:
        repeated[firsts] = False
    yield _merge_subranges(
        stretches, rows[repeated], starts[repeated], counts[repeated]
    )
    yield _build_subranges(
        stretches,
        rows[firsts],
        starts[firsts],
        counts[firsts],
        buckets[firsts],
        pieces.dictionary,
    )


def _merge_subranges(
    stretches: pa.RecordBatch, rows: np.ndarray, skipped: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Repeated :func:`_parts`, given in text order, as one row per stretch that has any.

    A stretch has no more suffixes than a repeat has bytes, so its first and its last repeat cover
    all the bytes between them.
    """
    firsts = np.flatnonzero(arrays.run_start_mask(rows))
    ends = np.maximum.reduceat(skipped + counts, firsts)
    return _build_subranges(
        stretches, rows[firsts], skipped[firsts], ends - skipped[firsts]
    )


def _build_subranges(
    stretches: pa.RecordBatch,
    rows: np.ndarray,
    skipped: np.ndarray,
    counts: np.ndarray,
    buckets: np.ndarray | None = None,
    texts: pa.Array | None = None,
) -> pa.RecordBatch:
    """Shorter stretches, each so many suffixes into one of the given ones."""
    return pa.record_batch(
        {
            **{name: stretches[name].to_numpy()[rows] for name in _DOCUMENT_KEYS},
            "start": stretches["start"].to_numpy()[rows] + skipped,
            "count": counts,
            "bucket": pa.nulls(len(rows), pa.int64()) if buckets is None else buckets,
            "text": pa.nulls(len(rows), pa.binary()) if texts is None else texts,
        }
    )


def _merged(repeats: DataFrame, depth: int) -> DataFrame:
    """Per document, the maximal runs of bytes that the repeated suffixes' prefixes cover."""
    in_order = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    reached = F.max("end").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    return (
        repeats.select(
            *_DOCUMENT_KEYS, "start", F.expr(f"start + count + {depth - 1} AS end")
        )
        .withColumn("opens", F.col("start") > F.coalesce(reached, F.lit(-1)))
        .withColumn(
            "start", F.max(F.when(F.col("opens"), F.col("start"))).over(in_order)
        )
        .groupBy(*_DOCUMENT_KEYS, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(spans: Column) -> Column:
    """The bytes of ``text`` outside the spans, as a string that need not be valid UTF-8."""
    begins = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length("text").cast("long"))
    kept = F.zip_with(
        begins, ends, lambda begin, end: F.substring("text", begin + 1, end - begin)
    )
    return F.array_join(kept.cast("array<string>"), "")


def _align_to_char_boundaries(span: Column) -> Column:
    """The span narrowed to the characters of ``text`` that it covers completely."""

    def boundary(at: Column, step: int) -> Column:
        near = [at + step * distance for distance in range(3)]
        inside = [
            F.substring("text", place + 1, 1).between(b"\x80", b"\xbf")
            for place in near
        ]
        return F.coalesce(
            *(F.when(~no, place) for no, place in zip(inside, near)), at + 3 * step
        )

    return F.struct(
        boundary(span.start, 1).alias("start"), boundary(span.end, -1).alias("end")
    )
