"""Sequence packing: concatenate all document tokens and split them into fixed-length windows.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums of
the partition totals convert these to global offsets, and the second pass splits at every multiple
of the window size. Neither pass shuffles tokens.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeloss.llm import arrays, frames
from storeloss.llm.frames import Batches
from storeloss.llm.tokenizing import TOKEN_ID_DTYPE, shared_encoder

_TEXT_BATCH_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents and return one row per segment, the part of a document within one sequence.

    Columns: the ID; ``start``, the segment's token offset in the document; ``length``;
    ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence; and ``ids``, as little-endian
    unsigned 32-bit integers. Every sequence but the last is full. Documents follow partition order.

    Each row is a document, even if its ID is null or duplicated, and is terminated by ``end_id``.
    Null or empty text yields only that token, and long text spans as many sequences as needed.
    Empty input produces no sequences. Other input columns are ignored.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token.")
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), frames.sanitize_text(text_column)
    )
    # Materialize the tokens so both passes see the same offsets even if a task is retried.
    tokenized_docs = frames.materialize(
        _tokenize_documents(texts, tokenizer_path, end_id)
    )

    partition_totals = tokenized_docs.groupBy("part").agg(
        F.sum("doc_tokens").alias("total")
    )
    base_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    partition_offsets = F.broadcast(
        partition_totals.select("part", base_offset.alias("base"))
    )

    doc_start = F.col("base") + F.col("before")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, F.lit(window))
            for offset in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * window
    segment_start = F.greatest(doc_start, sequence_start)
    segment_length = F.least(doc_end, sequence_start + window) - segment_start
    return (
        tokenized_docs.join(partition_offsets, "part")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            F.col("id").alias(id_column),
            (segment_start - doc_start).alias("start"),
            segment_length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            F.substring(
                "ids",
                _token_count_to_bytes(segment_start - doc_start) + 1,
                _token_count_to_bytes(segment_length),
            ).alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, *, pad_id: int, window: int = 2048, id_column: str = "doc_id"
) -> DataFrame:
    """Concatenate segments into rows of ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``.

    A short sequence is padded to the window size, unless its length is a power of two.
    """
    boundary_columns = ["offset", "length", id_column, "start"]
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_columns, "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = F.aggregate(
        "pieces.ids",
        F.lit(b""),
        lambda acc, segment_tokens: F.concat(acc, segment_tokens),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        F.rpad(
            token_ids,
            _token_count_to_bytes(padded_length),
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
    )


def _tokenize_documents(
    texts: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Return each document's token ``ids``, partition, and offset in the partition (``before``)."""
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    end_token_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()

    def tokenize(batches: Batches) -> Batches:
        encoder = shared_encoder(tokenizer_broadcast.value)
        next_offset = 0
        for batch in arrays.split_batches_by_text_size(batches, _TEXT_BATCH_BYTES):
            token_ids = encoder.encode(batch["text"]).cast(pa.binary())
            token_ids = pc.binary_join_element_wise(token_ids, end_token_bytes, b"")
            token_counts = (
                pc.binary_length(token_ids).to_numpy().astype(np.int64)
                // TOKEN_ID_DTYPE.itemsize
            )
            offsets = next_offset + arrays.counts_to_offsets(token_counts)
            next_offset = offsets[-1]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "before": offsets[:-1],
                    "doc_tokens": token_counts,
                    "ids": token_ids,
                }
            )

    schema = "id long, part int, before long, doc_tokens long, ids binary"
    return frames.map_batches(texts, tokenize, schema)


def _token_count_to_bytes(token_count: Column) -> Column:
    return (token_count * TOKEN_ID_DTYPE.itemsize).cast("int")
