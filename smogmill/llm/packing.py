"""Pack tokenized documents into as few fixed-length training sequences as possible.

The packing plan is built from the histogram of piece lengths, which has at most one row per length.
Pieces are assigned to slots by their rank in length order, so each task only needs its own rows.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from smogmill.llm.arrays import (
    build_binary_array,
    to_byte_buffers,
    expand_ranges,
    build_list_array,
    lengths_to_row_indices,
)
from smogmill.llm.batches import with_computed_columns
from smogmill.llm.packing_plan import NUM_SIZE_GROUPS, BinGroup, plan_bins
from smogmill.llm.tables import materialize, sanitize_text, unique_column_name
from smogmill.llm.tokenizer import ENCODER_SLICE_BYTES, SegmentEncoder
from smogmill.operators.ordering import with_row_number

SEQUENCE_LENGTH = 2048
EOD_TOKEN_ID = 0


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eod_token_id: int = EOD_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eod_token_id``, and split it if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length`` and ``token_ids`` (little-endian uint32). A null or empty text gives one
    piece containing only ``eod_token_id``. Every input row is treated as a document, even if its
    id is null or duplicated.
    """
    kernel = partial(
        _encode_pieces, SegmentEncoder(tokenizer_path), capacity, eod_token_id
    )
    texts = documents.select("doc_id", "text")
    tokenized_df = with_computed_columns(
        texts, kernel, [sanitize_text()], "pieces array<binary>", ENCODER_SLICE_BYTES
    )
    return tokenized_df.select(
        "doc_id", posexplode("pieces").alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("token_ids") / 4).cast("bigint").alias("length"),
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, groups: int = NUM_SIZE_GROUPS
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows of (doc_id, piece, length, ...).

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length
    are assigned in ``doc_id`` and ``piece`` order, and duplicate rows each get their own position.
    Both columns are null if a piece's length is null or not between 1 and ``capacity``.
    """
    row_id_col = unique_column_name(pieces, "row")
    unassigned_df = pieces.drop("sequence_id", "offset")
    indexed_df = materialize(
        unassigned_df.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    sort_cols = ["length", "doc_id", "piece", row_id_col]
    valid_df = indexed_df.filter(col("length").between(1, capacity))
    ranked_df = with_row_number(valid_df.select(sort_cols), sort_cols, "rank")
    histogram = dict(ranked_df.groupBy("length").count().collect())

    # There is one slot per length and bin group, so the table size is bounded by the capacity alone.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity, groups))
    )
    index_in_slot = col("rank") - col("first_rank")
    assignments = (
        ranked_df.join(broadcast(slots), "length")
        .filter(index_in_slot.between(0, col("pieces") - 1))
        .select(
            row_id_col,
            expr("first_sequence + (rank - first_rank) div repeats").alias(
                "sequence_id"
            ),
            (col("offset") + index_in_slot % col("repeats") * col("length")).alias(
                "offset"
            ),
        )
    )
    return indexed_df.join(assignments, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences with ``sequence_id``, ``token_ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        sorted_pieces["token_ids"], lit(b""), lambda acc, x: concat(acc, x)
    )
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(token_ids.alias("token_ids"), sorted_pieces["offset"].alias("offsets"))
    )


def _encode_pieces(
    encoder: SegmentEncoder, capacity: int, eod_token_id: int, texts: pa.Array
) -> tuple:
    encoded = encoder.encode(texts)
    id_bytes, id_offsets = to_byte_buffers(encoded.ids)
    offsets = id_offsets[encoded.offsets] // 4
    token_ids = np.insert(id_bytes.view("<u4"), offsets[1:], eod_token_id)
    offsets += np.arange(len(offsets))
    piece_counts = -(-np.diff(offsets) // capacity)
    row_indices = lengths_to_row_indices(piece_counts)
    starts = offsets[row_indices] + capacity * expand_ranges(
        0 * piece_counts, piece_counts
    )
    pieces = build_binary_array(
        token_ids.view(np.uint8), 4 * np.r_[starts, len(token_ids)]
    )
    return (build_list_array(row_indices, len(texts), pieces),)


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Map each slot in the plan to the range of piece ranks (1-based, by length) that fills it."""
    slots = []
    for bin_group, first_sequence in zip(
        plan, accumulate((b.count for b in plan), initial=0)
    ):
        offsets = accumulate(
            (length * repeats for length, repeats in bin_group.contents), initial=0
        )
        for (length, repeats), offset in zip(bin_group.contents, offsets):
            slots.append(
                (length, first_sequence, offset, repeats, repeats * bin_group.count)
            )
    columns = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    table = dict(
        zip(["length", "first_sequence", "offset", "repeats", "pieces"], columns)
    )
    return pa.table(
        {**table, "first_rank": np.cumsum(table["pieces"]) - table["pieces"] + 1}
    )
