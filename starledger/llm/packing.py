"""Pack documents into training sequences by solving a cutting-stock problem.

Documents are split into pieces no longer than the sequence capacity, and the pieces are ranked by length. Only the
length histogram is collected to the driver. A linear program selects patterns of rounded lengths that fill a sequence,
and each pattern's slots are assigned a range of ranks. Rounding wastes too much space in patterns with many short
pieces, so a second linear program packs the remainder using near-exact lengths. Pieces that are left over after
rounding pattern counts to integers, or that fit no pattern without excessive padding, are concatenated and split at
the boundaries of the final sequences. Token ids are shuffled only once, when they are joined to their placements.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starledger.functions import evaluate_once
from starledger.llm.cutting_stock import round_pattern_counts, solve_lp_relaxation
from starledger.llm.token_ids import ID_TYPE, TextEncoder
from starledger.llm.workers import sizes_to_offsets
from starledger.operators.ordering import with_global_row_number
from starledger.sources.inputs import create_literal_df
from starledger.sources.scratch import set_aside

_RANK_RANGE_SCHEMA = "size long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_token long"


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for packing documents into sequences of `capacity` tokens.

    The first linear program rounds lengths up into at most `size_classes` buckets. Patterns from either program are
    used only if their average padding is at most the fraction `max_padding` of a sequence.
    """

    capacity: int = 2048
    size_classes: int = 256
    max_padding: float = 0.02

    @property
    def granule(self) -> int:
        """The width of a size class in tokens. Always a divisor of the capacity."""
        candidate_widths = range(
            -(-self.capacity // self.size_classes), self.capacity + 1
        )
        return next(width for width in candidate_widths if self.capacity % width == 0)

    def fine_sizes(self, lengths: np.ndarray) -> np.ndarray:
        """Round lengths up within their size class by at most half of `max_padding`, so short lengths stay exact."""
        steps = np.gcd(
            self.granule,
            1 << np.log2(1 + lengths * self.max_padding / 2).astype(np.int64),
        )
        return -(-lengths // steps) * steps


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    packing: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids` (encoded as
    `ID_TYPE`). Every token belongs to exactly one piece, and a sequence's pieces are contiguous from offset 0. Each
    input row is treated as a separate document, including duplicates and rows with a null id. Null and empty texts
    produce only the end-of-text token, and long texts span as many sequences as needed. Ties in length are broken by
    document id. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    bytes_per_id = encoder.dtype.itemsize

    def slice_ids(start_col: str, length: Column) -> Column:
        return substring(
            "ids",
            (col(start_col) * bytes_per_id + 1).cast("int"),
            (length * bytes_per_id).cast("int"),
        )

    encoded = docs.select(
        col(doc_id).alias("doc_id"),
        evaluate_once(encoder.ids(spark, text)).alias("ids"),
    )
    pieces = set_aside(
        encoded.withColumn("doc_tokens", (F.length("ids") / bytes_per_id).cast("long"))
        .withColumn(
            "start",
            explode(sequence(lit(0), col("doc_tokens") - 1, lit(packing.capacity))),
        )
        .withColumn(
            "length", least(col("doc_tokens") - col("start"), lit(packing.capacity))
        )
        .withColumn("ids", slice_ids("start", col("length")))
        .withColumns(
            {"content": xxhash64("ids"), "piece": monotonically_increasing_id()}
        )
    )
    placed_pieces = pieces.drop("length").join(
        _places(pieces.drop("ids"), packing), "piece"
    )
    return placed_pieces.select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        encoder.widened(slice_ids("skipped", col("length"))).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingConfig.capacity, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns `sequence_id`, `n_tokens`, the start `offsets` of the pieces, and `ids` (encoded as `ID_TYPE`). A sequence
    is padded to the capacity unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def _places(pieces: DataFrame, packing: PackingConfig) -> DataFrame:
    """Assign a sequence and an offset to each `piece`.

    A piece that crosses a sequence boundary gets a second row, where `skipped` is the number of tokens in the first.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    # Safe to broadcast at any corpus size: there is at most one range per length and one per size in each pattern.
    rank_ranges = broadcast(
        create_literal_df(
            pieces.sparkSession,
            _plan_rank_ranges(histogram, packing),
            _RANK_RANGE_SCHEMA,
        )
    )
    length = col("length")
    rank = col("position") - 1
    capacity = packing.capacity
    in_pattern = col("per_sequence").isNotNull()
    token_offset = col("first_token") + col("step") * length
    sequence_delta = when(in_pattern, expr("step div per_sequence")).otherwise(
        expr(f"token div {capacity}")
    )
    start_sequence = col("first_sequence") + sequence_delta
    head_length = when(in_pattern, length).otherwise(
        least(length, capacity - col("token") % capacity)
    )

    def build_segment(
        sequence_id: Column, skipped: Column, num_tokens: Column
    ) -> Column:
        return struct(
            sequence_id.alias("sequence_id"),
            skipped.alias("skipped"),
            num_tokens.alias("length"),
        )

    segments = array(
        build_segment(start_sequence, lit(0), head_length),
        build_segment(start_sequence + 1, head_length, length - head_length),
    )
    return (
        with_global_row_number(
            pieces, ["length", "doc_id", "start", "content", "piece"], "position"
        )
        .withColumn("size", ceil(length / packing.granule))
        .join(rank_ranges, "size")
        .filter((col("first_rank") <= rank) & (rank < col("end_rank")))
        .withColumn("step", rank - col("first_rank"))
        .withColumn("token", token_offset)
        .select("piece", "position", inline(segments))
        .filter(length > 0)
        .withColumn(
            "offset",
            F.sum(length).over(Window.partitionBy("sequence_id").orderBy("position"))
            - length,
        )
    )


def _plan_rank_ranges(
    histogram: dict[int, int], packing: PackingConfig
) -> Iterator[dict[str, int]]:
    """Yield rank ranges whose pieces either fill pattern slots, `per_sequence` at a time, or are concatenated."""
    if not histogram:
        return
    lengths, counts = np.array(sorted(histogram.items())).T
    size_classes = -(-lengths // packing.granule)
    end_ranks = np.cumsum(counts)

    def build_rank_range(
        length_idx: int, first_rank: int, end_rank: int, **placement: int
    ) -> dict[str, int]:
        fields = {
            "size": size_classes[length_idx],
            "first_rank": first_rank,
            "end_rank": end_rank,
            **placement,
        }
        return {name: int(value) for name, value in fields.items()}

    first_unplaced = sizes_to_offsets(counts)[:-1]
    next_sequence = 0
    for rounded_sizes, tokens_per_unit in (
        (size_classes, packing.granule),
        (packing.fine_sizes(lengths), 1),
    ):
        pending = np.flatnonzero(first_unplaced < end_ranks)
        if not len(pending):
            return
        remaining_counts = (end_ranks - first_unplaced)[pending]
        sizes, first_indices, size_indices = np.unique(
            rounded_sizes[pending], return_index=True, return_inverse=True
        )
        demands = np.add.reduceat(remaining_counts, first_indices)
        patterns, fractional_counts = solve_lp_relaxation(
            sizes, demands, packing.capacity // tokens_per_unit
        )
        mean_lengths = (
            np.add.reduceat(lengths[pending] * remaining_counts, first_indices)
            / demands
        )
        within_padding_limit = (
            patterns @ mean_lengths >= (1 - packing.max_padding) * packing.capacity
        )
        patterns = patterns[within_padding_limit]
        shortest_length_idx = pending[first_indices]

        next_rank = first_unplaced[shortest_length_idx]
        for pattern, num_sequences in zip(
            patterns,
            round_pattern_counts(
                patterns, fractional_counts[within_padding_limit], demands
            ),
        ):
            for size_idx in np.flatnonzero(pattern * num_sequences):
                start_rank = next_rank[size_idx]
                slots = pattern[size_idx]
                next_rank[size_idx] += slots * num_sequences
                yield build_rank_range(
                    shortest_length_idx[size_idx],
                    start_rank,
                    next_rank[size_idx],
                    first_sequence=next_sequence,
                    per_sequence=slots,
                )
            next_sequence += num_sequences
        first_unplaced[pending] = np.clip(
            next_rank[size_indices], first_unplaced[pending], end_ranks[pending]
        )

    token_offset = 0
    for length_idx in np.flatnonzero(first_unplaced < end_ranks):
        yield build_rank_range(
            length_idx,
            first_unplaced[length_idx],
            end_ranks[length_idx],
            first_sequence=next_sequence,
            first_token=token_offset,
        )
        token_offset += (end_ranks[length_idx] - first_unplaced[length_idx]) * lengths[
            length_idx
        ]
