"""Pack tokenized documents into fixed-size training sequences, splitting only oversized documents.

Best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) treats
pieces of equal length as interchangeable. It therefore runs on the length histogram, whose size
depends only on the capacity, and allocates ranges of slots. Each piece is then assigned a slot by
its rank among pieces of the same length. The result matches a single best-fit pass over the whole
corpus.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from holdfast.llm.tokenizing import ID_TYPE
from holdfast.plans.ordered import GroupOrder, RunningSum
from holdfast.plans.scratch import materialize
from holdfast.plans.sizing import (
    collect_bounded,
    balanced_rows_per_task,
    create_local_df,
)


class Slots(NamedTuple):
    """A range of slots for `count` pieces of the same length, starting at rank `first_rank`.

    The pieces fill consecutive sequences, `per_sequence` in each, starting at `first_offset`.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(documents: DataFrame, capacity: int) -> DataFrame:
    """Split each document's `ids` into pieces of `capacity` tokens, plus any shorter remainder.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`.
    A document that fits yields one piece; null or empty `ids` yield none. Other columns are
    ignored.
    """
    id_bytes = ID_TYPE.itemsize
    sized_df = documents.select(
        "doc_id", "ids", (F.length("ids") / id_bytes).cast("long").alias("size")
    )
    starts = sequence(lit(0).cast("long"), col("size") - 1, lit(capacity))
    exploded_starts = posexplode(when(col("size") > 0, starts)).alias("piece", "start")
    return sized_df.select("*", exploded_starts).select(
        "doc_id",
        "piece",
        "start",
        least(col("size") - col("start"), lit(capacity)).alias("length"),
        substring(
            "ids", (col("start") * id_bytes + 1).cast("int"), capacity * id_bytes
        ).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` (0-based, without gaps) and an `offset` in that sequence.

    `pieces` requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns pass
    through, except that existing `sequence_id` and `offset` columns are overwritten. Pieces of
    equal length are assigned slots in order of `doc_id` (nulls first) and `piece`. Duplicate rows
    each get their own slot. Empty input produces no sequences.
    """
    input_df = pieces.drop("sequence_id", "offset")
    materialized_df = materialize(
        input_df.select(
            "length",
            "doc_id",
            "piece",
            monotonically_increasing_id().alias("copy"),
            struct("*").alias("carried"),
        )
    )
    histogram = dict(
        collect_bounded(
            materialized_df.groupBy("length").count(), capacity, "piece lengths"
        )
    )
    schema = ", ".join(f"{name} long" for name in Slots._fields)
    plan_df = create_local_df(
        pieces.sparkSession, plan_slots(histogram, capacity), schema
    )

    by_length = GroupOrder(keys=["length"], order=["doc_id", "piece", "copy"])
    # Full-size pieces and heavily duplicated documents skew the data towards a few lengths.
    num_pieces = sum(histogram.values())
    split_df = by_length.split_above(
        materialized_df,
        balanced_rows_per_task(pieces.sparkSession, num_pieces),
        num_pieces,
    )
    ranked_df = by_length.scan(split_df, rank=RunningSum(lit(1)))
    slot_index = col("rank") - 1 - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("per_sequence")
    )
    offset = col("first_offset") + slot_index % col("per_sequence") * col("length")
    return (
        ranked_df.join(broadcast(plan_df), "length")
        .where((slot_index >= 0) & (slot_index < col("count")))
        .select("carried.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Sequences with the same layout so far are grouped into one run. Each length adds at most two
    runs, and a run contains fewer than sqrt(2 * capacity) distinct lengths, so the plan size is
    bounded regardless of the counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"the length of a piece must be from 1 to {capacity}")
    plan = []
    # Each run is (free space, first sequence, number of sequences), sorted by ascending free space.
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, first_seq, num_seqs = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free_space // length, count - num_placed)
            num_used = min(num_seqs, (count - num_placed) // per_seq)
            plan.append(
                Slots(
                    length,
                    num_placed,
                    num_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            num_placed += num_used * per_seq
            insort(runs, (free_space - per_seq * length, first_seq, num_used))
            if num_used < num_seqs:
                insort(runs, (free_space, first_seq + num_used, num_seqs - num_used))
    return plan
