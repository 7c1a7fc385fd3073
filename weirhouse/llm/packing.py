"""Pack document pieces into as few training sequences as possible, without splitting them further.

One plan covers the whole corpus, but only a length histogram and the plan pass through the driver. Pieces are numbered
in order of length, and a piece's row number determines its slot in the plan.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from weirhouse.functions.columns import unique_column_name
from weirhouse.llm.packing_plan import PatternSearchConfig, plan_packing
from weirhouse.operators.ordering import with_row_number
from weirhouse.plans.literals import create_literal_table
from weirhouse.plans.workspace import materialise

_RUN_SCHEMA = "length bigint, first_number bigint, pieces bigint, copies bigint, first_sequence bigint, offset bigint"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    order: tuple[str, ...] = ("doc_id", "piece"),
    search: PatternSearchConfig = PatternSearchConfig(),
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` in that sequence, with no gaps between pieces.

    Pieces of equal length are assigned by a hash of the ``order`` columns, which may be null, so the result is
    deterministic and a sequence mixes unrelated documents. Every row gets its own slot, including duplicates. Empty
    input returns no rows. A length that is null or outside 1 to ``capacity`` raises an error. All columns are carried
    through a sort, so drop large ones that are not needed.
    """
    pieces = materialise(pieces, "pieces")
    histogram = pieces.groupBy(
        least(greatest(length, lit(0)), lit(capacity + 1))
    ).count()
    plan = plan_packing(dict(histogram.collect()), capacity, search)

    row_number_col = unique_column_name(pieces, "number")
    run_col = unique_column_name(pieces, "run")
    numbered = with_row_number(
        pieces, row_number_col, [length, xxhash64(length, *order), *order], start=0
    )
    # Safe to broadcast: the run count is bounded by the patterns searched and the capacity, not by the piece count.
    runs = broadcast(
        _build_piece_runs(pieces.sparkSession, plan).select(struct("*").alias(run_col))
    )
    index_in_run = col(row_number_col) - col(run_col)["first_number"]
    copies = col(run_col)["copies"]
    join_condition = (
        (col(length) == col(run_col)["length"])
        & (index_in_run >= 0)
        & (index_in_run < col(run_col)["pieces"])
    )
    placement_columns = {
        "sequence_id": col(run_col)["first_sequence"]
        + call_function("div", index_in_run, copies),
        "offset": col(run_col)["offset"] + index_in_run % copies * col(length),
    }
    return (
        numbered.join(runs, join_condition)
        .withColumns(placement_columns)
        .drop(row_number_col, run_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its binary ``ids`` and the ``offsets`` and ``doc_ids`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _build_piece_runs(spark: SparkSession, plan: Counter) -> DataFrame:
    """Build one row per pattern and length, with the range of piece numbers that fills its slots across all repeats."""
    slot_groups, first_sequence = [], 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, copies in pattern:
            slot_groups.append(
                (length, repeats * copies, copies, first_sequence, offset)
            )
            offset += length * copies
        first_sequence += repeats
    runs, first_number = [], 0
    for length, piece_count, *placement in sorted(slot_groups):
        runs.append((length, first_number, piece_count, *placement))
        first_number += piece_count
    return create_literal_table(spark, runs, _RUN_SCHEMA)
