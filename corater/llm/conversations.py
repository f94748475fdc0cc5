"""Structural repair of chat transcripts, processed as a stream of turns sorted by conversation.

The turns are shuffled once. A forward pass carries the dynamic programming state of :mod:`corater.llm.turn_order`
across Arrow batches and emits each turn with its backpointers packed into one integer. Spark then sorts the rows in
reverse, spilling to disk if a conversation exceeds memory, and a backward pass recovers the edits. Python therefore
holds one batch at a time regardless of conversation length, and a retried task needs no state from earlier attempts.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    right,
    row_number,
    rtrim,
    when,
)
from pyspark.sql.types import StructType

from corater.llm.batches import CHUNK_BYTES, limit_arrow_batch_size
from corater.llm.expressions import WHITESPACE, null_to_empty
from corater.llm.turn_order import (
    BLANK,
    DUPLICATE,
    FAULTS,
    INITIAL_FRONTIER,
    TRUNCATED,
    EditCosts,
    advance,
    step_back,
)

SENTENCE_TERMINATORS = ".", "!", "?"
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
COUNT_COLUMNS = "gaps", *FAULTS, "illegal", "cost"

# Ids and turn numbers are passed as strings because pandas converts integer columns with nulls to floats.
_TURN_SCHEMA = "conv_id string, turn string, role string, text string, fault string"
_ROWS_PER_FRAME = 10_000
_MAX_EDITS_PER_TURN = 4

RowIterator = Iterator[tuple]


class ConversationRepair:
    """Computes the minimum-cost repair of every conversation in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A turn's fault is the first that applies:
    ``blank`` if it is all whitespace, ``duplicate`` if the same role and text occurred earlier, ``truncated`` if it
    lacks a sentence terminator. Blank and duplicate turns are deleted. Roles are compared by their first character.

    A null text is blank, and a turn with a null role must be assigned a role or deleted. A repeated row is a
    duplicate, rows with a null ``conv_id`` form one conversation, other columns are ignored, and empty input returns
    no rows. A very long text needs a few times its size in memory.
    """

    def __init__(self, turns: DataFrame, costs: EditCosts = EditCosts()):
        self._types = {
            name: turns.select(name).schema[0].dataType for name in ("conv_id", "turn")
        }
        sorted_df = _partition_and_sort_turns(turns).withColumns(
            {name: col(name).cast("string") for name in self._types}
        )
        backpointers_df = _map_partition_rows(
            sorted_df,
            partial(_forward_pass, costs),
            f"{_TURN_SCHEMA}, n bigint, pointers int",
        )
        self._script = _map_partition_rows(
            backpointers_df.sortWithinPartitions("conv_id", desc("n")),
            partial(_backward_pass, costs),
            f"{_TURN_SCHEMA}, place bigint, edit string, new_role string, cost bigint",
        )

    def edits(self) -> DataFrame:
        """Return ``conv_id, turn, role, text, fault, place, edit, new_role, cost`` for every turn and insertion.

        ``edit`` is K (keep), R (reassign role), D (delete) or I (insert). ``place`` orders a conversation's edits.
        """
        return self._script.withColumns(
            {name: self._typed(name) for name in self._types}
        )

    def repaired(self) -> DataFrame:
        """Return the repaired conversations as ``conv_id, place, role, text``. Inserted turns have empty text."""
        retained_df = self.edits().where(col("edit") != "D")
        return retained_df.select(
            "conv_id", "place", col("new_role").alias("role"), "text"
        )

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` by conversation.

        ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions in the input. ``audit``
        lists the edit codes in order. The digest is computed incrementally over the repaired turns as ``role:text``
        lines. Any ``conv_id`` in ``expected_df`` that has no turns is reported as an empty conversation.
        """
        count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS[1:])
        schema = f"conv_id string, gaps string, {count_fields}, audit string, repaired_sha256 string"
        report_df = _map_partition_rows(
            self._script.sortWithinPartitions("conv_id", "place"),
            _summarise_repairs,
            schema,
        )
        report_df = report_df.withColumns(
            {"conv_id": self._typed("conv_id"), "gaps": col("gaps").try_cast("bigint")}
        )
        if expected_df is None:
            return report_df
        expected_ids_df = expected_df.select(
            col("conv_id").alias("expected_id")
        ).distinct()
        defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        return report_df.join(
            expected_ids_df, col("conv_id").eqNullSafe(col("expected_id")), "full"
        ).select(
            coalesce("conv_id", "expected_id").alias("conv_id"),
            *(
                when(isnull("audit"), value).otherwise(col(name)).alias(name)
                for name, value in defaults.items()
            ),
        )

    def _typed(self, name: str) -> Column:
        return col(name).cast(self._types[name])


def _partition_and_sort_turns(turns: DataFrame) -> DataFrame:
    """Partition turns by conversation, sort them and add ``fault``. Duplicate detection is also sort-based."""
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    last_char = right(rtrim(null_to_empty("text"), lit(WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("copy") > 1, DUPLICATE)
        .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
    )
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .withColumn("copy", occurrence)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .withColumn("fault", fault)
        .drop("copy")
    )


def _map_partition_rows(
    rows: DataFrame, transform: Callable[[RowIterator], RowIterator], schema: str
) -> DataFrame:
    """Stream each partition's rows through a single generator, so that its state persists across batches."""
    names = StructType.fromDDL(schema).names
    payload_idx = names.index("text" if "text" in names else "audit")

    def process_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        input_rows = (
            row
            for frame in frames
            for row in zip(*(frame[name].tolist() for name in frame), strict=True)
        )
        buffer, buffer_size = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            buffer_size += len(row[payload_idx] or "")
            if buffer_size >= CHUNK_BYTES or len(buffer) == _ROWS_PER_FRAME:
                yield pd.DataFrame(buffer, columns=names)
                buffer, buffer_size = [], 0
        if buffer:
            yield pd.DataFrame(buffer, columns=names)

    return limit_arrow_batch_size(rows).mapInPandas(process_partition, schema)


def _forward_pass(costs: EditCosts, rows: RowIterator) -> RowIterator:
    cached_advance = cache(partial(advance, costs))
    for _, turns in groupby(rows, itemgetter(0)):
        frontier = INITIAL_FRONTIER
        for turn_idx, (conv_id, turn, role, text, fault) in enumerate(turns):
            frontier, backpointers = cached_advance(
                frontier, _get_role_initial(role), fault
            )
            yield conv_id, turn, role, text, fault, turn_idx, backpointers


def _backward_pass(costs: EditCosts, rows: RowIterator) -> RowIterator:
    cached_step_back = cache(step_back)
    get_edit_cost = cache(costs.of)
    for _, turns in groupby(rows, itemgetter(0)):
        state = None
        for conv_id, turn, role, text, fault, turn_idx, backpointers in turns:
            state, edits = cached_step_back(
                backpointers, state, _get_role_initial(role)
            )
            for position, (edit, expected_role) in enumerate(
                edits, turn_idx * _MAX_EDITS_PER_TURN
            ):
                if edit == "I":
                    yield conv_id, None, None, "", None, position, edit, expected_role, costs.insert
                else:
                    new_role = (
                        role if edit == "K" else expected_role if edit == "R" else None
                    )
                    yield conv_id, turn, role, text, fault, position, edit, new_role, get_edit_cost(
                        edit, fault
                    )


def _summarise_repairs(rows: RowIterator) -> RowIterator:
    for conv_id, edit_script in groupby(rows, itemgetter(0)):
        counts, audit, digest = Counter(), io.StringIO(), hashlib.sha256()
        prev_turn = prev_initial = None
        separator = ""
        for _, turn, role, text, fault, _, edit, new_role, cost in edit_script:
            audit.write(edit)
            counts["cost"] += cost
            if edit != "D":
                digest.update(f"{separator}{new_role}:{text}".encode())
                separator = "\n"
            if edit != "I":
                counts[fault] += 1
                counts["illegal"] += (
                    prev_initial is not None
                    and (prev_initial, _get_role_initial(role))
                    not in VALID_ROLE_TRANSITIONS
                )
                counts["gaps"] += (
                    0 if prev_turn is None else max(0, int(turn) - int(prev_turn) - 1)
                )
                prev_turn = turn
                prev_initial = _get_role_initial(role)
        yield conv_id, str(counts["gaps"]), *(
            counts[name] for name in COUNT_COLUMNS[1:]
        ), audit.getvalue(), digest.hexdigest()


def _get_role_initial(role: str | None) -> str:
    return role[:1] if role else ""
