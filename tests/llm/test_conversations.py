"""Test conversation repair against an exhaustive search over edit scripts. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import lit

from corater.llm.conversations import ConversationRepair
from corater.llm.tables import SCHEMAS
from corater.llm.turn_order import EditCosts
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, settings

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def find_min_cost_edit_script(
    turns: list[tuple], costs: EditCosts
) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired turns found by uniform-cost search, breaking ties alphabetically."""
    heap = [(0, "", 0, ())]
    while True:
        cost, script, n_consumed, repaired = heapq.heappop(heap)
        role_initials = "".join((role or "?")[0] for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        if n_consumed == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, repaired
        candidates = [
            ("I", costs.insert, [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, fault in turns[n_consumed : n_consumed + 1]:
            candidates.append(("D", costs.delete, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                candidates.append(("K", penalty, [(role or "", text)]))
                candidates += [
                    ("R", costs.rerole + penalty, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, added_turns in candidates:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + edit,
                    n_consumed + (edit != "I"),
                    (*repaired, *added_turns),
                ),
            )


def expected_report(rows, costs: EditCosts = EditCosts()) -> list[tuple]:
    report = []
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        _, turn_numbers, roles, texts = zip(*group, strict=True)
        messages = list(zip(roles, texts, strict=True))
        faults = []
        for i, text in enumerate(texts):
            last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
            fault_checks = {
                "blank": not last_char,
                "duplicate": messages[i] in messages[:i],
                "truncated": last_char not in ".!?",
            }
            faults.append(next(filter(fault_checks.get, fault_checks), None))
        distinct_numbers = set(turn_numbers) - {None}
        n_missing = (
            max(distinct_numbers) - min(distinct_numbers) + 1 - len(distinct_numbers)
            if distinct_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise((role or "?")[0] for role in roles)
        )
        cost, script, repaired = find_min_cost_edit_script(
            list(zip(roles, texts, faults, strict=True)), costs
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (
                conv_id,
                n_missing,
                *map(faults.count, fault_checks),
                n_invalid_transitions,
                cost,
                script,
                digest,
            )
        )
    return report


def make_random_turns(n_conversations: int) -> list[tuple]:
    rng = random.Random(5)
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "admin", "User", "", None]
    )
    texts = [
        *(f"Line {n}{end}" for n in range(4) for end in (".", "?\n", "! ")),
        "cut",
        "é. ",
        "",
        " \t\v",
        None,
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-1, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(2**62, 2**62 + n_conversations)]
        for _ in range(rng.randint(1, 6))
    ]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    ).withColumn("copy", lit(9))


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 4, 2, 1), EditCosts(1, 1, 1, 0)], ids=str
)
def test_repairs_malformed_conversations_split_across_batches(spark, costs):
    rows = make_random_turns(400)
    with settings(spark, SMALL_BATCH_CONF):
        assert_rows_equal(
            ConversationRepair(make_turns_df(spark, rows), costs).report(),
            expected_report(rows, costs),
        )


def test_returns_edits_and_repaired_turns(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "x" * 3_000_000),
    ]
    rows = [(7, n, *turn) for n, turn in enumerate(messages)]
    repair = ConversationRepair(
        make_turns_df(spark, rows), EditCosts(rerole=3, delete=20)
    )
    edits_df = repair.edits().orderBy("place").select("turn", "fault", "edit", "cost")
    assert collect_rows(edits_df) == [
        (0, None, "K", 0),
        (1, None, "K", 0),
        (2, "duplicate", "D", 20),
        (None, None, "I", 5),
        (3, None, "K", 0),
        (4, "truncated", "R", 8),
    ]
    expected_turns = [
        *messages[:2],
        ("assistant", ""),
        messages[3],
        ("assistant", messages[4][1]),
    ]
    assert (
        collect_rows(repair.repaired().orderBy("place").select("role", "text"))
        == expected_turns
    )


def test_repair_of_long_conversation_depends_on_last_turn(spark):
    # All turns have the user role and the count is odd, so one must be deleted: the last, but only if it is truncated.
    n_turns = 60_001
    turns_df = spark.range(2 * n_turns).selectExpr(
        "id % 2 AS conv_id",
        "id div 2 AS turn",
        "'user' AS role",
        f"concat('Line ', id div 2, if(id = {2 * n_turns - 1}, '', '.')) AS text",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        report_df = (
            ConversationRepair(turns_df)
            .report()
            .select("conv_id", "cost", "audit", "repaired_sha256")
        )

        def expected_digest(first_turn: int) -> str:
            lines = (
                f"{('user', 'assistant')[n % 2]}:Line {first_turn + n}."
                for n in range(n_turns - 1)
            )
            return hashlib.sha256("\n".join(lines).encode()).hexdigest()

        pair_edits = "KR" * (n_turns // 2)
        cost = 2 + n_turns // 2
        assert_rows_equal(
            report_df,
            [
                (0, cost, "D" + pair_edits, expected_digest(1)),
                (1, cost, pair_edits + "D", expected_digest(0)),
            ],
        )


def test_turns_are_shuffled_once(spark, capsys):
    ConversationRepair(make_turns_df(spark, make_random_turns(2))).report().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_conversations_without_turns(spark):
    repair = ConversationRepair(make_turns_df(spark, []))
    assert repair.report().isEmpty() and repair.repaired().isEmpty()
    expected_conversations_df = make_turns_df(
        spark, [(conv_id, 0, None, None) for conv_id in (1, 1, None)]
    )
    empty_report = 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()
    assert_rows_equal(
        repair.report(expected_conversations_df),
        [(1, *empty_report), (None, *empty_report)],
    )
