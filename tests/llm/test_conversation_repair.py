"""Repair of conversation structure: alignment against a search over all edits, and odd turns. All turns are made up."""

import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, position string, fault string"


def searched(turns):
    """The cheapest edits found by trying them in order of cost, then of their initials."""
    follow = {0: "us", 1: "u", 2: "a", 3: "u"}
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        for initial in follow[state]:
            to = {"s": 1, "u": 2, "a": 3}[initial]
            if i < len(turns) and turns[i][1] not in "BD":
                extra = 5 * (turns[i][1] == "T")
                if turns[i][0] == initial:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, to))
                elif initial != "s":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, to))
            if initial != "s":
                heapq.heappush(heap, (cost + 5, audit + "I", i, to))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state))


turns = st.lists(st.tuples(st.sampled_from("suax "), st.sampled_from("----BDT")).map("".join), max_size=11)


@settings(max_examples=400, deadline=None)
@given(turns)
def test_cheapest_repair(rows):
    assert repair.repair_codes("".join(rows)) == searched(rows)


@settings(max_examples=200, deadline=None)
@given(turns)
def test_blocks_join_to_the_same_repair(rows):
    size, repair.BLOCK = repair.BLOCK, 2
    try:
        assert repair.repair_codes("".join(rows)) == searched(rows)
    finally:
        repair.BLOCK = size


def repaired(spark, rows):
    """Audits and repaired lines by conversation; the columns `position` and `fault` clash with the operator's own."""
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    audits, kept = repair.repair(df)
    lines = {}
    for r in sorted(kept.collect(), key=lambda r: (r.conv_id, r.step)):
        lines.setdefault(r.conv_id, []).append(f"{r.edit} {r.role}:{r.text}")
    return {r.conv_id: r for r in audits.collect()}, lines


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 2, "user", "Two."), (2, 5, "assistant", "No end"),
        (3, None, None, None), (3, None, "user", "  \t"),
        (4, 0, "assistant", "Hm."), (4, 1, "assistant", "Hm!"),
        (5, 0, "user", "Last?"),
    ]
    audits, lines = repaired(spark, rows)
    named = lambda r: (r.n_turns, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert named(audits[1]) == (3, 0, 0, 0, 0, 0, 0, "KKK")
    assert lines[1] == ["K system:Be kind.", "K user:Hello?", "K assistant:Hi."]
    assert named(audits[2]) == (4, 2, 0, 1, 1, 2, 5, "KDRD")
    assert lines[2] == ["K user:One.", "R assistant:Two."]
    assert named(audits[3]) == (2, 0, 2, 0, 0, 1, 4, "DD") and 3 not in lines
    assert named(audits[4]) == (2, 0, 0, 0, 0, 1, 1, "RK") and lines[4] == ["R user:Hm.", "K assistant:Hm!"]
    assert named(audits[5]) == (1, 0, 0, 0, 0, 0, 2, "D") and 5 not in lines


def test_long_conversation_and_long_text(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(1500)]
    rows[700] = (7, 700, "assistant", "x" * 3_000_000 + ".")
    audits, lines = repaired(spark, rows)
    assert audits[7].cost == 1 and audits[7].audit == "K" * 700 + "R" + "K" * 799
    assert len(lines[7]) == 1500


def test_no_turns(spark):
    audits, lines = repaired(spark, [])
    assert not audits and not lines
