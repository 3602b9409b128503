"""Repair the structure of conversations by aligning their turns with the expected order of roles.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, and ends with the assistant: `(s?(ua)+)?` in initials. The turns are aligned with
the string of every feasible length by the Wagner-Fischer recurrence. The cheapest repair
known so far limits how many turns can be deleted and inserted, and with that the band of
the table worked out (Ukkonen). Repairs of equal cost are told apart by their audits,
the initials of their edits in order.

Long conversations are aligned in blocks of turns, from every state of the role order
to every other, and the blocks' results are joined. So time grows with the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ordering import with_global_position

SPACES = r"[\x20\x09-\x0D]"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: States of the role order: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (START, ASSISTANT)
#: Turns aligned as one block.
BLOCK = 32
_FAR = 1 << 60


def role_strings(entry: int, exit: int, turns: int) -> list[str]:
    """Initials that lead from one state to another, up to one pair more than could pay for so many turns."""
    found = [""] if entry == exit else []
    if exit == SYSTEM and entry == START:
        found.append("s")
    if exit in (USER, ASSISTANT):
        first, last = "a" if entry == USER else "u", "u" if exit == USER else "a"
        for n in range(1 + (first != last), 2 * turns + 4, 2):
            alternating = ("ua" if first == "u" else "au") * n
            found += [lead + alternating[:n] for lead in (("", "s") if entry == START else ("",))]
    return found


def align(turns: list[str], wanted: str, most: int) -> tuple[int, str] | None:
    """Cost and least audit of the cheapest edits that give the `wanted` initials, None if above `most`.

    A turn is its role's initial and its fault: `-` none, `B` blank, `D` duplicate, `T` truncated.
    """
    n, m = len(turns), len(wanted)
    # inserts - deletes = m - n and DELETE * deletes + INSERT * inserts <= most.
    deletes = (most - INSERT * (m - n)) // (DELETE + INSERT)
    inserts = deletes + m - n
    if deletes < 0 or inserts < 0:
        return None
    width = deletes + inserts + 1
    rest = [[_FAR] * (width + 2) for _ in range(n + 2)]
    # rest[i][1 + j - i + deletes]: cost from turn i and initial j on.
    for i in range(n, -1, -1):
        row, below = rest[i], rest[i + 1]
        for j in range(min(m, i + inserts), max(0, i - deletes) - 1, -1):
            k = 1 + j - i + deletes
            if i == n and j == m:
                row[k] = 0
                continue
            best = row[k + 1] + INSERT if j < m and wanted[j] != "s" else _FAR
            if i < n:
                best = min(best, below[k - 1] + DELETE)
                if j < m:
                    best = min(best, below[k] + _match(turns[i], wanted[j]))
            row[k] = best
    cost = rest[0][1 + deletes]
    if cost > most:
        return None
    i = j = 0
    audit = []
    while i < n or j < m:
        k = 1 + j - i + deletes
        left = rest[i][k]
        if i < n and rest[i + 1][k - 1] + DELETE == left:
            audit.append("D")
            i += 1
        elif j < m and wanted[j] != "s" and rest[i][k + 1] + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i][0] == wanted[j] else "R")
            i, j = i + 1, j + 1
    return cost, "".join(audit)


def _match(turn: str, initial: str) -> int:
    if turn[1] in "BD" or (initial == "s" and turn[0] != "s"):
        return _FAR
    return (turn[0] != initial) * REROLE + (turn[1] == "T") * TRUNCATED


@lru_cache(100_000)
def cheapest(turns: str, entry: int, exit: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest way from one state to another, least audit first; None if there is none."""
    rows = [turns[i : i + 2] for i in range(0, len(turns), 2)]
    lengths = sorted(role_strings(entry, exit, len(rows)), key=lambda w: abs(len(w) - len(rows)))
    best = None
    for wanted in lengths:
        # Deleting every turn and inserting all initials is a way too, but for a system turn.
        most = best[0] if best else DELETE * len(rows) + INSERT * len(wanted)
        found = align(rows, wanted, most)
        if found and (best is None or found < best):
            best = found
    return best


def repair_codes(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, two characters a turn."""
    ways = {START: (0, "")}
    starts = range(0, len(turns), 2 * BLOCK)
    for at in starts:
        block = turns[at : at + 2 * BLOCK]
        reached: dict[int, tuple[int, str]] = {}
        for exit in SOUND_ENDS if at == starts[-1] else range(4):
            for entry, (cost, audit) in ways.items():
                found = cheapest(block, entry, exit)
                if found:
                    way = cost + found[0], audit + found[1]
                    reached[exit] = min(reached.get(exit, way), way)
        ways = reached
    return min(ways[end] for end in SOUND_ENDS if end in ways)


def steps(turns: str, audit: str) -> list[tuple[str, str | None, int | None]]:
    """The turns that remain, in order: edit, new role (None: as it was) and number of the turn (None: inserted)."""
    out, row, last = [], 0, "a"
    for edit in audit:
        if edit == "D":
            row += 1
            continue
        kept_system = edit == "K" and turns[2 * row] == "s"
        last = "s" if kept_system else "a" if last == "u" else "u"
        out.append((edit, None if edit == "K" else ROLES[last], None if edit == "I" else row))
        row += edit != "I"
    return out


def marked_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with `position`, consecutive within a conversation, and `fault`.

    The order is by turn, missing ones first, then by role and text. The first fault that applies counts:
    blank, duplicate (of an earlier turn's role and text), truncated (no `.`, `!` or `?` at the end).
    """
    filled = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    code = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    ordered = with_global_position(filled, order).withColumn("code", code)
    repeated = ordered.groupBy("conv_id", "code").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1").select(F.col("conv_id").alias("in_conv"), F.col("code").alias("as"), "first")
    trimmed = F.regexp_replace("text", f"{SPACES}+$", "")
    fault = (
        F.when(trimmed == "", "B")
        .when(F.col("position") > F.col("first"), "D")
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "T")
        .otherwise("-")
    )
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("code") == F.col("as"))
    return ordered.join(repeated, same, "left").select("conv_id", "turn", "role", "text", "position", fault.alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and repair every conversation of `turns` (conv_id, turn, role, text; other columns are ignored).

    Keeping a turn costs 0, giving it the role user or assistant 1, deleting it 2 and inserting an empty one 5.
    Blank and duplicate turns must go; a truncated turn that stays adds 5.

    Returns the audits, a row per conversation, and the repaired turns. Audits hold conv_id, n_turns,
    gaps (turn numbers missing between the first and the last), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit. Repaired turns hold
    conv_id, step (their order), edit (K kept, R new role, I inserted), turn, role and text. A missing role
    or text counts as one space. An audit is one string, so two characters a turn meet in one row.
    """
    marked = marked_turns(turns).checkpoint()
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    count = lambda fault: F.count_if(F.col("fault") == fault)
    gathered = F.array_sort(F.collect_list(F.struct("position", F.concat(initial, "fault").alias("code"))))
    whole = marked.groupBy("conv_id").agg(
        F.min("position").alias("first"),
        F.count("*").alias("n_turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        count("B").alias("blank"),
        count("D").alias("duplicate"),
        count("T").alias("truncated"),
        F.array_join(gathered["code"], "").alias("codes"),
    )
    kept = ["conv_id", "first", "n_turns", "gaps", "blank", "duplicate", "truncated"]

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [repair_codes(c) for c in batch["codes"]]
            roles = [c[::2] for c in batch["codes"]]
            yield batch[kept].assign(
                illegal=[sum(r[i : i + 2] not in ("su", "ua", "au") for i in range(len(r) - 1)) for r in roles],
                cost=[f[0] for f in found],
                audit=[f[1] for f in found],
                steps=[steps(c, f[1]) for c, f in zip(batch["codes"], found, strict=True)],
            )

    schema = ", ".join(
        ["conv_id long", *[f"{c} long" for c in [*kept[1:], "illegal", "cost"]], "audit string"]
        + ["steps array<struct<edit: string, role: string, row: long>>"]
    )
    audited = whole.mapInPandas(audit, schema).checkpoint()
    edits = audited.select("conv_id", "first", F.posexplode("steps").alias("step", "s")).select(
        "conv_id", "step", "s.edit", F.col("s.role").alias("new_role"), (F.col("first") + F.col("s.row")).alias("position")
    )
    repaired = edits.join(marked.drop("conv_id"), "position", "left").select(
        "conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return audited.drop("first", "steps"), repaired
