"""Repair the turn order of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant in turn.
The edits of a conversation form a lattice: a node is a number of turns read and the role
written last, an edge keeps, reroles or deletes a turn or inserts an empty one. Two Dijkstra
searches, from the start and from the end, settle nodes until no further meeting of equal cost
is possible; of all cheapest paths the one whose edit letters sort first is taken.

Long conversations are cut into blocks of turns. What the rest of a conversation costs from each
role at a block's end is carried back first, so the blocks' paths together are a cheapest path.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import saved
from turnstile.ranking import ranked

#: Turns of one search.
BLOCK = 2048
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: What was written last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: A turn's letter tells its role (system, user, assistant, other) and whether it is whole, cut short or must go.
WHOLE, SHORT, GONE = "suao", "SUAO", "1234"
_SPACE = r"\x20\x09-\x0D"


def _next(role: int) -> int:
    """The only role that an inserted or reroled turn can take."""
    return ASSISTANT if role == USER else USER


def _edges(letter: str, role: int) -> list[tuple[str, int, int]]:
    """Edits of one turn, by letter: ``(edit, role written last, cost)``."""
    edges = [("D", role, DELETE)]
    if letter in GONE:
        return edges
    late = TRUNCATED if letter in SHORT else 0
    kept = {"s": SYSTEM if role == START else None, "u": None if role == USER else USER, "a": ASSISTANT if role == USER else None}.get(letter.lower())
    if kept is not None:
        edges.append(("K", kept, KEEP + late))
    edges.append(("R", _next(role), REROLE + late))
    return edges


_FORWARD = {(letter, role): _edges(letter, role) for letter in WHOLE + SHORT + GONE for role in range(4)}
_BACKWARD = {(letter, to): [(role, cost) for role in range(4) for _, at, cost in _edges(letter, role) if at == to] for letter in WHOLE + SHORT + GONE for to in range(4)}


def cheapest_edits(letters: str, entry: int, exits: tuple, last: bool) -> tuple[float, list[tuple[str, int]]]:
    """Cost of the cheapest way through one block to the conversation's end, and its edits with the role written last after each.

    ``exits`` is the cost of the rest from each role at the block's end. Turns are inserted before
    a turn of the block, and after its last one only in the conversation's ``last`` block.
    """
    n = len(letters)
    heaps = [[(0, 0, entry)], [(cost, n, role) for role, cost in enumerate(exits) if cost < inf]]
    heapq.heapify(heaps[1])
    settled: list[dict] = [{}, {}]
    best = inf

    def onward(i: int, role: int) -> list[tuple[str, int, int, int]]:
        edges = [("I", i, _next(role), INSERT)] if i < n or last else []
        return edges + ([(edit, i + 1, to, cost) for edit, to, cost in _FORWARD[letters[i], role]] if i < n else [])

    def back(i: int, role: int) -> list[tuple[int, int, int]]:
        edges = [(i, r, INSERT) for r in range(4) if _next(r) == role] if i < n or last else []
        return edges + ([(i - 1, r, cost) for r, cost in _BACKWARD[letters[i - 1], role]] if i else [])

    # Every node of a cheapest path is settled from one side once the heaps' tops add up to more.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[0][0][0] > heaps[1][0][0])
        cost, i, role = heapq.heappop(heaps[side])
        if (i, role) in settled[side]:
            continue
        settled[side][i, role] = cost
        best = min(best, cost + settled[1 - side].get((i, role), inf))
        if side == 0 and i == n:
            best = min(best, cost + exits[role])
        for at, to, more in [edge[1:] for edge in onward(i, role)] if side == 0 else back(i, role):
            best = min(best, cost + more + settled[1 - side].get((at, to), inf))
            if (at, to) not in settled[side]:
                heapq.heappush(heaps[side], (cost + more, at, to))

    rest = settled[1]
    # Nodes settled only from the start are on a cheapest path if they lead to one that is.
    for (i, role), cost in sorted(settled[0].items(), key=lambda node: (-node[0][0], -node[1])):
        if (i, role) not in rest and (any(cost + more + rest.get((at, to), inf) == best for _, at, to, more in onward(i, role)) or (i == n and cost + exits[role] == best)):
            rest[i, role] = best - cost
    edits, i, role, cost = [], 0, entry, 0
    while not (i == n and cost + exits[role] == best):
        edit, i, role, more = min(edge for edge in onward(i, role) if cost + edge[3] + rest.get(edge[1:3], inf) == best)
        edits.append((edit, role))
        cost += more
    return best, edits


_remembered = lru_cache(maxsize=1 << 15)(cheapest_edits)


def _search(letters: str, *ends) -> tuple[float, list[tuple[str, int]]]:
    return (_remembered if len(letters) <= 32 else cheapest_edits)(letters, *ends)


def _turns_made(edits: list[tuple[str, int]]) -> str:
    """What each turn of a block becomes, by commas: ``K`` itself, ``U`` or ``A`` itself in that role, ``u`` or ``a`` an inserted turn."""
    made, now = [], ""
    for edit, role in edits:
        if edit == "K":
            now += "K"
        elif edit != "D":
            name = "u" if role == USER else "a"
            now += name if edit == "I" else name.upper()
        if edit != "I":
            made.append(now)
            now = ""
    made[-1] += now
    return ",".join(made)


def plan_repair(blocks: list[str]) -> tuple[int, str, list[str]]:
    """Cost and edit letters of a whole conversation, and what becomes of each block's turns."""
    ends = [(0, inf, inf, 0)]
    for k in range(len(blocks) - 1, 0, -1):
        ends.append(tuple(_search(blocks[k], role, ends[-1], len(ends) == 1)[0] for role in range(4)))
    costs, role, audit, made = [], START, "", []
    for k, letters in enumerate(blocks):
        cost, edits = _search(letters, role, ends[-1 - k], k == len(blocks) - 1)
        costs.append(cost)
        audit += "".join(edit for edit, _ in edits)
        made.append(_turns_made(edits))
        role = edits[-1][1]
    return int(costs[0]), audit, made


def _misplaced(letters: str) -> int:
    """Neighbours whose roles don't follow each other."""
    roles = letters.translate(str.maketrans(SHORT + GONE, WHOLE * 2))
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:], strict=False)))


def _plans(blocks: pd.Series) -> pd.DataFrame:
    plans = [(*plan_repair(list(b)), _misplaced("".join(b))) for b in blocks]
    return pd.DataFrame([(cost, illegal, audit, made) for cost, audit, made, illegal in plans], columns=["cost", "illegal", "audit", "made"])


def _letters(fresh: Column) -> Column:
    """A turn's letter, and with it the first fault that applies."""
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank")
        .when(~fresh, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated")
    )
    letter = F.when(fault == "truncated", F.upper(initial)).when(fault.isNotNull(), F.translate(initial, WHOLE, GONE)).otherwise(initial)
    return F.struct(fault.alias("fault"), letter.alias("letter"))


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``conv_id, turn, role, text`` rows; returns the repaired turns and a report per conversation.

    The turns come as ``conv_id, rank, step, role, text``, to be read in the order of ``rank`` and
    ``step``. The report has ``conv_id``; ``gaps``, the turn numbers missing between the least and
    the greatest; ``blank``, ``duplicate`` and ``truncated`` turns, each counted for its first
    fault; ``illegal`` neighbours; and ``cost`` and ``audit`` of the cheapest edits.

    Turns are taken by number, those without one first, equal ones by role and text. A null role
    or text counts as empty, and an empty or unknown role can only be changed or deleted. Rows
    without a ``conv_id`` form one conversation. Other columns are ignored.
    """
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    name = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    rows = turns.select(name.alias("conversation"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("copy"))
    rows = saved(ranked(rows, "conversation", "turn", "role", "text", "copy"), "turns")
    first = rows.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("rank").alias("rank")).select("conversation", "rank", F.lit(True).alias("fresh"))
    marked = rows.join(first, ["conversation", "rank"], "left").select("*", _letters(F.coalesce("fresh", F.lit(False))).alias("mark"))
    marked = marked.select("conversation", "turn", "rank", F.expr(f"rank div {BLOCK}").alias("block"), "mark.*")

    counts = marked.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault").eqNullSafe(fault)).alias(fault) for fault in ("blank", "duplicate", "truncated")),
    )
    blocks = marked.groupBy("conversation", "block").agg(F.array_join(F.array_sort(F.collect_list(F.struct("rank", "letter")))["letter"], "").alias("letters"))
    whole = blocks.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("block", "letters")))["letters"].alias("blocks"))
    planned = F.pandas_udf(_plans, "cost long, illegal long, audit string, made array<string>")
    plans = saved(whole.select("conversation", planned("blocks").alias("plan")).select("conversation", "plan.*"), "plans")

    named = F.when(F.col("conversation") != "", F.substring("conversation", 2, 2**31 - 1)).cast(conv_id).alias("conv_id")
    made = plans.select("conversation", F.posexplode("made").alias("block", "made")).withColumn("block", F.col("block").cast("long"))
    becomes = F.split("made", ",")[F.expr(f"cast(rank % {BLOCK} as int)")]
    out = rows.withColumn("block", F.expr(f"rank div {BLOCK}")).join(made, ["conversation", "block"])
    out = out.select("conversation", "rank", "role", "text", F.posexplode(F.regexp_extract_all(becomes, F.lit("[a-zA-Z]"), F.lit(0))).alias("step", "as"))
    role = F.when(F.col("as") == "K", F.col("role")).when(F.lower("as") == "u", "user").otherwise("assistant")
    text = F.when(F.col("as").isin("u", "a"), "").otherwise(F.col("text"))
    repaired = out.select(named, "rank", "step", role.alias("role"), text.alias("text"))
    report = counts.join(plans.drop("made"), "conversation").select(named, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return repaired, report


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as ``conv_id, sha256``.

    A digest takes its text in order, so one task reads a conversation from start to end; it holds
    one batch of turns at a time, however long the conversation is.
    """
    conv_id = turns.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0), batch.column(1), strict=True):
                conversation, line = conversation.as_py(), line.as_py().encode()
                if digest is None or conversation != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conversation, hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema.field(0).type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.schema.field(0).type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "rank", "step")
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "rank", "step").select("conv_id", "line")
    return ordered.mapInArrow(run, f"conv_id {conv_id.simpleString()}, sha256 string")
