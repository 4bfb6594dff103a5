"""Finds faults in stored conversations and repairs them with the cheapest edits.

A conversation may be far larger than a task's memory. Its turns are put in
order by range, judged in slices of bounded size and edited slice by slice. One
task holds no more of a conversation than two letters for each turn.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.texts import store
from txnflow.llm.turn_edits import START, USER, cheapest_edits

# Turns per slice: 2 to this power.
SLICE_BITS = 10


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and place, which grows with conversation and turn; null roles and texts become a blank.

    Rows of one turn stand by role and by the first letters of the text.
    Copies are told apart by their place in the input, so that a large group of them is split too.
    """
    blank = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text"), F.monotonically_increasing_id().alias("copy"))
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("role").asc(), F.substring("text", 1, 64).asc(),
             F.xxhash64("text").asc(), F.col("copy").asc()]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
    return store(placed.withColumn("place", F.monotonically_increasing_id()), "turns")


def judged_slices(ordered: DataFrame) -> DataFrame:
    """Per conversation and slice: a letter for each turn's role and one for its first fault, and its turn numbers' range."""
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    told = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    initial = F.substring("role", 1, 1)
    letters = ordered.select(
        "conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"),
        F.when(told == "", "b").when(~F.substring(told, -1, 1).isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    judged = letters.join(first.select("place", F.lit(True).alias("first")), "place", "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault")))
    rows = F.array_sort(F.collect_list(F.struct("place", "role", "fault")))
    return judged.groupBy("conv_id", F.shiftright("place", SLICE_BITS).alias("slice")).agg(
        rows.alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("turns")).select(
        "conv_id", F.struct("slice", F.array_join("rows.role", "").alias("roles"), F.array_join("rows.fault", "").alias("faults"),
                            "low", "high", "turns").alias("part"))


def plan_repair(parts: list[dict]) -> dict:
    """Fault counts, the cheapest edits, and for each slice its edits and the state they start from."""
    roles, faults = "".join(p["roles"] for p in parts), "".join(p["faults"] for p in parts)
    counted = Counter(faults)
    pairs = Counter(zip(roles, roles[1:]))
    symbols = "".join("x" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, faults))
    cost, edits, states, added = cheapest_edits(symbols)
    numbered = [p for p in parts if p["low"] is not None]
    distinct = sum(p["turns"] for p in numbered) - sum(p["high"] == q["low"] for p, q in zip(numbered, numbered[1:]))
    cuts, at = [], 0
    for part in parts:
        end = at + len(part["roles"])
        cuts.append({"slice": part["slice"], "edits": "".join(edits[at:end]), "state": states[at - 1] if at else START})
        at = end
    cuts[-1]["edits"] += added
    return {"gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0,
            "blank": counted["b"], "duplicate": counted["d"], "truncated": counted["t"],
            "illegal": sum(n for pair, n in pairs.items() if "".join(pair) not in ("su", "ua", "au")),
            "cost": cost, "audit": "".join(edits) + added, "cuts": cuts}


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_plans(ordered: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and the letters of its edits, and the edits by slice (`cuts`)."""
    conversations = judged_slices(ordered).groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    cut = pa.struct([("slice", pa.int64()), ("edits", pa.string()), ("state", pa.int32())])
    fields = [*((f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in PLAN.split(", ")), ("cuts", pa.list_(cut))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [plan_repair(parts) for parts in batch["parts"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array([p[name] for p in plans], kind) for name, kind in fields)],
                ["conv_id", *(name for name, _ in fields)])

    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    return store(conversations.mapInArrow(
        run, f"conv_id {conv_id}, {PLAN}, cuts array<struct<slice: long, edits: string, state: int>>"), "repair-plans")


def repaired_lines(edits: str, state: int, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
    """`role:text` of each turn that is left. Each put role follows from the one before it."""
    last = "user" if state == USER else ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            if edit != "K":
                role = "assistant" if last == "user" else "user"
            last = "user" if role.startswith("u") else role
            yield f"{role}:{text}"


def repaired_slices(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, slice and the slice's repaired turns as `role:text` lines; slices with no turn left are absent."""
    cuts = plans.select("conv_id", F.explode("cuts").alias("cut")).select("conv_id", "cut.*")
    rows = ordered.select(F.shiftright("place", SLICE_BITS).alias("slice"), "conv_id", "place", "role", "text")
    conv_type = ordered.schema["conv_id"].dataType.simpleString()

    def run(turns: pa.Table, edits: pa.Table) -> pa.Table:
        turns = turns.sort_by("place")
        plan = {e["conv_id"]: e for e in edits.to_pylist()}
        told: dict = {conv_id: [] for conv_id in plan}
        for row in turns.select(["conv_id", "role", "text"]).to_pylist():
            told[row["conv_id"]].append((row["role"], row["text"]))
        lines = {c: "\n".join(repaired_lines(plan[c]["edits"], plan[c]["state"], iter(t))) for c, t in told.items()}
        left = [c for c in lines if lines[c]]
        return pa.table({"conv_id": pa.array(left, turns["conv_id"].type), "slice": pa.array([plan[c]["slice"] for c in left], pa.int64()),
                         "lines": pa.array([lines[c] for c in left], pa.string())})

    return rows.groupBy("slice").cogroup(cuts.groupBy("slice")).applyInArrow(run, f"conv_id {conv_type}, slice long, lines string")


def text_digests(slices: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines, slice after slice; a task holds one batch at a time, however long the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, lines in zip(batch["conv_id"].to_pylist(), batch["lines"]):
                text = lines.as_py().encode()
                if digest is not None and conv_id == current:
                    digest.update(b"\n" + text)
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(text)
            if done:
                yield rows(done, batch["conv_id"].type)
            kind = batch["conv_id"].type
        if digest is not None:
            yield rows([(current, digest.hexdigest())], kind)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["conv_id", "repaired_sha256"])

    conv_type = slices.schema["conv_id"].dataType.simpleString()
    return slices.repartition("conv_id").sortWithinPartitions("conv_id", "slice").select("conv_id", "lines").mapInArrow(
        run, f"conv_id {conv_type}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

    `turns` has conv_id, turn, role and text; other columns are not read. Turns
    count by number, nulls first; null roles and texts as a blank; null conv_ids
    as one conversation. Each turn's first fault is counted: no text, role and
    text seen earlier, text that does not end in a full stop, exclamation or
    question mark. Turns without text and repeated ones are deleted (3), others
    kept, given another role (2) or deleted (3); turns can be inserted (2); a
    truncated text that stays adds 1. `audit` has the edits' initials, the least
    in ASCII order among the cheapest. An empty table gives an empty result.
    """
    ordered = in_order(turns)
    plans = repair_plans(ordered)
    digests = text_digests(repaired_slices(ordered, plans)).withColumnRenamed("conv_id", "digest_id")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
