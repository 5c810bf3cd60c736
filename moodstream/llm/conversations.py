"""Repairing the structure of conversations at the least cost.

A whole conversation is empty, or an optional system message followed by pairs of a user's message
and the assistant's answer.  Messages may be kept, given another role or deleted, and empty ones
inserted.  The repair is written as an audit: one letter for each edit, D(elete), I(nsert), K(eep) or
R(erole), in order.  Of the cheapest repairs the one with the alphabetically least audit is taken.

Edits lead from node to node, a node being a place between messages together with the role before it.
Costs are worked out from the end backwards.  Then the edits that lie on a cheapest way are ranked by
audits of one letter, of two, of four and so on: a node's rank for twice the length follows from its
own rank and that of the node that it reaches by the first half, and the pointers to those nodes double as well.

Messages are sorted into parts of bounded size, so a conversation may have any length.  Where one lies in
several parts, each part is first summed up by its costs and ranks from every role to every role.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.session import cut_lineage

_SPACE = " \t\n\x0b\f\r"
_DELETE, _INSERT, _REROLE, _CUT = 4, 3, 3, 3
#: States: nothing yet, or the role of the message before: system, user, assistant.  Who must speak next:
_NEXT = np.array([2, 2, 3, 2])
#: Which state (row) allows to keep a message of which role (column; 0 is any other role).
_MAY_FOLLOW = np.array([[0, 1, 1, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 1, 0]], bool)
#: What it costs to complete a conversation that ends in each state, and the roles to insert for it.
_COMPLETE, _MISSING = np.array([0, 2 * _INSERT, _INSERT, 0]), np.array(["", "ua", "a", ""], object)
_NEVER = 1 << 40
_LETTERS = np.array(["", "D", "I", "K", "R"], object)


def least_costs(kinds: np.ndarray, cut: np.ndarray, lengths: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The cost from every node to the end, for many conversations at once.

    ``kinds`` and ``cut`` (truncated or not) describe the messages of all conversations in a row, ``lengths``
    how many each has, ``after`` the cost behind its last message by state.  Conversation c has its node
    before message i (counted over all) at row i + c of the result, and one more at its end.
    """
    cost = np.empty((len(kinds) + len(lengths), 4), np.int64)
    ends = np.cumsum(lengths + 1) - 1
    cost[ends] = after
    order = np.argsort(-lengths, kind="stable")
    for back in range(1, int(lengths.max(initial=0)) + 1):
        open_ = order[: np.searchsorted(-lengths[order], -back, side="right")]
        node = ends[open_] - back
        best = _edit_costs(cost[node + 1], kinds[node - open_], cut[node - open_]).min(axis=0)
        for _ in range(2):
            best = np.minimum(best, _INSERT + best[:, _NEXT])
        cost[node] = best
    return cost


def _edit_costs(following: np.ndarray, kind: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Costs to the end if a message is deleted, kept or given the next role, for each state before it."""
    kept = _CUT * cut[:, None]
    keep = np.where(_MAY_FOLLOW.T[kind], kept + following[np.arange(len(kind)), kind][:, None], _NEVER * 4)
    return np.stack([_DELETE + following, keep, _REROLE + kept + following[:, _NEXT]])


def _least_edits(kinds: np.ndarray, cut: np.ndarray, lengths: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node and state the least letter of an edit on a cheapest way, and the node it leads to.

    Edits out of one node have different letters.  Letter 0 marks the end; nodes count four states each.
    """
    n = len(cost)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    node = np.arange(len(kinds)) + owner
    letter, target = np.zeros((n, 4), np.int64), np.arange(4 * n).reshape(n, 4)
    delete, keep, rerole = _edit_costs(cost[node + 1], kinds, cut) == cost[node]
    insert = _INSERT + cost[node][:, _NEXT] == cost[node]
    states, behind = np.arange(4), 4 * (node + 1)[:, None]
    ways = [(delete, behind + states), (insert, 4 * node[:, None] + _NEXT), (keep, behind + kinds[:, None]), (rerole, behind + _NEXT)]
    letter[node] = np.select([found for found, _ in ways], [1, 2, 3, 4])
    target[node] = np.select([found for found, _ in ways], [np.broadcast_to(to, (len(node), 4)) for _, to in ways])
    return letter.ravel(), target.ravel()


def rank_audits(letter: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Ranks all nodes by their audits, in alphabetical order; equal audits share a rank and the empty one has 0.

    Also returns the pointers by 1, 2, 4, ... letters, and the length of each audit.
    """
    rank, pointers, length = letter, [target], (letter > 0).astype(np.int64)
    while rank[pointers[-1]].any():
        jump = pointers[-1]
        length = length + length[jump]
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        pointers.append(jump[jump])
    return rank, pointers, length


def _kind(role: str) -> Column:
    return F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring(role, 1, 1)), F.lit(0)).cast("int")


def _marked(messages: DataFrame) -> DataFrame:
    """The messages with a digest of role and text; null roles and texts count as empty."""
    named = messages.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    return named.withColumn("said", F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))))


def _faults(messages: DataFrame) -> DataFrame:
    """One row for all messages that are equal in every column, without the text but with its faults."""
    end = F.rtrim("text", F.lit(_SPACE))
    light = _marked(messages).select(
        "conv_id", "turn", "role", "said", (end == "").alias("blank"), (~F.substring(end, -1, 1).isin(*".!?")).alias("cut")
    )
    light = light.groupBy(*light.columns).agg(F.count("*").alias("copies"))
    light = cut_lineage(light, messages.sparkSession, "repair_conversations", "messages").withColumn("at", F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    first = light.groupBy("conv_id", "said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    return light.join(first, ["conv_id", "said"], "left").withColumn("repeated", repeated).drop("at", "first")


def _segment(table: pa.Table) -> pa.Table:
    """Costs and ranks of one conversation's messages in one part, from each state before to each state after them."""
    table = table.sort_by("place")
    live = table.filter(table["live"])
    kinds, cut = np.tile(live["kind"].to_numpy(), 4), np.tile(live["cut"].to_numpy(), 4)
    lengths = np.full(4, len(live))
    cost = least_costs(kinds, cut, lengths, np.where(np.eye(4, dtype=bool), 0, _NEVER))
    rank, _, _ = rank_audits(*_least_edits(kinds, cut, lengths, cost))
    starts = np.arange(4) * (len(live) + 1)
    columns = {
        "conv_id": table["conv_id"][:1],
        "part": table["part"][:1],
        "costs": pa.array([cost[starts].T.ravel()], pa.list_(pa.int64())),
        "ranks": pa.array([rank.reshape(-1, 4)[starts].T.ravel()], pa.list_(pa.int64())),
        "last_kind": table["kind"][-1:],
    }
    return pa.table(columns)


def _chain(table: pa.Table) -> pa.Table:
    """The state in which the least repair of one conversation enters each of its parts, and the costs behind that part."""
    table = table.sort_by("part")
    costs, ranks = (np.array(table[x].to_pylist()).reshape(-1, 4, 4) for x in ("costs", "ranks"))
    after = [_COMPLETE]
    for cost in costs[:0:-1]:
        after.append((cost + after[-1]).min(axis=1))
    after.reverse()
    state, entries = 0, []
    for cost, rank, behind in zip(costs, ranks, after, strict=True):
        entries.append(state)
        total = cost[state] + behind
        state = int(np.where(total == total.min(), rank[state], np.iinfo(np.int64).max).argmin())
    columns = {
        "conv_id": table["conv_id"],
        "part": table["part"],
        "entry": pa.array(entries, pa.int32()),
        "after": pa.array([x.tolist() for x in after], pa.list_(pa.int64())),
        "kind_before": pa.array([-1, *table["last_kind"].to_pylist()[:-1]], pa.int32()),
        "ends": pa.array([False] * (len(entries) - 1) + [True]),
    }
    return pa.table(columns)


def _repair_part(table: pa.Table) -> pa.Table:
    """The edits of all messages in one part."""
    table = table.sort_by("place")
    conversation, kind, live = table["conv_id"].to_numpy(), table["kind"].to_numpy(), table["live"].to_numpy()
    new = np.r_[True, conversation[1:] != conversation[:-1]]
    starts, owner = np.flatnonzero(new), np.cumsum(new) - 1
    last = np.r_[starts[1:], len(new)] - 1
    entry, after, ends = np.zeros(len(starts), np.int64), np.tile(_COMPLETE, (len(starts), 1)), np.ones(len(starts), bool)
    before = np.r_[-1, kind[:-1]]
    before[starts] = -1
    crossing = table.take(pa.array(starts)).select(["entry", "after", "kind_before", "ends"]).to_pylist()
    for c, x in enumerate(crossing):
        if x["entry"] is not None:
            entry[c], after[c], ends[c], before[starts[c]] = x["entry"], x["after"], x["ends"], x["kind_before"]

    lengths = np.bincount(owner[live], minlength=len(starts))
    kinds, cut = kind[live], table["cut"].to_numpy()[live]
    letter, target = _least_edits(kinds, cut, lengths, least_costs(kinds, cut, lengths, after))
    _, pointers, length = rank_audits(letter, target)
    first = 4 * (np.cumsum(lengths + 1) - lengths - 1) + entry
    each = np.repeat(np.arange(len(starts)), length[first])
    step = np.arange(len(each)) - np.repeat(np.cumsum(length[first]) - length[first], length[first])
    node = first[each]
    for bit, pointer in enumerate(pointers):
        node = np.where(step >> bit & 1, pointer[node], node)
    message = node // 4 - each  # the live message that this edit changes or stands before
    inserted = letter[node] == 2
    edits, roles = np.full(len(new), "D", object), np.zeros(len(new), np.int32)
    places = np.flatnonzero(live)
    edits[places[message[~inserted]]] = _LETTERS[letter[node[~inserted]]]
    roles[places[message[~inserted]]] = target[node[~inserted]] % 4
    added = np.full(len(new), "", object)
    np.add.at(added, places[message[inserted]], np.array(["", "", "u", "a"], object)[target[node[inserted]] % 4])
    closing = np.full(len(new), "", object)
    closing[last] = np.where(ends, _MISSING[pointers[-1][first] % 4], "")

    follows = np.isin(before * 4 + kind, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2]) | (before < 0)
    columns = {
        "edit": pa.array(edits, pa.string()),
        "state": pa.array(roles),
        "inserted": pa.array(added, pa.string()),
        "closing": pa.array(closing, pa.string()),
        "illegal": pa.array((~follows).astype(np.int64) + table["copies"].to_numpy() - 1),
    }
    for name, column in columns.items():
        table = table.append_column(name, column)
    return table.drop_columns(["entry", "after", "kind_before", "ends"])


def plan_repairs(messages: DataFrame, part_rows: int = 50_000) -> DataFrame:
    """The cheapest edits for every message, with the alphabetically least audit.

    ``messages`` has conv_id, turn, role and text.  A conversation is read by turn (nulls first); messages of
    one turn are ordered by role and a digest.  A message without text but white space is blank, one whose role and text
    were said earlier is a duplicate; both are deleted.  One whose last sign is not ``.``, ``!`` or ``?`` is
    truncated, which costs extra if it stays.  A role counts by its first letter, s, u or a.

    Returns one row for all equal messages: conv_id, turn, role, said (digest), copies (all but the first are
    deleted), place (order), blank, repeated, cut, illegal (role changes that no whole conversation has), edit (D, K or
    R for the first copy), new_role, and inserted and closing (the first letters of the roles inserted before and after it).
    Rows without a conv_id belong to no conversation and are left out; null roles and texts count as empty.
    """
    spark = messages.sparkSession
    order = ["conv_id", "turn", "role", "said"]
    faults = _faults(messages).withColumn("kind", _kind("role")).withColumn("live", ~F.col("blank") & ~F.col("repeated"))
    faults = cut_lineage(faults, spark, "repair_conversations", "faults")
    parts = faults.count() // part_rows + 1
    ordered = faults.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered, spark, "repair_conversations", "ordered")

    crossing = ordered.groupBy("conv_id").agg(F.min("part").alias("_from"), F.max("part").alias("_to")).where("_from < _to").select("conv_id")
    segments = ordered.join(crossing, "conv_id", "left_semi").groupBy("conv_id", "part").applyInArrow(
        _segment, "conv_id long, part int, costs array<long>, ranks array<long>, last_kind int"
    )
    chained = segments.groupBy("conv_id").applyInArrow(_chain, "conv_id long, part int, entry int, after array<long>, kind_before int, ends boolean")
    joined = ordered.join(chained, ["conv_id", "part"], "left")
    kinds = ", ".join(f"{name} {kind}" for name, kind in joined.dtypes if name not in ("entry", "after", "kind_before", "ends"))
    edits = joined.groupBy("part").applyInArrow(_repair_part, f"{kinds}, edit string, state int, inserted string, closing string, illegal long")
    new_role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") == "R", F.when(F.col("state") == 2, "user").otherwise("assistant"))
    return cut_lineage(edits.withColumn("new_role", new_role).drop("state", "kind", "live", "part"), spark, "repair_conversations", "edits")


def repaired_messages(messages: DataFrame, edits: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, place and step (their order), role and text."""
    texts = _marked(messages).select("conv_id", "turn", "said", "text").dropDuplicates(["conv_id", "turn", "said"])
    kept = edits.where("new_role is not null").select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"), F.col("said").alias("_said"), "place", "new_role")
    same = (texts.conv_id == F.col("_conv")) & texts.turn.eqNullSafe(F.col("_turn")) & (texts.said == F.col("_said"))
    stay = texts.join(kept, same).select("conv_id", "place", F.lit(0).alias("step"), F.col("new_role").alias("role"), "text")
    for column, first in (("inserted", -2), ("closing", 1)):
        letters = F.posexplode(F.split(column, "")).alias("i", "letter")
        role = F.when(F.col("letter") == "u", "user").otherwise("assistant").alias("role")
        new = edits.where(F.length(column) > 0).select("conv_id", "place", letters)
        stay = stay.union(new.select("conv_id", "place", (F.col("i") + first).alias("step"), role, F.lit("").alias("text")))
    return stay


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its lines ``role:text``.  A digest needs its lines in order, so texts stream through, one at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conversation, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text")), strict=True):
                if conversation != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _digests(done)
        if state is not None:
            yield _digests([(current, state.hexdigest())])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(messages: DataFrame, part_rows: int = 50_000) -> DataFrame:
    """Faults, cost and audit of every conversation, and a digest of what the repair leaves.

    One row for each conv_id: gaps (turns missing between the first and the last), blank, duplicate, truncated,
    illegal, cost, audit and repaired_sha256.  See ``plan_repairs`` for what they mean and for odd rows.
    """
    edits = plan_repairs(messages, part_rows)
    deleted = F.col("blank") | F.col("repeated")
    count = F.col("copies")
    added = F.length("inserted") + F.length("closing")
    first = F.when(F.col("edit") == "D", _DELETE).otherwise(F.when(F.col("edit") == "R", _REROLE).otherwise(0) + F.when(F.col("cut"), _CUT).otherwise(0))
    before, behind = (F.repeat(F.lit("I"), F.length(x)) for x in ("inserted", "closing"))
    audit = F.concat(before, "edit", F.repeat(F.lit("D"), (count - 1).cast("int")), behind)
    lines = F.array_sort(F.collect_list(F.struct("place", audit.alias("audit"))))
    turns = edits.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    report = edits.groupBy("conv_id").agg(
        F.sum(F.when(F.col("blank"), count).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).when(deleted, count).otherwise(count - 1)).alias("duplicate"),
        F.sum((~deleted & F.col("cut")).cast("long")).alias("truncated"),
        F.sum("illegal").alias("illegal"),
        F.sum(_INSERT * added + _DELETE * (count - 1) + first).cast("long").alias("cost"),
        F.array_join(F.transform(lines, lambda x: x["audit"]), "").alias("audit"),
    )
    digests = conversation_digests(repaired_messages(messages, edits))
    empty = hashlib.sha256(b"").hexdigest()
    found = report.join(turns.fillna(0, ["gaps"]), "conv_id").join(digests, "conv_id", "left").fillna(empty, ["repaired_sha256"])
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
