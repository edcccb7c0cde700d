"""Repair the structure of conversations with the cheapest edits.

A conversation is well formed if it is empty, or an optional system message and then
pairs of a user's and an assistant's message.  Rows are taken by turn (none first; ties
by role, then by a checksum of the text).  The first fault of a row counts: *blank* (no
character but white space), *duplicate* (role and text occurred before in the
conversation), *truncated* (the last visible character is none of ``. ! ?``).

Edits and their costs: Keep 0; Rerole to user or assistant 2; Delete 3, the only choice
for blank and duplicate rows; Insert an empty user or assistant message 2.  A truncated
row that stays adds 1.  ``audit`` lists the initials of the edits in order; of equally
cheap audits it is the first in ASCII order.

Null roles and texts count as empty, a null conversation id is one conversation, and an
empty table gives no rows.  Other columns are ignored.  A conversation's texts pass
through one task as a stream; only a few bytes per row of it are held at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import stored

PIECE = 1 << 15                    # rows whose paths are ranked together

EDITS = "DIKR"                     # in ASCII order
DELETE, INSERT, KEEP, REROLE = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)            # what came last
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])  # what an inserted or changed role makes of it
INITIALS = "sua"
# What a kept row makes of each state, by the row's initial; -1: it does not fit.
KEPT = np.array([[SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1], [-1] * 4])
AT_END = (0, 4, 2, 0)              # cost of completing the last pair
NEVER = 1 << 20


def _cost_steps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cost recurrence as a table.

    Only differences between the four states' costs matter to earlier rows, and few
    combinations occur.  For each of them and each kind of row: the combination before
    the row, the cost taken out of it, and which edits are cheapest in each state.
    """
    seen, before, taken, cheapest = {AT_END: 0}, [], [], []
    queue = [AT_END]
    for after in queue:
        after = np.array(after)
        for kind in range(12):
            initial, fault = divmod(kind, 3)
            costs = np.full((4, 4), NEVER)
            costs[:, DELETE] = 3 + after
            if fault < 2:
                costs[:, REROLE] = 2 + fault + after[FOLLOWING]
                costs[:, KEEP] = np.where(KEPT[initial] < 0, NEVER, fault + after[KEPT[initial]])
            best = costs.min(1)
            for _ in range(2):
                best = np.minimum(best, 2 + best[FOLLOWING])
            costs[:, INSERT] = 2 + best[FOLLOWING]
            cheapest.append(costs == best[:, None])
            taken.append(best.min())
            rest = tuple((best - best.min()).tolist())
            if rest not in seen:
                seen[rest] = len(queue)
                queue.append(rest)
            before.append(seen[rest])
    size = (len(queue), 12)
    return np.array(before).reshape(size), np.array(taken).reshape(size), np.array(cheapest).reshape(*size, 4, 4), np.array(queue)


BEFORE, TAKEN, CHEAPEST, COSTS = _cost_steps()
COMPLETING = np.zeros((4, 4), bool)
COMPLETING[[SYSTEM, USER], INSERT] = True


def _least_edits(cheapest: np.ndarray, initial: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Follow the least audits through some rows by prefix doubling.

    A node is a row and a state; ``cheapest`` holds its optimal arcs, and the last row
    only receives arcs.  Nodes are ranked by their least audits of 1, 2, 4, ... edits:
    the rank at twice the length is that of the node and of the node its pointer, as
    long as the audit, leads to.  A node's arc is the one with the least initial and
    then the least rank behind it.  The doubled pointers list all paths at once.
    Returns the audit from each start and the node where it ends.
    """
    rows = np.arange(len(initial))[:, None]
    heads = np.empty((len(initial), 4, 4), np.int64)
    heads[..., DELETE] = (rows + 1) * 4 + np.arange(4)
    heads[..., INSERT] = rows * 4 + FOLLOWING
    heads[..., KEEP] = (rows + 1) * 4 + KEPT[initial]
    heads[..., REROLE] = (rows + 1) * 4 + FOLLOWING
    arcs, heads = cheapest.reshape(-1, 4), heads.reshape(-1, 4)
    node = np.arange(len(arcs))
    ends = ~arcs.any(1)

    def follow(arc: np.ndarray) -> np.ndarray:
        return np.where(ends, node, heads[node, arc])

    first = arcs.argmax(1)
    rank, pointer = np.where(ends, 0, first + 1), follow(first)
    while not ends[pointer].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    behind = np.where(arcs, np.arange(4) * (rank.max() + 1) + rank[np.where(arcs, heads, 0)], np.iinfo(np.int64).max)
    edit = behind.argmin(1)
    pointers = [follow(edit)]
    while not ends[pointers[-1]].all():
        pointers.append(pointers[-1][pointers[-1]])
    passed, path, distance = starts, np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for k in reversed(range(len(pointers))):
        on = ~ends[passed]
        passed, path, distance = (np.concatenate(pair) for pair in (
            (passed, pointers[k][passed[on]]), (path, path[on]), (distance, distance[on] + (1 << k))))
    over = ends[passed]
    last = np.empty(len(starts), np.int64)
    last[path[over]] = passed[over]
    order = np.lexsort((distance[~over], path[~over]))
    letters = np.frombuffer(EDITS.encode(), np.uint8)[edit[passed[~over][order]]].tobytes().decode()
    cuts = np.searchsorted(path[~over][order], np.arange(len(starts) + 1)).tolist()
    return [letters[x:y] for x, y in zip(cuts, cuts[1:])], last


def _edits(kinds: np.ndarray, first: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Audit and cost of each conversation; ``first`` is where its rows start."""
    size = len(kinds) + len(first)                       # every conversation gets an end row
    begin = first + np.arange(len(first))
    row = np.ones(size, bool)
    row[np.append(begin[1:], size) - 1] = False
    kind = np.zeros(size, np.int64)
    kind[row] = kinds
    after, table, state = [], BEFORE.tolist(), 0
    for k, real in zip(kind[::-1].tolist(), row[::-1].tolist()):
        after.append(state)
        state = table[state][k] if real else 0
    after = np.array(after[::-1])
    cost = np.add.reduceat(np.where(row, TAKEN[after, kind], 0), begin) + COSTS[BEFORE[after[begin], kind[begin]], START]

    audits, open_path = [""] * len(first), []
    for a in range(0, size, PIECE):
        b = min(a + PIECE, size)
        # One more row stands for the next piece; a path that gets there goes on from it.
        cheapest = np.zeros((b - a + 1, 4, 4), bool)
        cheapest[:-1] = np.where(row[a:b, None, None], CHEAPEST[after[a:b], kind[a:b]], COMPLETING)
        new = np.flatnonzero((begin >= a) & (begin < b))
        names = [name for name, _ in open_path] + new.tolist()
        starts = np.array([state for _, state in open_path] + ((begin[new] - a) * 4).tolist(), np.int64)
        texts, last = _least_edits(cheapest, np.append(kind[a:b] // 3, 3), starts)
        for name, text in zip(names, texts):
            audits[name] += text
        open_path = [(name, node % 4) for name, node in zip(names, last.tolist()) if node // 4 == b - a]
    return audits, cost


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["position"].to_numpy() == 1)
        if len(starts) and sum(map(len, held)) + starts[-1] >= PIECE:
            yield _report(pa.Table.from_batches([*held, batch.slice(0, starts[-1])]))
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
    if sum(map(len, held)):
        yield _report(pa.Table.from_batches(held))


def _report(rows: pa.Table) -> pa.RecordBatch:
    """Faults, cost and audit of whole conversations."""
    first = np.flatnonzero(rows["position"].to_numpy() == 1)
    initial, fault = (rows[c].to_numpy() for c in ("initial", "fault"))
    inner = np.ones(len(rows), bool)
    inner[first] = False

    def total(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int64), first)

    before = np.append(3, initial[:-1])
    fits = ((before == 0) & (initial == 1)) | ((before == 1) & (initial == 2)) | ((before == 2) & (initial == 1))
    turn, known = rows["turn"].fill_null(0).to_numpy(), rows["turn"].is_valid().to_numpy()
    new_turn = known & ~(inner & np.append(False, known[:-1]) & (turn == np.append(0, turn[:-1])))
    low = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), first)
    high = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), first)
    turns = total(new_turn)
    # Blank and duplicate rows have to go; to the edits they are the same.
    audits, cost = _edits(initial * 3 + np.array([0, 2, 2, 1])[fault], first)
    return pa.RecordBatch.from_pydict({
        "conv_id": rows["conv_id"].take(first).combine_chunks(), "gaps": np.where(turns > 0, high - low + 1 - turns, 0),
        "blank": total(fault == 1), "duplicate": total(fault == 2), "truncated": total(fault == 3),
        "illegal": total(inner & ~fits), "cost": cost, "audit": audits})


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _messages(df: DataFrame) -> DataFrame:
    text = df.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return text.withColumn("digest", F.md5("text"))


def audit_conversations(messages: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``conv_id, turn, role, text``.

    Returns conv_id, gaps (missing turns between the first and the last), blank,
    duplicate, truncated, illegal (neighbours other than system-user, user-assistant and
    assistant-user), cost and audit.
    """
    seen = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    narrow = _messages(messages).select(
        "conv_id", "turn", "role", "digest", seen.alias("last")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("last") == "", 1).when(F.col("again"), 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    initial = F.coalesce(*[F.when(F.substring("role", 1, 1) == c, i) for i, c in enumerate(INITIALS)], F.lit(3))
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy(*_in_order(), "again"))
    rows = narrow.withColumn("again", again).select("conv_id", "turn", position.alias("position"), initial.alias("initial"), fault.alias("fault"))
    schema = rows.select("conv_id").schema.simpleString()[len("struct<"):-1]
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return rows.mapInArrow(_reports, f"{schema}, {counts}, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edits, place, role, conversation = "", 0, "", None

    def inserted() -> Iterator[tuple]:
        nonlocal place, role
        while edits[place:place + 1] == "I":
            place, role = place + 1, "assistant" if role[:1] == "u" else "user"
            yield conversation, role, ""

    for batch in batches:
        rows = []
        for conv_id, audit, own_role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            rows += inserted()
            if audit is not None:
                edits, place, role, conversation = audit, 0, "", conv_id
                continue
            edit, place = edits[place], place + 1
            if edit != "D":
                role = own_role if edit == "K" else "assistant" if role[:1] == "u" else "user"
                rows.append((conv_id, role, text))
        yield _batch(rows, batch)
    yield _batch(list(inserted()), batch)


def _batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    ids, roles, texts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, like["conv_id"].type), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                                      ["conv_id", "role", "text"])


def repair_conversations(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages after the edits of ``audits``, as conv_id, role and text.

    The rows of a conversation stand together and in order in one partition.
    """
    rows = _messages(messages).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())
    schema = messages.select("conv_id").schema.simpleString()[len("struct<"):-1]
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, f"{schema}, role string, text string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            line = f"{role}:{text}".encode()
            if digest is None or conv_id != current:
                if digest:
                    ids.append(current)
                    digests.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch["conv_id"].type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, as ordered by
    :func:`repair_conversations`; a conversation without messages has no row."""
    schema = repaired.select("conv_id").schema.simpleString()[len("struct<"):-1]
    return repaired.mapInArrow(_hashed, f"{schema}, sha256 string")


def repair_reports(messages: DataFrame) -> DataFrame:
    """:func:`audit_conversations` with the SHA-256 of the repaired conversation."""
    audits = stored(audit_conversations(messages), "audits")
    digests = conversation_digests(repair_conversations(messages, audits))
    return audits.join(digests, "conv_id", "left").fillna(hashlib.sha256().hexdigest(), "sha256")
