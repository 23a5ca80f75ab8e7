"""Repairing conversations so that turns alternate, at the least cost.

A conversation is in order if its roles are an optional system turn and then user and
assistant turns in alternation, ending with the assistant. Turns may be kept, given
another role, deleted or inserted. The choices form a lattice of integer costs: one
layer of nodes before every turn, and in it one node for each role that may stand last.

Shortest paths are found by auction. Every node has a price, a lower bound of its
distance to the end. From a node, the path grows along the arc of least cost plus price.
Where a node's price is below that sum, it is raised to it and the path shrinks back by
one node. Layers are settled from the last to the first, so that a path need only grow
until it meets a settled node. On the converged prices, an arc is tight if its cost is
the difference of its nodes' prices, and exactly the tight arcs make up shortest paths;
the first of these by the letters of its edits is traced from the start.

What a layer's auction gives depends only on the turn's role and fault and on how the
prices behind it differ, so each such case is settled once. A task holds a few bytes for every turn of
the conversation that passes through it, never its texts.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.workspace import work_root

# Costs of edits, and what a truncated turn adds if it stays.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3

# What may stand last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = {NOTHING, ASSISTANT}
# The role whose turn it is in each case.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}

# A turn's kind is its role, NOTHING for any other than these three, and one of these marks.
MUST_GO, IS_CUT = 4, 8

# Rows handed on at a time.
BATCH_ROWS = 20_000


def fault(text: Column, copy: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate`` (``copy`` above 1), ``truncated``, or null.

    A truncated text does not end with a full stop, exclamation or question mark.
    """
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(copy > 1, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def kind(role: Column, trouble: Column) -> Column:
    """What the repair needs to know of a turn, as one small number; roles count by their first letter."""
    initial = F.substring(role, 1, 1)
    known = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    return known + F.when(trouble.isin("blank", "duplicate"), MUST_GO).when(trouble == "truncated", IS_CUT).otherwise(0)


@dataclasses.dataclass(frozen=True)
class Layer:
    """A settled layer: its prices above the least of them, that least price, and the way on from each node.

    A way is the edits up to the next layer, the roles of inserted turns and of a turn with
    a new role (0 where the role stays), and the node that is reached there.
    """

    prices: tuple[int, ...]
    least: int
    ways: tuple[tuple[str, tuple[int, ...], int], ...]


def _arcs(kind: int, node: int, after: tuple[int, ...] | None) -> list[tuple[int, str, int, int, bool]]:
    """``(cost with the price behind it, edit, new role, target, whether it stays in the layer)`` of a node's arcs."""
    turn = NEXT[node]
    arcs = [(INSERT, "I", turn, turn, True)]
    if after is None:
        # Behind the last turn, the way ends where a conversation may end.
        return arcs + ([(0, "", 0, node, False)] if node in MAY_END else [])
    arcs.append((DELETE + after[node], "D", 0, node, False))
    if not kind & MUST_GO:
        more, own = TRUNCATED if kind & IS_CUT else 0, kind & 3
        arcs.append((REROLE + more + after[turn], "R", turn, turn, False))
        if own == turn or (own == SYSTEM and node == NOTHING):
            arcs.append((more + after[own], "K", 0, own, False))
    return arcs


@functools.lru_cache(maxsize=100_000)
def settled(kind: int, after: tuple[int, ...] | None) -> Layer:
    """Settle the layer before a turn by auction, given the prices of the layer behind it.

    ``after`` is None for the layer behind the last turn.
    """
    arcs = [_arcs(kind, node, after) for node in range(4)]
    prices, done = [0] * 4, set()
    total = lambda arc: arc[0] + (prices[arc[3]] if arc[4] else 0)
    for origin in range(4):
        path = [origin]
        while True:
            node = path[-1]
            best = min(arcs[node], key=total)
            if prices[node] < total(best):
                prices[node] = total(best)
                if len(path) > 1:
                    path.pop()
            elif best[4] and best[3] not in done:
                path.append(best[3])
            else:
                break
        done.add(origin)
    ways = []
    for node in range(4):
        edits, roles = "", []
        while True:
            tight = min((arc for arc in arcs[node] if total(arc) == prices[node]), key=lambda arc: arc[1])
            edits += tight[1]
            roles += [tight[2]] if tight[1] else []
            node = tight[3]
            if not tight[4]:
                break
        ways.append((edits, tuple(roles), node))
    least = min(prices)
    return Layer(tuple(p - least for p in prices), least, tuple(ways))


def cheapest_edits(kinds: bytes) -> tuple[int, list[tuple[str, tuple[int, ...]]]]:
    """Cost of repairing a conversation of turns of these kinds, and the edits and roles before and at each turn.

    There is one more entry than turns, for what is inserted at the end.
    """
    layer = settled(NOTHING, None)
    layers, cost = [layer], layer.least
    for own in reversed(kinds):
        layer = settled(own, layer.prices)
        layers.append(layer)
        cost += layer.least
    cost += layer.prices[NOTHING]
    node, found = NOTHING, []
    for layer in reversed(layers):
        edits, roles, node = layer.ways[node]
        found.append((edits, roles))
    return cost, found


def _edit_rows(conversation, kinds: bytes, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows ``conv_id, place, step, edit, new_role`` of a conversation's repair, some at a time."""
    rows = ((place, step, edit, NAMES.get(role)) for place, (edits, roles) in enumerate(cheapest_edits(kinds)[1], 1)
            for step, (edit, role) in enumerate(zip(edits, roles)))
    while some := list(islice(rows, BATCH_ROWS)):
        place, step, edit, role = zip(*some)
        yield pa.RecordBatch.from_arrays(
            [pa.array([conversation] * len(some), key_type), pa.array(place, pa.int64()), pa.array(step, pa.int32()),
             pa.array(edit, pa.string()), pa.array(role, pa.string())],
            names=["conv_id", "place", "step", "edit", "new_role"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, a turn's number from 1 in its conversation, and ``fault`` to ``conv_id, turn, role, text``.

    Turns are taken by ``turn``, nulls first, then by role and text.
    """
    own = Window.partitionBy("conv_id")
    turns = turns.withColumn("place", F.row_number().over(own.orderBy(F.col("turn").asc_nulls_first(), "role", "text")).cast("long"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    return turns.withColumn("fault", fault(F.col("text"), copy))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit that the cheapest repair of each conversation makes, in order.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored, and a null role or
    text counts as one space. Returns ``conv_id``, ``place`` and ``step``, which order the edits, ``edit``
    (K keep, R new role, D delete, I insert), ``turn``, ``fault``, ``given_role``, and the ``role`` and ``text`` that
    the turn has now. Deleted turns keep theirs; inserted ones have no ``turn`` and an empty text. Repeated rows are
    duplicates of each other and so deleted but for one; rows without ``conv_id`` are one conversation. An
    empty table gives no rows.
    """
    work_root(turns.sparkSession)
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Written once: the texts are only joined to the edits.
    ordered = ordered_turns(turns).checkpoint()

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, kinds, key_type = None, bytearray(), None
        for batch in batches:
            key_type = batch.column("conv_id").type
            for own, kind in zip(batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist()):
                if kinds and own != at:
                    yield from _edit_rows(at, kinds, key_type)
                    kinds = bytearray()
                at = own
                kinds.append(kind)
        if kinds:
            yield from _edit_rows(at, kinds, key_type)

    compact = ordered.select("conv_id", "place", kind(F.col("role"), F.col("fault")).alias("kind"))
    key_type = ordered.schema["conv_id"].dataType.simpleString()
    edits = compact.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        edited, f"conv_id {key_type}, place long, step int, edit string, new_role string")
    texts = ordered.select(F.col("conv_id").alias("__conv"), F.col("place").alias("__place"), "turn", "role", "text", "fault")
    same = F.col("conv_id").eqNullSafe(F.col("__conv")) & (F.col("place") == F.col("__place")) & (F.col("edit") != "I")
    return edits.join(texts, same, "left").select(
        "conv_id", "place", "step", "edit", "turn", "fault", F.col("role").alias("given_role"),
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))

