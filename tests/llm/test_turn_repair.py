"""Conversation repair against trying every edit and against a shortest-path search.

All turns here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from flowsieve.llm import turn_repair
from flowsieve.llm.turn_repair import IS_CUT, MUST_GO

ORDER = re.compile(r"(s?(ua)+)?")
KINDS = [role + fault for role in range(4) for fault in (0, MUST_GO, IS_CUT)]


def every_repair(kinds: list[int]) -> tuple[int, str]:
    """The least cost and letters over all edits with up to three insertions in each gap."""
    gaps = [w for n in range(4) for w in itertools.product("ua", repeat=n)]
    best = None
    for inserted in itertools.product(gaps, repeat=len(kinds) + 1):
        for edits in itertools.product(("K", "u", "a", "D"), repeat=len(kinds)):
            roles, letters, cost = "", "", 3 * sum(map(len, inserted))
            for new, edit, kind in zip(inserted, (*edits, None), (*kinds, None)):
                roles += "".join(new)
                letters += "I" * len(new)
                if edit is None:
                    break
                if edit == "D":
                    cost, letters = cost + 4, letters + "D"
                    continue
                if kind & MUST_GO:
                    break
                roles += "-sua"[kind & 3] if edit == "K" else edit
                cost += (0 if edit == "K" else 3) + (3 if kind & IS_CUT else 0)
                letters += "K" if edit == "K" else "R"
            else:
                continue
            if edit is None and ORDER.fullmatch(roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def test_repairs_are_the_cheapest_of_all():
    for n in (0, 1, 2):
        cases = list(itertools.product(KINDS, repeat=n))
        for kinds in random.Random(n).sample(cases, min(len(cases), 12)):
            cost, found = turn_repair.cheapest_edits(bytes(kinds))
            assert (cost, "".join(edits for edits, _ in found)) == every_repair(list(kinds))


def test_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "BATCH_ROWS", 2)
    rows = [
        # In order, and given in another order than that of its turns.
        (1, 2, "assistant", "Fine."), (1, 1, "user", "How are you?"), (1, 0, "system", "Be kind."),
        # A repeated turn, a blank one, and a question without an answer.
        (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 1, "assistant", " \n"), (2, None, "assistant", "Hi!"),
        (3, 5, None, None), (None, 1, "tool", "Made up."), (None, 2, "assistant", "cut sho"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("mine"))
    found = {}
    for r in turn_repair.repaired_turns(turns).orderBy("conv_id", "place", "step").collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.turn, r.fault, r.role, r.text))
    assert found == {
        1: [("K", 0, None, "system", "Be kind."), ("K", 1, None, "user", "How are you?"), ("K", 2, None, "assistant", "Fine.")],
        2: [("I", None, None, "user", ""), ("K", None, None, "assistant", "Hi!"), ("K", 0, None, "user", "Hello."),
            ("D", 0, "duplicate", "user", "Hello."), ("D", 1, "blank", "assistant", " \n"), ("I", None, None, "assistant", "")],
        3: [("D", 5, "blank", " ", " ")],
        None: [("R", 1, None, "user", "Made up."), ("K", 2, "truncated", "assistant", "cut sho")],
    }
    assert turn_repair.repaired_turns(turns.limit(0)).count() == 0


def test_a_long_conversation(spark):
    """Ten thousand turns of one conversation, a tenth of them twice."""
    turns = spark.range(10_000).select(
        F.lit("c").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"))
    made = turn_repair.repaired_turns(turns.unionAll(turns.where("turn % 10 = 3")))
    assert {r.edit: r["count"] for r in made.groupBy("edit").count().collect()} == {"K": 10_000, "D": 1000}
