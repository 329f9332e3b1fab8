"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from gridlight.llm import turns


def cheapest(rows):
    """(cost, audit, turns) of the best edits, trying every string of edits with up to two inserts at each place."""
    best = None
    gaps = ["", "I", "II"]
    for edits in product("KRD", repeat=len(rows)):
        for inserts in product(gaps, repeat=len(rows) + 1):
            cost, before, out = 0, "", []
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:]))
            left = iter(rows)
            for edit in audit:
                other = "assistant" if before == "u" else "user"
                role, text, faulty, truncated = (other, "", False, False) if edit == "I" else next(left)
                if edit == "D":
                    cost += 2
                    continue
                if faulty:
                    break
                cost += {"K": 0, "R": 1, "I": 5}[edit] + 5 * truncated
                out.append((role if edit == "K" else other, text))
                before = out[-1][0][:1]
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, out
    return best


def test_edits_are_the_cheapest_and_the_first_of_equals():
    r = random.Random(6)
    for _ in range(150):
        rows = [(r.choice(["system", "user", "user", "assistant", "tool"]), f"t{k}", r.random() < 0.2, r.random() < 0.2) for k in range(r.randint(0, 3))]
        done = []
        repair = turns.Repair(lambda edit, turn: done.append((edit, turn)))
        for row in rows:
            repair.add(*row)
        repair.finish()
        assert (repair.cost, "".join(e for e, _ in done), [t for _, t in done if t]) == cheapest(rows)


def test_settled_edits_leave_memory():
    done = []
    repair = turns.Repair(lambda edit, turn: done.append(edit))
    for k in range(5_000):
        repair.add(("user", "assistant")[k % 2], str(k), False, False)
        assert len(done) > k - 20


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 4, "user", "Go on"), (1, 4, "user", "Go on"),
    (2, None, None, None), (2, None, "user", "A?"), (2, 7, "user", "B."), (None, 1, "user", "x." * 50_000), (None, 2, "assistant", "y!"),
]


def test_reports_and_turns_agree(spark):
    table = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string").withColumnRenamed("x", "audit")
    reports = {r.conv_id: r for r in turns.repair_reports(table).collect()}
    assert tuple(reports[1])[1:8] == (1, 0, 1, 1, 1, 4, "KKKDD")
    assert tuple(reports[2])[1:8] == (0, 1, 0, 0, 2, 3, "DKR")
    assert tuple(reports[None])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    held = {}
    for r in turns.repaired_turns(table).orderBy("conv_id", "place").collect():
        held.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {i: r.repaired_sha256 for i, r in reports.items()} == {i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in held.items()}
    assert turns.repair_reports(table.limit(0)).count() == 0 and turns.repaired_turns(table.limit(0)).count() == 0
