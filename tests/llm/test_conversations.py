"""Repaired conversations against a search that tries edits in order of cost. All turns are made up."""

import hashlib
import random

from blendrec.llm import conversation_repair as cr
from tests.llm.brute_force import conversation_audits

SCHEMA = "conv_id long, turn long, role string, text string, audit string, found long, position string"


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)


def _made_up(seed=5, n=150):
    rng = random.Random(seed)
    texts = ["Hello.", "Why?", "cut off", "", " \n", "Fine!  ", "é…", None, "long " * 30 + "a.", "long " * 30 + "b."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "Assistant"]
    rows = [(c, rng.choice([t, t, t + rng.randrange(3), None]), rng.choice(roles), rng.choice(texts)) for c in range(n) for t in range(rng.randrange(1, 9))]
    rows += [(None, t, "user", f"{t}.") for t in range(3)]
    rows += [(-1, t, ("user", "assistant")[t % 2], f"{t % 400}" + "." * (t % 7 > 0)) for t in range(900)]
    return rows + rows[:40]


def test_audits_equal_the_search(spark):
    rows = _made_up()
    random.Random(1).shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in cr.audit(_frame(spark, rows)).collect()}
    assert got == conversation_audits(rows)


def test_repaired_turns_have_the_reported_digest(spark):
    rows = _frame(spark, _made_up(6, 60))
    turns = {}
    for r in cr.repair(rows).collect():
        turns.setdefault(r["conv_id"], []).append((r["position"], r["role"], r["text"]))
    for r in cr.audit(rows).collect():
        own = sorted(turns.pop(r["conv_id"], []))
        assert [p for p, *_ in own] == list(range(len(own)))
        assert hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in own).encode()).hexdigest() == r["repaired_sha256"]
        initials = "".join(role[0] for _, role, _ in own).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)
    assert not turns


def test_shared_ends_are_worked_out_once(spark):
    ends = ["u", "au", "auS", "aux", "oux"]
    assert list(cr.solve(sorted(ends))) == [next(cr.solve([e])) for e in sorted(ends)]
    assert next(cr.solve([""])) == (0, "")


def test_no_turns(spark):
    none = _frame(spark, [])
    assert cr.audit(none).collect() == [] and cr.repair(none).collect() == []
