"""Conversation repair against a search over all edits, on turns made up for the tests."""

import hashlib
import random
import re

import pytest

from lakerecon.llm.conversation_repair import Repair, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, id string, repeated int"


def cheapest(rows):
    """Least (cost, letters) of all edit sequences with up to one new turn between rows, tried one by one."""
    found = {(0, "", "")}
    rules = {"blank": 0, "duplicate": 0, "truncated": 1, None: 0}
    insert = lambda some: some | {(c + 2, a + "I", r + n) for c, a, r in some for n in "ua"}
    for role, fault in rows:
        after = set()
        for c, a, r in insert(found):
            after.add((c + 3, a + "D", r))
            if fault not in ("blank", "duplicate"):
                after.add((c + rules[fault], a + "K", r + (role[:1] or "?")))
                after |= {(c + rules[fault] + 2, a + "R", r + n) for n in "ua"}
        found = {x for x in after if re.fullmatch("s?(ua)*u?", x[2])}
    return min((c, a) for c, a, r in insert(found) if re.fullmatch("(s?(ua)+)?", r))


def random_turns(rng, n):
    texts = ["Yes.", "No!", "cut off", "", None, " \t", "Fine? "]
    return [(rng.choice(["user", "assistant", "system", None, "tool", "user", "assistant"]), rng.choice(texts) if rng.random() < 0.5 else f"Text {k}.") for k in range(n)]


def faults(rows):
    seen = set()
    for role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        yield "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))


@pytest.mark.parametrize("seed", range(60))
def test_equals_search_over_all_edits(seed):
    rng = random.Random(seed)
    rows = random_turns(rng, rng.randrange(7))
    repair, edits, seen = Repair(), [], set()
    for k, row in enumerate(rows):
        edits += repair.add(k, *row, row in seen)
        seen.add(row)
    edits += repair.finish()
    wanted = [(role or "", fault) for (role, _), fault in zip(rows, faults(rows))]
    cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e.edit] + (e.fault == "truncated" and e.edit != "D") for e in edits)
    assert (cost, "".join(e.edit for e in edits)) == cheapest(wanted)
    assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.edit != "D"))


def test_open_edits_stay_few():
    repair, kept = Repair(), 0
    for k in range(2000):
        kept += len(repair.add(k, "assistant" if k % 2 else "user", f"Turn {k}.", False))
        assert max(len(letters) for _, letters, _ in repair.survivors.values()) < 10
    assert kept > 1980


def test_summaries(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "Early."), (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 6, "assistant", "Two"),
        (3, 0, None, None), (4, 5, "assistant", "Alone."), (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = {r.id: tuple(r)[1:] for r in summarise_repairs(repair_conversations(turns)).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hello.")),
        2: (2, 0, 1, 1, 2, 6, "KIKDK", digest("user:Early.", "assistant:", "user:One.", "assistant:Two")),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
        4: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone.")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No id.", "assistant:None.")),
    }
    assert repair_conversations(turns.limit(0)).count() == 0
