"""Repaired conversations against a search over all states, and by hand."""

import hashlib
import random
import re

from lakegraph.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, digest string, cost int"


def _cheapest(turns):
    """Least (cost, edits) of a repair, by relaxing all steps between states until nothing improves."""
    letters, after = {"": "su", "u": "u", "a": "a", "U": "u"}, {"s": "U", "u": "a", "a": "u"}
    below = {}
    for i in range(len(turns), -1, -1):
        best = {state: (0, "") if i == len(turns) and state in ("", "u") else (10 ** 6, "") for state in letters}
        if i < len(turns):
            broken = 5 * turns[i].isupper()
            for state in letters:
                steps = [(2, "D", state)]
                if turns[i] != "x":
                    steps += [(broken + (turns[i].lower() != x), "K" if turns[i].lower() == x else "R", after[x])
                              for x in letters[state] if x != "s" or turns[i].lower() == "s"]
                best[state] = min((cost + below[then][0], edit + below[then][1]) for cost, edit, then in steps)
        for _ in letters:
            for state in letters:
                cost, done = best[after[letters[state][-1]]]
                best[state] = min(best[state], (5 + cost, "I" + done))
        below = best
    return below[""]


def test_edits_match_a_search_over_all_states():
    rng = random.Random(3)
    for n in range(600):
        turns = "".join(rng.choices("suaoSUAx", [1, 6, 6, 1, .2, 1, 1, 2], k=rng.randrange(0, 14)))
        assert conversations.repair(turns) == _cheapest(turns), turns


def test_blocks_of_long_conversations_match_one_block(monkeypatch):
    rng = random.Random(4)
    long = ["".join(rng.choices("suaoUAx", [1, 6, 6, 1, 1, 1, 2], k=60)) for _ in range(20)]
    whole = [conversations.repair(t) for t in long]
    monkeypatch.setattr(conversations, "BLOCK", 7)
    assert [conversations.repair(t) for t in long] == whole


def test_conversations_are_counted_and_repaired(spark):
    """The turns are made up for the test."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "assistant", "Yes, but"), (2, 4, "assistant", "Yes."),
            (3, None, None, None), (3, 5, "user", " \n"),
            (None, 1, "assistant", "A."), (None, 2, "assistant", "B.")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in conversations.repair_conversations(turns, spark.createDataFrame([(4,), (1,)], "conv_id long")).collect()}
    report = lambda i: tuple(got[i])[1:8]
    text = lambda i, s: got[i].repaired_sha256 == hashlib.sha256(s.encode()).hexdigest()
    assert report(1) == (0, 0, 0, 0, 0, 0, "KKK") and text(1, "system:Be kind.\nuser:Hi?\nassistant:Hello.")
    assert report(2) == (2, 0, 1, 1, 2, 4, "KDDK") and text(2, "user:Hi?\nassistant:Yes.")
    assert report(3) == (0, 2, 0, 0, 1, 4, "DD") and text(3, "")
    assert report(4) == (0, 0, 0, 0, 0, 0, "") and text(4, "")
    assert report(None) == (0, 0, 0, 0, 1, 1, "RK") and text(None, "user:A.\nassistant:B.")
    assert len(got) == 5 and conversations.repair_conversations(turns.where("conv_id < 0")).collect() == []


def test_repaired_roles_fit_the_grammar():
    rng = random.Random(6)
    for _ in range(300):
        turns = "".join(rng.choices("suaoUAx", k=rng.randrange(0, 150)))
        _, audit = conversations.repair(turns)
        roles, i, due = "", 0, "u"
        for edit in audit:
            if edit != "D":
                roles += turns[i].lower() if edit == "K" else due
                due = {"u": "a"}.get(roles[-1], "u")
            i += edit != "I"
        assert i == len(turns) and re.fullmatch("(s?(ua)+)?", roles)
