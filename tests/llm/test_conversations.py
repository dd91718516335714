"""Repairs of conversations; all chat turns are made up for the tests."""

import random
import re
from itertools import product

from presence.llm import conversations
from presence.llm.conversations import cheapest_edits, repair_conversations

WHOLE = re.compile("(s?(ua)+)?")


def _by_trying_all(turns):
    """The least (cost, edits) over every way to edit a few turns, with up to two insertions in a place."""
    best = None
    for edits in product(*("D" if fault in ("blank", "duplicate") else "DKR" for _, fault in turns)):
        for inserted in product(range(3), repeat=len(turns) + 1):
            cost, options, audit = 5 * sum(inserted), [""], ""
            for n, edit, (initial, fault) in zip(inserted, (*edits, ""), (*turns, ("", ""))):
                options = [o + "".join(x) for o in options for x in product("ua", repeat=n)]
                audit += "I" * n + edit
                cost += {"D": 2, "R": 1}.get(edit, 0) + 5 * (fault == "truncated" and edit != "D")
                options = [o + x for o in options for x in ({"K": initial, "R": "ua"}.get(edit, "") or [""])]
            if any(WHOLE.fullmatch(o) for o in options) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_match_trying_all():
    rng = random.Random(2)
    for n in [0, 1, 2, 3, 3] * 12 + [4] * 2:
        turns = [(rng.choice("suuaaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]
        (found,) = cheapest_edits(turns, {"": (0, "")}, True).values()
        assert found == _by_trying_all(turns), turns


def _repaired(spark, rows):
    out = {}
    for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        turns, report = out.get(r.conv_id, ([], None))
        assert report is None and (r.report is not None or r.place == len(turns))
        out[r.conv_id] = turns + ([(r.role, r.text)] if r.report is None else []), r.report
    return out


def test_turns_and_reports(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "assistant", "Hello!"),
            (2, 3, "user", "Why?"), (2, 4, "user", "So."), (3, 0, "user", " \t"), (3, 1, "assistant", "cut o"),
            (4, None, "user", None), (4, 1, None, "Yes."), (None, 1, "assistant", "Who?")]
    got = _repaired(spark, rows)
    assert got[1][0] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]
    assert got[1][1].asDict() == {"gaps": 2, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 1, "cost": 2, "audit": "KKKD"}
    assert got[2][0] == [("user", "So."), ("assistant", "Why?")] or got[2][0] == [("user", "Why?"), ("assistant", "So.")]
    assert got[2][1].cost == 1 and got[2][1].audit == "KR" and got[2][1].illegal == 1
    assert got[3] == ([], got[3][1]) and got[3][1].audit == "DD" and (got[3][1].blank, got[3][1].truncated) == (1, 1)
    assert got[4][1].audit == "DD" and got[4][1].gaps == 0 and got[None][1].audit == "D"
    assert _repaired(spark, []) == {}


def test_pieces_of_long_conversations_join(monkeypatch):
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), f"{i}",
                  rng.choice(["", "", "", "", "blank", "truncated"])) for i in range(rng.randrange(60))]
        ways = []
        for piece in (1000, 1, 7):
            monkeypatch.setattr(conversations, "PIECE_TURNS", piece)
            one = conversations._Conversation("x")
            out = [row for i, turn in enumerate(turns) for row in one.add(i, *turn)] + one.close()
            ways.append(out)
            kept = "".join(row[2][0] for row in out[:-1])
            assert WHOLE.fullmatch(kept) and [row[1] for row in out[:-1]] == list(range(len(kept)))
        assert ways[0] == ways[1] == ways[2]


def test_long_conversation_takes_steady_work():
    rng = random.Random(4)
    turns = [(rng.choice("ua"), rng.choice(["", "", "blank", "truncated"])) for _ in range(conversations.PIECE_TURNS)]
    assert len(cheapest_edits(turns, {s: (3, s) for s in ("", "s", "u", "a")}, False)) >= 2
