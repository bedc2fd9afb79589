"""Repairs against a plain search over all edits. The turns are made up for the test, many of them broken on purpose."""

import hashlib
import heapq
import random

import pytest

from skyops.llm import dialogue

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}
TURNS = "conv_id long, turn int, role string, text string, first int, conv string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.rstrip(" \t\n\x0b\f\r")
        found.append("b" if not said else "d" if (role, text) in seen else "f" if said[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


def search(turns, found):
    """The cheapest edits, first in the alphabet among equals: cost, their initials and the repaired turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        new = [(2, "I", i, k, (f"{NAMES[k]}:",)) for k in "ua" if k in NEXT[last]]
        if i < len(turns):
            (role, text), fault = turns[i], found[i]
            new.append((3, "D", i + 1, last, ()))
            if fault in "ft":
                more = fault == "t"
                if role[:1] and role[:1] in NEXT[last]:
                    new.append((more, "K", i + 1, role[:1], (f"{role}:{text}",)))
                new += [(2 + more, "R", i + 1, k, (f"{NAMES[k]}:{text}",)) for k in "ua" if k in NEXT[last]]
        for price, edit, to, state, lines in new:
            heapq.heappush(heap, (cost + price, audit + edit, to, state, out + lines))


@pytest.fixture(scope="module")
def conversations():
    rng, made = random.Random(6), {}
    for conv in range(80):
        many = 90 if conv == 3 else rng.randint(1, 9)
        roles = [rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ("user", "assistant")[i % 2] for i in range(many)]
        if conv % 3 == 0:
            roles[rng.randrange(many)] = rng.choice(["system", "tool", ""])
        made[conv] = [(i + (conv % 7 == 0 and i > 2), roles[i], rng.choice([f"Say {i}.", f"Say {i}", "Yes!\n", " ", "Why?", ""])) for i in range(many)]
    made[None] = [(None, "user", "No number."), (0, "assistant", "Good."), (0, "assistant", "Good.")]
    return made


def test_repairs_match_a_plain_search(spark, conversations):
    rows = [(c, t, r or None, x or None, 1, "x") for c, turns in conversations.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows, TURNS).repartition(4)
    wanted = spark.createDataFrame([*((c,) for c in conversations), (999,), (999,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in dialogue.repair_report(frame, wanted).collect()}
    want = {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    for conv, turns in conversations.items():
        said = [t[1:] for t in turns]
        found, initials = faults(said), [r[:1] for r, _ in said]
        numbers = [t for t, _, _ in turns if t is not None]
        cost, audit, lines = search(said, found)
        want[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)), *(found.count(f) for f in "bdt"),
                      sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                      hashlib.sha256("\n".join(lines).encode()).hexdigest())
    assert got == want


def test_long_conversations_are_solved_in_pieces():
    rng = random.Random(8)
    for many in (15, 16, 17, 64, 333):
        turns = [(rng.choice(["user", "assistant", "system", "tool"]), "") for _ in range(many)]
        found = [rng.choice("ffftbd") for _ in turns]
        cost, edits = dialogue.cheapest_edits("".join((r[0] if r[0] in "sua" else "-") + f for (r, _), f in zip(turns, found)))
        letters = "".join(edits).translate(str.maketrans("uaKUAD", "IIKRRD"))
        assert (cost, letters) == search(turns, found)[:2]


def test_no_turns_give_no_repairs(spark):
    result = dialogue.repair(spark.createDataFrame([], TURNS))
    assert result.summary.count() == result.turns.count() == 0
