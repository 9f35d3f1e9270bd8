"""Conversation repair against a plain shortest-path search; all turns are made up."""

import heapq
import random

from rivulet.llm import turn_repair


def search(turns: list[str]) -> tuple[int, str]:
    """Least (cost, audit) by visiting (turns read, last role) in that order."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        onward = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in onward.replace("s", ""):
            heapq.heappush(heap, (cost + 2, audit + "I", i, role))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
        if turns[i][1:] != turn_repair.DOOMED:
            cost += turns[i][1:] == turn_repair.BROKEN
            for role in onward:
                if role == turns[i][0]:
                    heapq.heappush(heap, (cost, audit + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(heap, (cost + 2, audit + "R", i + 1, role))


def test_repairs_are_the_cheapest():
    rng = random.Random(2)
    for k in range(1500):
        count = rng.randint(0, 10) if k % 20 else rng.randint(15, 50)
        turns = [rng.choice("uuaas x") + rng.choice(["", "", "", "~", "!"]) for _ in range(count)]
        assert turn_repair.cheapest_repair(turns) == search(turns)


def test_faults_and_repaired_turns(spark):
    long = [(9, k, "user" if k % 2 == 0 else "assistant", f"turn {k}.") for k in range(3000) if k != 1500]
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "user", "Hello"), (1, 4, "assistant", " \t"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "assistant", "Two."),
        (3, None, None, None), (None, 5, "user", "Alone."), *long]
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in turn_repair.repair_conversations(turns).collect()}
    counts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items() if k != 9}
    assert counts == {
        1: (1, 1, 0, 1, 1, 6, "KKRD"), 2: (0, 0, 1, 0, 1, 3, "KDK"), 3: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI")}
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello")]
    assert [tuple(t) for t in found[None].repaired] == [("user", "Alone."), ("assistant", "")]
    assert (found[9].gaps, found[9].cost, found[9].audit) == (1, 2, "K" * 1500 + "I" + "K" * 1499)
    assert tuple(found[9].repaired[1500]) == ("user", "") and len(found[9].repaired) == 3000
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0
