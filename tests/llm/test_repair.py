import hashlib
import random

from riskmesh.llm.conversation_repair import repair_report, repaired

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROWS = "conv_id long, turn long, role string, text string, edits string"


def by_table(turns):
    """What the report says of one conversation, by trying all edits turn after turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", (t[2] or "").encode()))
    counts, seen, faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for _, role, text in turns:
        text = text or ""
        fault = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else "truncated" if text.strip(" \t\n\v\f\r")[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1
    ways = {"": (0, "", ())}

    def inserted():
        for _ in range(4):
            for before, (cost, audit, out) in list(ways.items()):
                to = FOLLOWS[before][-1]
                ways[to] = min(ways.get(to, (10**9,)), (cost + 5, audit + "I", (*out, f"{'user' if to == 'u' else 'assistant'}:")))

    inserted()
    for (_, role, text), fault in zip(turns, faults):
        old, ways = ways, {}
        for before, (cost, audit, out) in old.items():
            steps = [(2, "D", before, ())]
            if fault in (None, "truncated"):
                more = 5 * (fault == "truncated")
                for to in FOLLOWS[before]:
                    if (role or "")[:1] == to:
                        steps.append((more, "K", to, (f"{role}:{text}",)))
                    if to != "s":
                        steps.append((more + 1, "R", to, (f"{'user' if to == 'u' else 'assistant'}:{text}",)))
            for c, edit, to, new in steps:
                ways[to] = min(ways.get(to, (10**9,)), (cost + c, audit + edit, out + new))
        inserted()
    cost, audit, out = min(ways[end] for end in ("", "a") if end in ways)
    numbers = {t for t, *_ in turns if t is not None}
    illegal = sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repairs_equal_a_full_table_of_edits(spark):
    rng = random.Random(6)
    # Made-up chat turns, many of them damaged.
    texts = ["Yes.", "No!", "Why?", "Because ", "", " \n", None, "ça va.\n", "and then"] + [f"Turn {i}." for i in range(60)]
    talks = {i: [(rng.choice([None, *range(n)]) if i % 3 else k, rng.choice(["user", "assistant", "system", "tool", None] if i % 2 else ["user", "assistant"]), rng.choice(texts)) for k in range(n)]
             for i, n in enumerate([rng.randrange(12) for _ in range(150)] + [64, 65, 200, 500])}
    talks[154] = [(k, "user" if k % 2 else "assistant", f"{k}.") for k in range(400)]
    rows = spark.createDataFrame([(i, *turn, "x") for i, turns in talks.items() for turn in turns], ROWS)
    got = repair_report(repaired(rows, spark.createDataFrame([(i,) for i in talks], "conv_id long"))).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {i: by_table(turns) for i, turns in talks.items()} and len(got) == len(talks)


def test_repaired_turns(spark):
    # A made-up chat without its first question.
    rows = spark.createDataFrame([(1, 2, "assistant", "Hello."), (1, 3, "user", "A"), (1, 3, "user", "Go on."), (1, 5, "user", "I do."), (None, None, None, None, )], "conv_id long, turn int, role string, text string")
    parts = repaired(rows).orderBy("conv_id", "part").collect()
    nameless, chat = parts[0], parts[1:]
    assert [(t.role, t.text) for p in chat for t in p.turns] == [("user", "Go on."), ("assistant", "I do.")] and "".join(p.edits for p in chat) == "DDKR"
    assert chat[-1].faults.gaps == 1 and chat[-1].faults.cost == 5 and nameless.turns == []
    assert repair_report(repaired(rows.limit(0))).count() == 0
