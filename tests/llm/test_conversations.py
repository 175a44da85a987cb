import hashlib
import random
from itertools import product

import pytest

from ordertide.llm.conversations import Repair, repair, repaired_turns

# The turns here are made up for the test.
TEXTS = ["Hello.", "Yes!", "and then", " ", "", "Why?\n", "so...", "cut off,"]


def plain_faults(turns):
    out = []
    for i, (_, role, text) in enumerate(turns):
        said = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not said else "duplicate" if (role, text) in [t[1:] for t in turns[:i]] else "" if said[-1] in ".!?" else "truncated")
    return out


def plain_repair(turns):
    """Tries every combination of edits, with up to two insertions before each turn and at the end."""
    best = None
    faults = plain_faults(turns)
    edits = ["K", "user", "assistant", "D"]
    for inserted in product([(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")], repeat=len(turns) + 1):
        for chosen in product(edits, repeat=len(turns)):
            if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, chosen)):
                continue
            cost, audit, rows = 0, "", []
            for i, new in enumerate(inserted):
                cost, audit, rows = cost + 3 * len(new), audit + "I" * len(new), rows + [(role, "") for role in new]
                if i < len(turns):
                    edit = chosen[i]
                    _, role, text = turns[i]
                    audit += edit if edit in "KD" else "R"
                    cost += {"K": 0, "D": 4}.get(edit, 3) + 3 * (faults[i] == "truncated" and edit != "D")
                    rows += [] if edit == "D" else [(role if edit == "K" else edit, text)]
            initials = "".join(role[:1] for role, _ in rows)
            body = initials.removeprefix("s")
            sound = not rows or (len(initials) == len(rows) and body and body == "ua" * (len(body) // 2))
            if sound and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, rows
    return best


def result(turns):
    found = Repair()
    for turn in turns:
        found.add(*turn)
    return found.result()


def sha(rows):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in rows).encode()).hexdigest()


@pytest.mark.parametrize("seed", range(60))
def test_equals_trying_all_edits(seed):
    rng = random.Random(seed)
    roles = rng.choice([["user", "assistant"], ["system", "user", "assistant"], ["system", "user", "assistant", " ", "tool", ""]])
    turns = sorted((rng.randint(0, 4), rng.choice(roles), rng.choice(TEXTS)) for _ in range(rng.randint(1, 3)))
    cost, audit, rows = plain_repair(turns)
    gaps, blank, duplicate, truncated, illegal, *edits = result(turns)
    assert edits == [cost, audit, sha(rows)]
    faults, numbers = plain_faults(turns), [t[0] for t in turns]
    assert [blank, duplicate, truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    assert gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
    assert illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def pair_repair(turns):
    """Costs and letters as pairs instead of integers, which fits conversations of any length."""
    paths = {"": (0, "")}
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    insert = lambda paths: {b: min((c + 3 * k, a + "I" * k) for s, (c, a) in paths.items() for k, e in enumerate((s, *{"": "ua", "s": "ua", "u": "au", "a": "ua"}[s])) if e == b)
                            for b in after if any(b in (s, "u", "a") for s in paths)}
    for (_, role, _), fault in zip(turns, plain_faults(turns)):
        options = {}
        for last, (cost, audit) in insert(paths).items():
            options.setdefault(last, []).append((cost + 4, audit + "D"))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] in after[last]:
                    options.setdefault(role[:1], []).append((cost + extra, audit + "K"))
                new = "a" if last == "u" else "u"
                options.setdefault(new, []).append((cost + 3 + extra, audit + "R"))
        paths = {last: min(found) for last, found in options.items()}
    return min(path for last, path in insert(paths).items() if last in ("", "a"))


def test_long_conversations():
    rng = random.Random(4)
    for length in (31, 32, 33, 64, 500):
        for roles in (["tool"], ["user", "assistant"], ["system", "user", "assistant", "tool"]):
            turns = [(i, rng.choice(roles), rng.choice(["So %d.", "and %d", ""]).replace("%d", str(i))) for i in range(length)]
            assert tuple(result(turns)[5:7]) == pair_repair(turns)


def test_table(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "What is"),
        (2, None, None, "No role."), (2, None, "user", None), (3, 5, "system", "Be kind."), (3, 7, "user", "Hi."),
        (None, 0, "assistant", "Lost."), (None, 1, "user", "Lost, too."),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(3)
    repairs = repair(turns)
    found = {r.conv_id: r for r in repairs.collect()}
    assert found.keys() == {1, 2, 3, None}
    assert (found[1].gaps, found[1].duplicate, found[1].truncated, found[1].illegal, found[1].cost, found[1].audit) == (2, 1, 1, 1, 8, "KKDD")
    assert (found[3].gaps, found[3].cost, found[3].audit) == (1, 3, "KKI")
    assert found[2].gaps == 0 and found[2].blank == 1
    texts = {conversation: [] for conversation in found}
    for row in sorted(repaired_turns(turns, repairs).collect(), key=lambda r: r.turn):
        texts[row.conv_id].append((row.role, row.text))
    assert {c: sha(t) for c, t in texts.items()} == {c: r.repaired_sha256 for c, r in found.items()}
    assert repair(turns.limit(0)).count() == 0
