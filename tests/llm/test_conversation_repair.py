import hashlib
import heapq
import random
import re
from collections import defaultdict

from tessera.llm.conversation_repair import RepairTables, repair_plans, repair_report, repaired_turns

COLUMNS = "conv_id long, turn long, role string, text string, audit int"


def _plain_repair(turns):
    """Faults, cost, edits and turns of the cheapest repair, by trying edits in order of cost and name."""
    seen, faults = set(), []
    for role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "again" if (role, text) in seen else "" if words[-1] in ".!?" else "cut")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, edits, at, roles, out = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        options = [(5, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            options.append((2, "D", 1, "", None))
            if faults[at] in ("", "cut"):
                cut, (own, text) = 5 * (faults[at] == "cut"), turns[at]
                options += [(cut, "K", 1, own, text), *((cut + 1, "R", 1, role, text) for role in ("user", "assistant"))]
        for more, edit, step, role, text in options:
            if text is None or role[:1] in ("s", "u", "a"):
                turn = () if text is None else ((role, text),)
                heapq.heappush(waiting, (cost + more, edits + edit, at + step, roles + role[:1], out + turn))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return tuple(faults.count(f) for f in ("blank", "again", "cut")) + (illegal, cost, edits), list(out)


def test_repairs_match_a_plain_search(spark):
    # made-up turns
    pick, rows = random.Random(5), []
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None, ""], ["Yes.", "No!", "So", " ", "", None, "é?\n", "漢字"]
    for conv_id in range(150):
        numbers = sorted(pick.sample(range(40), pick.randrange(1, 14)))
        rows += [(conv_id, turn, pick.choice(roles), f"{pick.choice(texts) or ''}" or None, 0) for turn in numbers]
    rows += [(900, turn, "user" if turn % 2 else "assistant", f"{turn}.", 0) for turn in range(3001)]
    rows += [(None, None, "user", "Hello.", 0), (None, None, "user", "Hello.", 0), (None, 4, "user", "Hello.", 0), (None, 6, "assistant", "Yes.", 0)]
    turns = spark.createDataFrame(pick.sample(rows, len(rows)), COLUMNS)
    wanted = defaultdict(list)
    for conv_id, _, role, text, _ in rows:
        wanted[conv_id].append((" " if role is None else role, " " if text is None else text))
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    after = defaultdict(list)
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: r.place):
        after[r.conv_id].append((r.role, r.text))
    assert found.keys() == wanted.keys()
    for conv_id, own in wanted.items():
        plan, out = _plain_repair(own)
        row = found[conv_id]
        assert (row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) == plan
        assert after[conv_id] == out
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    assert (found[None].gaps, found[None].duplicate, found[900].gaps) == (1, 2, 0)


def test_few_vectors_of_costs_occur():
    assert len(RepairTables().vectors) < 50


def test_repair_of_an_empty_table(spark):
    assert repair_plans(spark.createDataFrame([], COLUMNS)).count() == 0
