"""The prefix trie and the repair of conversations against brute force.

All turns here are made up for the tests.
"""

import functools
import hashlib
import random

from ontrack.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def made_up_conversations() -> list[tuple]:
    """Conversations that share openings, with odd rows: nulls, ties, repeats and one of 60 turns."""
    rng = random.Random(3)
    talks = {c: [rng.choice(["hi.", "no", "why?", "ünd so"]) for _ in range(rng.choice([1, 2, 3, 9, 17]))] for c in range(60)}
    talks |= {100: ["hi."] * 60, 101: ["hi."] * 59 + ["no"], 102: ["hi."] * 8, 103: ["hi."] * 8}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, ts in talks.items() for i, t in enumerate(ts)]
    rows += [(200, None, "user", "late?"), (200, 4, None, None), (200, 4, "user", "b" * 90), (200, 4, "user", "b" * 80 + "a"),
             (200, 4, "user", "b" * 90), (201, 3, "", ""), (-5, 1, "system", "x" * 100_000)]
    rng.shuffle(rows)
    return [(*r, "extra", "extra") for r in rows]


def in_order(rows: list[tuple], missing: str) -> dict[int, list[tuple]]:
    talks: dict[int, list] = {}
    for c, turn, role, text, *_ in rows:
        talks.setdefault(c, []).append((turn is not None, turn or 0, missing if role is None else role,
                                        missing if text is None else text))
    return {c: [(t if known else None, r, x) for known, t, r, x in sorted(turns)] for c, turns in talks.items()}


def trie_by_hand(talks: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    inner = {p[:-1] for p in members if p}
    found = []
    for p, convs in members.items():
        below = [q for q in members if q[:len(p)] == p]
        ends = sorted(c for c in convs if len(talks[c]) == len(p))
        found.append((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs),
                      sum(len(q) == len(p) + 1 for q in below), sum(q not in inner for q in below),
                      sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q),
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None))
    return sorted(found)


def test_trie_matches_brute_force(spark):
    rows = made_up_conversations()
    silent = spark.createDataFrame([(7,), (900,), (901,)], "conv_id long")
    trie = prefix_trie.prefix_trie(prefix_trie.turn_ids(spark.createDataFrame(rows, SCHEMA)), silent)
    got = trie.nodes.join(prefix_trie.ending_digests(trie.endings), "node", "left").drop("node")
    talks = {c: [t[1:] for t in turns] for c, turns in in_order(rows, "").items()} | {900: [], 901: []}
    assert sorted(tuple(r) for r in got.collect()) == trie_by_hand(talks)


def test_trie_of_nothing(spark):
    trie = prefix_trie.prefix_trie(prefix_trie.turn_ids(spark.createDataFrame([], SCHEMA)))
    assert trie.nodes.count() == trie.endings.count() == prefix_trie.ending_digests(trie.endings).count() == 0


def cheapest_by_states(letters: str) -> tuple[int, str]:
    """Least (cost, edits) by trying every edit at every turn, for the role that has to come next."""
    @functools.cache
    def best(i: int, state: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(letters) and state not in ("a", "first u") else []
        follow = "u" if state == "a" else "a"
        if inserted < 3:
            cost, edits = best(i, follow, inserted + 1)
            options.append((cost + 3, "I" + edits))
        if i < len(letters):
            letter, cut = letters[i].lower(), 3 * letters[i].isupper()
            cost, edits = best(i + 1, state, 0)
            options.append((cost + 4, "D" + edits))
            if letter != "-":
                if state == "start" and letter == "s":
                    cost, edits = best(i + 1, "first u", 0)
                    options.append((cost + cut, "K" + edits))
                cost, edits = best(i + 1, follow, 0)
                kept = letter == ("a" if state == "a" else "u")
                options.append((cost + cut + 3 * (not kept), ("K" if kept else "R") + edits))
        return min(options) if options else (1 << 30, "")
    return best(0, "start", 0)


def audit_by_hand(turns: list[tuple]) -> tuple:
    letters, counts, seen = "", {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        counts[fault] = counts.get(fault, 0) + 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_by_states(letters)
    to_come, given, lines = len(audit) - audit.count("D"), iter(turns), []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(given)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else 'user' if to_come % 2 == 0 else 'assistant'}:{text}")
            to_come -= 1
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, hashlib.sha256(
        "\n".join(lines).encode()).hexdigest()
