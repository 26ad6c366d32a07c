"""The trie of conversation prefixes against a plain one. The chat turns are made up."""

import collections
import hashlib
import random

from tunelake.llm import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, n string"


def plain_trie(dialogues: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for c in sorted(dialogues):
        turns = tuple(dialogues[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    totals, out = {}, set()
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], [totals[x] for x in children[node]]
        saved = (len(own) - 1) * (len(node[-1][1]) if node else 0) + sum(x[0] for x in below)
        totals[node] = saved, sum(x[1] for x in below) or 1
        ends = ",".join(str(c) for c in own if len(dialogues[c]) == len(node))
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(below), totals[node][1], saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def build(turns, conversations=None) -> list[tuple]:
    return [tuple(r) for r in prefix_trie.build(turns, conversations).select(*prefix_trie.NODE_COLUMNS).collect()]


def test_trie_against_a_plain_one(spark):
    pick = random.Random(5)
    dialogues = {c: [("user", pick.choice("ab")) for _ in range(pick.choice([0, 1, 2, 3, 5, 9, 40]))] for c in range(150)}
    dialogues |= {200 + c: [("user", "Same as ever")] * 3 for c in range(60)}
    rows = [(c, i, r, t) for c, own in dialogues.items() for i, (r, t) in enumerate(own)]
    pick.shuffle(rows)
    found = build(spark.createDataFrame(rows, "conversation bigint, position bigint, role string, text string"),
                  spark.createDataFrame([(c,) for c in dialogues], "conversation bigint"))
    expected = plain_trie(dialogues)
    assert set(found) == expected and len(found) == len(expected)


def test_turns_are_numbered_in_order(spark):
    """Null and repeated numbers, repeated rows, null texts and a row without a conversation."""
    rows = [(1, 2, "user", "c"), (1, None, "user", None), (1, 2, "bot", "d"), (1, 2, "bot", "d"), (1, 0, None, "a"),
            (None, 0, "user", "x"), (2, 7, "", "")]
    numbered = prefix_trie.number_turns(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA))
    assert sorted(tuple(r) for r in numbered.collect()) == [
        (1, 0, "user", ""), (1, 1, "", "a"), (1, 2, "bot", "d"), (1, 3, "bot", "d"), (1, 4, "user", "c"), (2, 0, "", "")]
    assert set(build(numbered)) == plain_trie({1: [("user", ""), ("", "a"), ("bot", "d"), ("bot", "d"), ("user", "c")], 2: [("", "")]})


def test_no_conversations(spark):
    assert build(prefix_trie.number_turns(spark.createDataFrame([], SCHEMA))) == []
