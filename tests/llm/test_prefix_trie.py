"""The trie of conversation prefixes, against one built turn by turn from made-up chats."""

import hashlib
import random

from quarterline.llm.prefix_trie import prefix_trie


def built(chats):
    """Every node of the trie, worked out from the conversations that hold it."""
    nodes = {}
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(conv)
    inside = {n: [m for m in nodes if m[:len(n)] == n] for n in nodes}
    leaf = {n: len(below) == 1 for n, below in inside.items()}
    saved = {n: (len(c) - 1) * len(n[-1][1].encode()) if n else 0 for n, c in nodes.items()}
    return {(min(convs), len(n), min(nodes[n[:-1]]) if n else None, len(convs), sum(len(m) == len(n) + 1 for m in inside[n]),
             sum(leaf[m] for m in inside[n]), sum(saved[m] for m in inside[n]),
             hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(n)).encode()).hexdigest())
            for n, convs in nodes.items()}


def made_up_chats():
    pick = random.Random(3)
    chats = {}
    for conv in pick.sample(range(-50, 20_000), 150):
        base = chats[pick.choice(list(chats))] if chats and pick.random() < 0.7 else ()
        own = tuple((pick.choice(["user", ""]), pick.choice(["", "ä", "yes", "no"])) for _ in range(pick.choice([0, 1, 3, 9, 30])))
        chats[conv] = base[:pick.randint(0, 60)] + own
    long = tuple(("user", str(k)) for k in range(70))
    return chats | {-1000: long, -1001: long + (("user", "more"),), -1002: long[:64]} | {k: long[:2] for k in range(30_000, 30_200)}


def test_trie_equals_one_built_turn_by_turn(spark):
    chats = made_up_chats()
    rows = [(c, None if k == 0 else k, r or None, t or None, "x") for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x", "x")], "conv_id bigint, turn int, role string, text string, node string")
    known = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    for band in (2, 5, 16):
        found = prefix_trie(turns, known, band).collect()
        assert {tuple(r) for r in found} == built(chats)
        assert len(found) == len(built(chats))


def test_trie_without_a_list_of_conversations(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a")], "conv_id int, turn int, role string, text string")
    found = {(r.depth, r.n_convs, r.saved_tokens) for r in prefix_trie(turns).collect()}
    assert found == {(0, 2, 1), (1, 2, 1), (2, 1, 0)}
    assert prefix_trie(turns.limit(0)).count() == 0
