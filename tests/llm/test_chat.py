import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from tablehop.llm import chat


def cheapest_by_trial(labels):
    best = math.inf
    for roles in itertools.product(chat.ROLES[1:], repeat=len(labels)):
        best = min(best, sum(chat.MOVES[la][a, b][0] for la, a, b in zip(labels, ("start", *roles), roles)))
    return best


def price_of(path, labels, start="start"):
    roles = [start, *(r for r, _ in path)]
    return sum(chat.MOVES[la][a, b][0] for la, a, b in zip(labels, roles, roles[1:]))


def test_repairs_are_the_cheapest():
    for n in range(1, 6):
        for labels in itertools.product(("system", "user", "assistant", ""), repeat=n):
            assert price_of(chat.repair(list(labels)), labels) == cheapest_by_trial(labels)


def turns_of(text):
    """Role and content of every turn of a rendered chat."""
    parts = [p.split("\n", 1) for p in text.split("<|im_start|>")[1:]]
    assert all(body.endswith("<|im_end|>\n") for _, body in parts)
    return [(role, body[:-len("<|im_end|>\n")]) for role, body in parts]


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_rendered_chats_are_legal_whole_and_cheapest(spark, partitions):
    # made-up turns in random order; chat 7 is long enough to span several tasks
    rng = np.random.default_rng(3)
    roles = ["user", "assistant", "system", "USER", "tool", None]
    chats = {c: [(t, roles[int(rng.choice(6, p=[.4, .35, .1, .05, .05, .05]))], f"text {c}-{t}") for t in range(1500 if c == 7 else int(rng.integers(1, 9)))]
             for c in range(20)}
    rows = [(c, t, r, x, 1) for c, turns in chats.items() for t, r, x in turns]
    rows = [rows[i] for i in rng.permutation(len(rows))]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = chat.render_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")).collect()
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    by_chat = defaultdict(list)
    for r in sorted(got, key=lambda r: r["part"]):
        by_chat[r["conv_id"]].append(r)
    assert len(got) == len(rows)
    for c, turns in chats.items():
        found = by_chat[c]
        assert [(r["turn"], r["role"]) for r in found] == [(t, r) for t, r, _ in turns]
        rendered = turns_of("".join(r["rendered"] for r in found))
        before = "start"
        for role, _ in rendered:
            assert role in chat.NEXT[before]
            before = role
        assert "\n".join(x for _, x in rendered if x) == "\n".join(x for _, _, x in turns)
        labels = [chat._label(r) for _, r, _ in turns]
        want = min(chat.prices(labels)[0])
        assert price_of([(r["new_role"], None) for r in found], labels) == want


def test_odd_rows(spark):
    kind = "conv_id long, turn long, role string, text string"
    assert chat.render_chats(spark.createDataFrame([], kind)).collect() == []
    rows = [(None, None, None, None), (None, 1, "user", "a"), (3, 1, "user", "b"), (3, 1, "user", "b")]
    got = chat.render_chats(spark.createDataFrame(rows, kind)).collect()
    whole = "".join(r["rendered"] for r in sorted(got, key=lambda r: r["part"]) if r["conv_id"] == 3)
    assert len(got) == 4 and whole == "<|im_start|>user\nb\nb<|im_end|>\n"
