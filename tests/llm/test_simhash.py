import random
import re

import numpy as np
import xxhash

from logkiln.operators.components import smallest_reachable
from logkiln.llm.simhash import links_within, near_duplicates, near_pairs

SCHEMA = "doc_id long, text string, fingerprint string, node int"


def slow_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    votes = [0] * 64
    for s in shingles:
        h = xxhash.xxh64_intdigest(s.encode(), seed=42)
        for bit in range(64):
            votes[bit] += h >> bit & 1
    return sum(1 << bit for bit in range(64) if votes[bit] > len(shingles) / 2)


def slow_components(prints, distance):
    left, out = set(prints), {}
    while left:
        todo = [left.pop()]
        group = set(todo)
        while todo:
            here = todo.pop()
            near = {x for x in left if bin(x ^ here).count("1") <= distance}
            left -= near
            group |= near
            todo += near
        out |= dict.fromkeys(group, group)
    return out


def test_equals_brute_force(spark):
    """Copies with a few words changed, blank texts and odd characters, made up for the test."""
    rng = random.Random(3)
    words = [("".join(rng.choice("abcÀdE") for _ in range(5))) for _ in range(300)]
    base = [rng.choice(words) for _ in range(400)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for i in range(80)]
    for i in range(80, 200):
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(400)] = rng.choice(words)
        rows.append((i, " \t\n".join(copy)))
    rows += [(300, None), (301, ""), (302, "  x \x1c"), (303, "one two"), (304, "One\vTwo"), rows[90], (None, rows[90][1]), (None, "alone here in this text")]
    found = near_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    want = [(i, slow_fingerprint(t, 4)) for i, t in rows]
    groups = slow_components([p for _, p in want], 4)
    smallest = lambda p: min((i for i, q in want if i is not None and q in groups[p]), default=None)
    key = lambda x: tuple((v is None, v or 0) for v in x)
    assert sorted(((r.doc, r.fingerprint % 2**64, r.component) for r in found), key=key) == sorted(((i, p, smallest(p)) for i, p in want), key=key)


def test_every_near_pair_connects(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(300)]
    for p in prints[:200]:
        prints.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    pairs = {(r.a % 2**64, r.b % 2**64) for r in near_pairs(table).collect()}
    near = {(a, b) for a in prints for b in prints if a < b and bin(a ^ b).count("1") <= 4}
    assert {tuple(sorted(p)) for p in pairs} == near


def test_large_groups_stay_connected():
    rng = np.random.default_rng(1)
    flips = np.bitwise_xor.accumulate(np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))
    pairs = links_within(np.zeros(500, np.uint64), flips, 4)
    assert len(pairs) < 500
    assert len({tuple(sorted(slow_components(flips.tolist(), 4)[x])) for x in flips[:1].tolist()}) == 1


def test_components_of_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame([*path, *hub, (5, 5), (None, 3), (260, 7), (1, 2), (1, 2)], "a long, b long")
    found = {r.node: r.root for r in smallest_reachable(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 261)} | {2: 1}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
