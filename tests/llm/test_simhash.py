"""SimHash fingerprints and components against brute-force versions, on rows made up for the tests."""

import random

import numpy as np
import xxhash

from keyledger.llm.simhash import GrayIndex, gray_rank, near_fingerprints, simhash_components


def fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def clustered(rng, size):
    codes = rng.integers(0, 2**63, max(1, size // 6), dtype=np.uint64)[rng.integers(0, max(1, size // 6), size)]
    for _ in range(4):
        some = rng.random(size) < 0.6
        codes[some] ^= np.uint64(1) << rng.integers(0, 64, some.sum()).astype(np.uint64)
    return np.unique(codes)


def components(codes):
    """Smallest code that each is linked to by chains of at most three differing bits."""
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3
    root = codes.copy()
    while True:
        least = np.where(near, root[None, :], codes.max()).min(axis=1)
        if (least == root).all():
            return root
        root = least


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(1024, dtype=np.uint64)
    assert (np.bitwise_count(np.diff(codes[np.argsort(gray_rank(codes))].astype(np.int64))) == 1).all()


def test_index_finds_every_pair_once():
    rng = np.random.default_rng(1)
    for size in (1, 8, 9, 65, 700):
        codes = clustered(rng, size)
        index = GrayIndex(codes, rng.integers(0, 3, len(codes)))
        first, second = index.pairs(np.arange(len(codes)), 3)
        near = np.bitwise_count(index.codes[:, None] ^ index.codes[None, :]) <= 3
        near &= index.group[:, None] == index.group[None, :]
        assert sorted(zip(first, second)) == list(zip(*np.nonzero(np.triu(near, 1))))


def test_groups_parted_several_times_lose_no_link(spark):
    codes = clustered(np.random.default_rng(2), 900) & np.uint64(0xFFFFFFFF000FFFFF)
    codes = np.unique(codes)
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    place = {int(c): i for i, c in enumerate(codes.view(np.int64))}
    root = np.arange(len(codes))
    for r in near_fingerprints(table, group=20).collect():
        a, b = root[place[r.code]], root[place[r.near]]
        root[root == max(a, b)] = min(a, b)
    expected = components(codes)
    assert (codes[root] == expected).all() and len(set(expected.tolist())) < len(codes)


def test_components_equal_brute_force(spark):
    rng, rows = random.Random(3), [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one\ttwo"), (4, "ONE two"), (5, "É é")]
    for group in range(40):
        base = [f"w{rng.randrange(3000)}" for _ in range(200)]
        for _ in range(5):
            copy = list(base)
            copy[rng.randrange(200)] = "edited"
            rows.append((10 + len(rows) * 3, " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in [*rows, (None, "one two")]], "doc_id long, text string, id int")
    got = simhash_components(docs).collect()
    marks = {text: fingerprint(text) for _, text in rows}
    codes = np.unique(np.array(list(marks.values()), np.uint64))
    root = dict(zip(codes.tolist(), components(codes).tolist()))
    least = {}
    for i, text in rows:
        least[root[marks[text]]] = min(i, least.get(root[marks[text]], i))
    expected = [(i, marks[t], least[root[marks[t]]]) for i, t in rows] + [(None, marks["One two"], 3)]
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=repr) == sorted(expected, key=repr)
    assert len(least) < 200
    assert simhash_components(docs.limit(0)).count() == 0
