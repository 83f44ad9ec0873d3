"""Periodic runs against a brute-force search, on word sequences made up for the tests."""

import random

from keyledger.llm.periodic_runs import find_runs, runs_of


def brute_force(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            stretch = words[start:start + size]
            if end > start and size >= max(least, 2 * period) and \
                    not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, size, period))
            start = max(end, start + 1)
    return sorted(found)


def repeating(rng, size, stock):
    words = [f"w{rng.randrange(stock)}" for _ in range(size)]
    if size and rng.random() < 0.7:
        start = rng.randrange(size)
        period = rng.randrange(1, 30)
        words = [w if i < start or i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        words = repeating(rng, rng.randrange(70), rng.choice([1, 2, 3, 8]))
        assert runs_of(words, 2) == brute_force(words, 2)


def test_runs_of_whole_texts(spark):
    rng = random.Random(6)
    texts = {i: repeating(rng, rng.randrange(300), rng.choice([2, 20, 500])) for i in range(300)}
    rows = [(i, " ".join(words), "x") for i, words in texts.items()]
    got = {r.doc_id: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert len(got) == 300 and sum(len(r.runs) for r in got.values()) > 100
    for i, words in texts.items():
        runs = brute_force(words, 12)
        dropped = {k for start, size, period in runs for k in range(start + period, start + size)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "é é " * 20), (4, "é é " * 20), (None, "a"), (5, "a b\x0b\r" * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()))
    same = (4, 20, [(0, 20, 1)], "é é")
    assert got == [(0, 1, [], "a"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), same, same, (5, 120_000, [(0, 120_000, 2)], "a b")]
    assert find_runs(docs.limit(0)).count() == 0
