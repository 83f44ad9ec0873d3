"""Vector searches and URL rules against brute-force versions, on rows made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from keyledger.llm.neighbours import index_vectors, nearest_neighbours
from keyledger.llm.topk_search import top_k, whole_weights
from keyledger.llm.url_rules import judge_urls

BAD = [(9001, None), (9002, [1.0, None]), (9003, [float("nan"), 1.0]), (9004, [float("inf")] * 24), (None, [1.0] * 24)]


def vectors(spark, n=1500, dims=24):
    x = np.random.default_rng(1).standard_normal((n, dims)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + BAD
    return x.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def expected(scores, query, k):
    others = np.array([i for i in range(len(scores)) if i != query])
    return others[np.lexsort((others, -scores[others]))][:k].tolist()


def ranked(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_top_k_is_exact(spark):
    x, table = vectors(spark)
    got = ranked(top_k(table.withColumn("weights", whole_weights(F.col("embedding"), 4)), F.col("vec_id") % 50 == 0, 5).collect())
    w = np.floor(x * 4)
    assert got == {q: expected(w @ w[q], q, 5) for q in range(0, 1500, 50)}


def test_neighbours_reach_the_recall(spark):
    x, table = vectors(spark)
    got = ranked(nearest_neighbours(index_vectors(table), F.col("id") % 20 == 0, 20).collect())
    hits = [len(set(got[q]) & set(expected(x @ x[q], q, 20))) for q in range(0, 1500, 20)]
    assert len(got) == 75 and sum(hits) >= 0.97 * 20 * 75


def test_few_or_no_vectors(spark):
    _, table = vectors(spark, 3)
    assert len(nearest_neighbours(index_vectors(table), F.col("id") == 0, 20).collect()) == 2
    none = table.limit(0)
    assert nearest_neighbours(index_vectors(none), F.col("id") == 0, 20).count() == 0
    assert top_k(none, F.lit(True), 5, weights_col="embedding").count() == 0


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("b.org", "/", "block"),
                                   ("b.org", "/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://WWW.A.org/xyz?q": ("www.a.org", "/xyz", "a.org/x", "block"), "http://a.org/y": ("a.org", "/y", "org/", "allow"),
            "https://xa.org/x": ("xa.org", "/x", "org/", "allow"), "http://b.org/": ("b.org", "/", "b.org/", "block"),
            "http://b.org": ("b.org", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in [*urls, *urls]], "url string, rule string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in got)
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(got)


def test_rules_equal_a_plain_search(spark):
    """Random URLs over few labels and path signs, so that rules of every length meet, and one host of very many labels."""
    rng = random.Random(5)
    host = lambda most: ".".join(rng.choice(["a", "b", "com"]) for _ in range(rng.randint(1, most)))
    path = lambda most: "".join(rng.choice("/xy") for _ in range(rng.randint(0, most)))
    rules = {(host(3), "/" + path(2)): rng.choice(["allow", "block"]) for _ in range(25)}
    urls = [f"https://{host(5)}/{path(4)}?q" for _ in range(300)] + ["https://" + "b." * 20_000 + "a.com/x", "https://", None]
    frame = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), frame, default="none").collect()
    assert len(got) == len(urls)
    for r in got:
        fits = [(len(h) + len(p), len(h), h + p, v) for (h, p), v in rules.items()
                if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "none")), r.url
