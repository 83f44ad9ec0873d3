"""Text operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.llm import bpe, mixing, personal_data, quality, toxicity
from keyledger.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from keyledger.llm.token_counts import token_counts

ODD = [(None, None), (1, None), (2, ""), (3, "  \n "), (4, "one two"), (4, "one two"), (5, "x" * 50_000)]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def frame(spark, rows):
    """Documents with further columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "s", 1, 2) for i, t in rows],
                                 "doc_id long, text string, source string, id int, size int")


def words(rng, n, stock=4000):
    return [f"w{rng.randrange(stock)}" for _ in range(n)]


def ngrams(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(3), []
    for group in range(12):
        base = words(rng, 120)
        for _ in range(5):
            copy = list(base)
            for at in rng.sample(range(120), rng.randrange(0, 5)):
                copy[at] = "edited"
            rows.append((len(rows) * 3, " ".join(copy)))
    got = {r.doc_id: r for r in near_duplicate_classes(frame(spark, rows)).collect()}
    sets = {i: ngrams(t) for i, t in rows}
    first = {}
    for i, s in sets.items():
        first.setdefault(frozenset(s), i)
    texts = {i: set(s) for s, i in first.items()}
    for i, s in sets.items():
        own = first[frozenset(s)]
        near = {j for j, t in texts.items() if j != own and len(s & t) >= 0.8 * len(s | t)}
        assert (got[i].copy_of, got[i].n_links) == (own, len(near))
        assert all(got[j].class_id == got[i].class_id for j in near)


def test_large_group_of_near_copies_is_one_class(spark):
    base = words(random.Random(4), 200)
    rows = [(i, " ".join([*base[:100], f"only{i}", *base[100:]])) for i in range(600)]
    got = near_duplicate_classes(frame(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 599)}


def test_near_duplicates_of_odd_rows(spark):
    got = sorted(map(tuple, near_duplicate_classes(frame(spark, ODD)).collect()), key=repr)
    assert len(got) == len(ODD) and (None, None, None, None) in got
    assert {r[1] for r in got if r[0] in (1, 2)} == {1}
    kept = without_near_duplicates(frame(spark, ODD))
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == [1, 3, 4, 5, None]
    assert near_duplicate_classes(frame(spark, [])).count() == 0


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    texts = [t for _, t in ODD] + ["aaaaaaa  b\r\n\n c<|endoftext|> 12½ don't", "日本語 テスト 🤗", "\x1c \x85 é"]
    texts += [" ".join(map(chr, range(a, a + 50))) for a in range(0, 0x3000, 50)]
    rows = bpe.decode_ids(bpe.encode_texts(frame(spark, list(enumerate(texts))), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_section_counts_add_up(spark, vocabulary):
    rows = [(1, "a title\n\nsome text, é 🤗\nlast"), (2, None), (3, "\n\n\n\n")]
    docs = frame(spark, rows)
    total = {r.doc_id: len(r.token_ids) for r in bpe.encode_texts(docs, vocabulary).collect()}
    got = token_counts(docs, vocabulary).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("end").alias("end"))
    assert {r.doc_id: (r.n, r.end) for r in got.collect()} == {i: (total[i], len(t or "")) for i, t in rows}
    spans = docs.withColumn("parts", F.expr("array(named_struct('start', 0L, 'end', 3L))"))
    assert {r.section for r in token_counts(spans, vocabulary, sections_col="parts").where("doc_id = 1").collect()} == {-1, 0}


def test_encoder_forgets_old_chunks(vocabulary):
    codec = bpe.BytePairCodec(vocabulary)
    codec.encode([" ".join(map(str, range(250_000)))])
    ids, bounds = codec.encode(["one two"])
    assert len(codec.chunks) == 2 and codec.decode(ids) == "one two" and bounds[-1] == len(ids)


def test_quality_learns_rules_and_keeps_clean_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, 60)) if i % 3 else " ".join(w + "%%%" for w in words(rng, 60))) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, quality int")
    got = quality.quality_scores(frame(spark, rows), labels, F.lit(True)).where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got)
    assert quality.good_texts(frame(spark, rows), labels).count() == 200
    odd = quality.quality_scores(frame(spark, ODD), labels.limit(0), F.lit(True)).collect()
    assert [r.score for r in odd] == [0.5] * len(ODD)


def test_nearest_examples_equal_brute_force():
    import pandas as pd
    rng = np.random.default_rng(6)
    terms = [np.sort(rng.choice(30, rng.integers(0, 5), replace=False)) for _ in range(700)]
    examples = pd.DataFrame({"id": range(700), "label": rng.integers(0, 2, 700), "terms": terms,
                             "counts": [np.ones(len(t), int) for t in terms]})
    idf = rng.uniform(1, 5, 30)
    index = toxicity.ExampleIndex.build(examples, np.arange(30), idf)
    dense = np.zeros((700, 30))
    for i, t in enumerate(terms):
        if len(t):
            dense[i, t] = toxicity.unit_vector(t, np.ones(len(t)), idf)
    asked = [i for i in range(50) if len(terms[i])]
    found = index.nearest([(terms[i], dense[i, terms[i]]) for i in asked], 9)
    for i, (places, cosines) in zip(asked, found):
        every = dense @ dense[i]
        assert np.allclose(cosines, -np.sort(-every)[:9])
        assert np.allclose(every[index.ids[places]], cosines)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, 40) + (["nasty"] if i % 4 == 0 else []))) for i in range(400)] + [(1000, None), (None, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(frame(spark, rows), labels, F.lit(True)).collect()
    assert len(got) == len(rows)
    assert all((r.score >= 0.5) == (r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 4 == 0) for r in got)
    assert toxicity.toxicity_scores(frame(spark, ODD), labels.limit(0), F.lit(True)).count() == len(ODD)


def test_toxicity_with_few_examples_of_each_telling_word(spark):
    rng, telling = random.Random(11), ["nasty", "vile", "awful"]
    rows = [(i, " ".join(words(rng, 40) + ([telling[i // 8 % 3]] * 2 if i % 8 == 0 else []))) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(90)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(frame(spark, rows), labels, F.lit(True)).where("doc_id >= 90").collect()
    toxic = [r for r in got if r.doc_id % 8 == 0]
    assert min(r.score for r in toxic) > max(r.score for r in got if r.doc_id % 8)
    assert all(set(r.matched) & set(telling) and r.examples for r in toxic)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9999, None, "a")], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).select("source", "doc_id", "mix.*").toPandas()
    assert got["copies"].between(0, 2).all() and len(got) == 3001
    for _, part in got.groupby("source", dropna=False):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= 60
        assert part["target"].iloc[0] <= 2 * part["source_size"].iloc[0]
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "mix.copies").toPandas()
    assert dict(zip(got["doc_id"], got["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    assert mixing.mix_sources(frame(spark, [])).count() == 0
    assert mixing.mix_sources(frame(spark, ODD)).count() == len(ODD)


#: Invented addresses and numbers; the card number is a well-known test number.
PERSONAL = "ann@mail.example.com 10.0.0.255 999.1.1.1 4111 1111 1111 1111 +1 (555) 010-9999 🤗 b@c.de_x@y.zz 1.2.3.4.5"


def test_identifier_spans_equal_a_plain_search(spark):
    rows = frame(spark, [(1, PERSONAL), (2, None), (3, "4" * 30_000), (4, "a" * 30_000)])
    got = {r.doc_id: r.personal for r in personal_data.find_personal_data(rows).collect()}
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", PERSONAL)]
    assert [(s.start, s.end) for s in got[1].email] == emails
    assert [s.match for s in got[1].ip] == ["10.0.0.255", "1.2.3.4"]
    assert [s.match for s in got[1].phone] == ["+1 (555) 010-9999"]
    assert all(not spans for i in (2, 3, 4) for spans in got[i])
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(rows).collect()}
    assert "<EMAIL>" in clean[1] and "ann@" not in clean[1] and clean[2] is None and len(clean[3]) == 30_000


def test_terms_that_reveal_an_identifier_go_too(spark):
    rng = random.Random(9)
    rows = [(i, " ".join([*words(rng, 12), "stargazer ann@mail.example.com", *words(rng, 12)])) for i in range(6)]
    rows += [(i, " ".join(words(rng, 25))) for i in range(10, 300)]
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(frame(spark, rows)).collect()}
    assert all("<TERM> <EMAIL>" in clean[i] and "stargazer" not in clean[i] for i in range(6))
    assert all(clean[i] == t for i, t in rows if i >= 10)


def test_copies_do_not_hide_revealing_terms(spark):
    """The address is made up for the test."""
    rng = random.Random(10)
    texts = [" ".join([*words(rng, 12), "stargazer ann@mail.example.com", *words(rng, 12)]) for _ in range(3)]
    rows = [(i, texts[i % 3]) for i in range(60)] + [(i, " ".join(words(rng, 25))) for i in range(100, 1000)]
    found = personal_data.find_personal_data(frame(spark, rows)).where("doc_id < 60").collect()
    assert all("stargazer" in [s.match for s in r.personal.term] for r in found)


def test_terms_that_reveal_a_mail_domain(spark):
    """Every address occurs once; short names count, and a column ``_id`` stays. All of it is made up for the test."""
    rng = random.Random(12)
    rows = [(i, " ".join([*words(rng, 12), f"Bo p{i}@small-firm.example", *words(rng, 12)])) for i in range(8)]
    rows += [(i, " ".join([*words(rng, 12), f"q{i}@mail.example", *words(rng, 12)])) for i in range(100, 900)]
    docs = frame(spark, rows).withColumn("_id", F.lit(1))
    found = personal_data.find_personal_data(docs)
    assert found.columns == [*docs.columns, "personal"]
    assert {r.doc_id: [s.match for s in r.personal.term] for r in found.collect()} == {i: ["Bo"] if i < 100 else [] for i, _ in rows}


def test_text_of_very_many_addresses(spark):
    """The addresses are made up for the test."""
    text = " ".join(f"user{i}@mail.example.com" for i in range(20_000))
    started = time.monotonic()
    found = personal_data.find_personal_data(frame(spark, [(1, text)])).select(F.expr("personal.email")).first()[0]
    assert [text[s.start:s.end] for s in found[-3:]] == [f"user{i}@mail.example.com" for i in range(19_997, 20_000)]
    assert len(found) == 20_000 and time.monotonic() - started < 120
