"""Personal data in texts: direct identifiers, and the terms that give them away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Taking
them out is not enough where other words of the text point to the same person.
How strongly a term reveals an identifier is estimated from the corpus: the
mutual information of both, as a share of the identifier's own information.
Terms beyond a threshold are taken out as well wherever the identifier occurs.
Everything runs as column expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.staging import written

#: Patterns of the identifiers.  A search that failed at the start of a run of
#: letters or digits isn't repeated within it, so that long runs stay cheap.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:[.][0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"[+][0-9][\x20().0-9-]+[0-9]",
}
#: A number of at most 255.
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Parts the pieces of a text while it is searched; one that the text itself holds is stood in for.
MARK, STAND_IN = "\ue000", "\ue001"
#: What must occur in a text for a pattern to be worth trying.
HINTS = {"email": "@", "phone": "+"}
WORD = r"[\p{L}\p{N}]"
#: Pieces of a text handled together; an even number, as every second piece is a match.
PIECES = 512


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: match.rlike(f"^{PART}(?:[.]{PART}){{3}}$"),
        "card": lambda: F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": lambda: F.length(digits).between(9, 15),
    }[kind]()


def _pieces(text: Column, pattern: Column) -> Column:
    """The text cut at every match: every second piece is a match, the first is not."""
    marked = F.regexp_replace(F.translate(text, MARK, STAND_IN), pattern, F.lit(f"{MARK}$0{MARK}"))
    return F.split(marked, MARK, -1)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int,match:string>>")


def _spans(pieces: Column, valid) -> Column:
    """(start, end, match) of the valid matches, in characters.

    Spans are gathered block by block, so that a text with very many matches
    doesn't copy its whole list for each.
    """
    def state(at: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(False).alias("match"), _no_spans().alias("spans"))

    def step(so_far: Column, piece: Column) -> Column:
        end = so_far["at"] + F.length(piece)
        span = F.struct(so_far["at"].alias("start"), end.alias("end"), piece.alias("match"))
        return F.struct(end.alias("at"), (~so_far["match"]).alias("match"),
                        F.when(so_far["match"] & valid(piece), F.concat(so_far["spans"], F.array(span)))
                        .otherwise(so_far["spans"]).alias("spans"))

    def block(done: Column, part: Column) -> Column:
        return F.concat(done, F.array(F.aggregate(part, state(F.element_at(done, -1)["at"]), step)))

    def gathered(cut: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(cut), F.lit(PIECES)), lambda i: F.slice(cut, i, PIECES))
        return F.aggregate(blocks, F.array(state(F.lit(0))), block, lambda done: F.flatten(F.transform(done, lambda b: b["spans"])))

    # As the variable of a one-element loop the text is cut once, not again for each block.
    return F.transform(F.array(pieces), gathered)[0]


def identifier_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind of identifier in a text; none for a null text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    found = {}
    for kind, pattern in PATTERNS.items():
        hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
        found[kind] = F.when(hint, _spans(_pieces(text, F.lit(pattern)), lambda m, k=kind: _valid(k, m))).otherwise(_no_spans())
    return found


def _entities(spans: Column) -> Column:
    """Whom or what the identifiers of a text stand for: each one without its
    spelling (letter case, signs between digits), and the domain of each address."""
    def own(span: Column) -> Column:
        match = F.lower(span["match"])
        return F.when(match.rlike("@|^[0-9]+([.][0-9]+){3}$"), match).otherwise(F.regexp_replace(match, "[^0-9]", ""))

    domains = F.filter(F.transform(spans, lambda s: F.regexp_extract(F.lower(s["match"]), "@.*", 0)), lambda d: d != "")
    return F.array_distinct(F.concat(F.transform(spans, own), domains))


def _mentions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, entities, words, near_copy)`` of every row that holds an identifier.

    ``words`` are those of the whole text outside its identifiers.  Rows are
    taken for copies of one text if the three smallest hashes of their words,
    ``near_copy``, agree.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = (docs.select(F.col(id_col).alias("id"), text.alias("text")).where("text rlike '[0-9@]'")
             .withColumns(identifier_spans(F.col("text"))).select("id", "text", F.concat(*PATTERNS).alias("spans")).where("size(spans) > 0"))
    found = written(found, "personal-spans")
    # Short numbers stay words: a year or a house number can give a person away.
    identifiers = "|".join([PATTERNS["email"], PATTERNS["phone"], PATTERNS["ip"], r"[0-9](?:[\x20-]?[0-9]){12,}+"])
    others = F.regexp_replace("text", identifiers, " ")
    words = F.array_distinct(F.regexp_extract_all(F.lower(others), F.lit(f"{WORD}++"), F.lit(0)))
    return found.select("id", _entities(F.col("spans")).alias("entities"), words.alias("words")).withColumn(
        "near_copy", F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 3))


def revealing_terms(docs: DataFrame, mentions: DataFrame, text_col: str = "text", least_share: float = 0.8,
                    least_contexts: int = 3, certainty: float = 20.0) -> DataFrame:
    """``(entity, term)``: terms that give an identifier away.

    ``entity`` is an identifier without its spelling, or the domain of an
    address, for which the evidence of all its addresses counts together.  A
    term reveals it if log P(entity | term) / P(entity) is at least
    ``least_share`` of -log P(entity).  All frequencies count rows of ``docs``.
    Both must also stand together in ``least_contexts`` texts that aren't copies
    of each other, so that copies of a text prove nothing.  For a domain, which
    many people may share, so many texts must also be beyond chance: their
    number times the logarithm above is at least ``certainty``.
    """
    rows = docs.count()
    held = mentions.select("near_copy", F.explode("entities").alias("entity"))
    often = written(held.groupBy("entity").agg(F.count("*").alias("entity_rows"), F.count_distinct("near_copy").alias("texts"))
                    .where(F.col("texts") >= least_contexts)
                    .drop("texts"), "personal-often")
    pairs = written(mentions.select("near_copy", "words", F.explode("entities").alias("entity")).join(often, "entity")
                    .select("entity", "entity_rows", "near_copy", F.explode("words").alias("term"))
                    .groupBy("entity", "entity_rows", "term", "near_copy").agg(F.count("*").alias("n"))
                    .groupBy("entity", "entity_rows", "term").agg(F.count("*").alias("texts"), F.sum("n").alias("joint_rows"))
                    .where(F.col("texts") >= least_contexts), "personal-pairs")
    terms = written(pairs.select("term").distinct(), "personal-terms")
    corpus = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(f"{WORD}++"), F.lit(0)))
    term_rows = (docs.select(F.explode(corpus).alias("term")).join(terms, "term", "left_semi")
                 .groupBy("term").agg(F.count("*").alias("term_rows")))
    own = F.log(F.col("rows") / F.col("entity_rows"))
    shared = F.log(F.col("joint_rows") * F.col("rows") / F.col("entity_rows") / F.col("term_rows"))
    return (pairs.join(term_rows, "term").withColumn("rows", F.lit(rows))
            .where((own > 0) & (shared >= least_share * own))
            .where(~F.col("entity").startswith("@") | (F.col("texts") * shared >= certainty)).select("entity", "term"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with ``personal``: a struct of the spans of every kind,
    ``email``, ``ip``, ``card``, ``phone`` and ``term``.

    A span is (start, end, match) with the end exclusive, in characters of the
    whole text.  Spans of one kind don't overlap.  ``term`` holds the terms
    that reveal an identifier of the same text; ``limits`` say when, see
    ``revealing_terms``.  A null text has no spans.  Rows with a null id are searched for identifiers only; rows that share an id share
    their terms.  A column already called ``personal`` is replaced.
    """
    mentions = written(_mentions(docs, id_col, text_col), "personal-mentions")
    terms = written(revealing_terms(docs, mentions, text_col, **limits), "personal-revealing")
    named = written(mentions.where("id is not null").select("id", F.explode("entities").alias("entity"))
                    .join(terms, "entity").groupBy("id").agg(F.collect_set("term").alias("_terms"))
                    .withColumnRenamed("id", "_id"), "personal-named")
    quoted = F.transform("_terms", lambda t: F.concat(F.lit(r"\Q"), t, F.lit(r"\E")))
    pattern = F.concat(F.lit(f"(?iu)(?<!{WORD})(?:"), F.array_join(quoted, "|"), F.lit(f")(?!{WORD})"))
    text = F.col("_row")[text_col].cast("string")
    term_spans = F.when(F.col("_terms").isNotNull() & text.isNotNull(),
                        _spans(_pieces(text, pattern), lambda m: F.lit(True))).otherwise(_no_spans())
    held = docs.drop("personal").select(F.struct("*").alias("_row"))
    spans = F.struct(*[c.alias(k) for k, c in identifier_spans(F.col("_row")[text_col]).items()], term_spans.alias("term"))
    return held.join(named, F.col("_row")[id_col] == F.col("_id"), "left").select("_row.*", spans.alias("personal"))


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with every identifier and revealing term replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced together, under the kind of the first.
    All else in the text stays as it is; null texts stay null.
    """
    kinds = [*PATTERNS, "term"]
    found = find_personal_data(docs, id_col, text_col, **limits)

    def named(kind: str) -> Column:
        return F.transform(F.col("personal")[kind], lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind.upper()}>").alias("kind")))

    every = F.concat(*map(named, kinds))
    text = F.col(text_col).cast("string")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["text"], gap, span["kind"])).otherwise(done["text"]).alias("text"))

    cleaned = F.aggregate(F.array_sort(every), state, step,
                          lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    some = reduce(lambda a, b: a | b, [F.size(F.col("personal")[k]) > 0 for k in kinds])
    return found.withColumn(text_col, F.when(some, cleaned).otherwise(text)).select(*docs.columns)
