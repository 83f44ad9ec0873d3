"""Mixing sources to target sizes by Pareto order sampling.

Each document has an expected number of copies.  Its whole copies are certain.
For the rest, documents are ranked by random odds divided by the odds of their
inclusion, and the mix takes them in that order until the source's target is
reached, so its size is fixed while documents keep unequal chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.staging import written

#: Ranks are searched in parts of parts; one of the last holds next to no documents.
PARTS, LEVELS = 256, 3


def capped_targets(sources: DataFrame, budget: float, cap: Column) -> DataFrame:
    """``sources`` with ``target``: ``budget`` shared by ``weight``, at most ``cap`` each.

    What a cap leaves over is shared among the others by weight, again and
    again, until none is above its cap.  Sources of weight 0 get nothing.
    """
    rows = sources.withColumn("_cap", cap.cast("double"))
    rate, fixed = 0.0, -1
    while True:
        full = F.col("weight") * rate > F.col("_cap") if fixed >= 0 else F.lit(False)
        capped, used, left = rows.agg(
            F.count_if(full), F.sum(F.when(full, F.col("_cap")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight").cast("double")))).first()
        if capped == fixed or not left:
            break
        rate, fixed = max(0.0, budget - (used or 0.0)) / left, capped
    return rows.withColumn("target", F.least("_cap", F.col("weight") * rate) if left else F.col("_cap")).drop("_cap")


def random_draw(seed: int, *columns: str) -> Column:
    """A number between 0 and 1 that depends on the seed and the columns alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _order(expected: Column, draw: Column) -> Column:
    """Pareto rank, moved to the range from 0 to 1; null if no further copy is due."""
    chance = expected - F.floor(expected)
    odds = draw / (1 - draw) * (1 - chance) / chance
    return F.when(chance > 0, odds / (1 + odds))


def mix_plan(sized: DataFrame, targets: DataFrame, max_copies: int = 2) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``rate`` and ``cut``.

    ``sized`` has ``source``, ``size``, ``draw`` and ``priority`` (1 for equal
    chances; a document of priority 2 gets twice the copies of one of 1, up to
    ``max_copies``).  ``targets`` has ``source``, ``source_size``, ``target``.
    ``cut`` is the last rank the mix takes.  To find it, the ranks are cut into
    ``PARTS``, and so is, ``LEVELS`` times, the part in which a source reaches
    its target.  No task puts a whole source in order.
    """
    means = sized.groupBy("source").agg((F.sum(F.col("size") * F.col("priority")) / F.sum("size")).alias("_mean"))
    rates = written(
        targets.join(means.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "source_size", "target",
                F.when(F.col("source_size") * F.col("_mean") > 0,
                       F.col("target") / F.col("source_size") / F.col("_mean")).otherwise(0.0).alias("rate")), "mix-rates")
    known = rates.select(F.col("source").alias("_source"), "target", "rate")
    expected = F.least(F.lit(float(max_copies)), F.col("rate") * F.col("priority"))
    ranked = (sized.join(known, F.col("source").eqNullSafe(F.col("_source")))
              .select("source", "size", "target", F.floor(expected).alias("whole"),
                      _order(expected, F.col("draw")).alias("order")))
    source = Window.partitionBy("source")
    at = (ranked.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("whole"))).alias("left"))
          .select(F.col("source").alias("_source"), F.lit(0).cast("long").alias("part"),
                  F.lit(0).cast("long").alias("before"), "left"))

    def reached(level: int) -> DataFrame:
        """Documents whose rank lies in the part found so far for their source."""
        within = F.floor(F.col("order") * float(PARTS ** level)) == F.col("part")
        return ranked.join(at, F.col("source").eqNullSafe(F.col("_source")) & within)

    for level in range(1, LEVELS + 1):
        finer = F.floor(F.col("order") * float(PARTS ** level)).alias("part")
        parts = reached(level - 1).groupBy("source", "before", "left", finer).agg(F.sum("size").alias("size"))
        parts = parts.withColumn("before", F.col("before") + F.sum("size").over(source.orderBy("part")) - F.col("size"))
        found = parts.where("before <= left").groupBy("source").agg(F.max_by(F.struct("part", "before", "left"), "part").alias("at"))
        at = written(found.select(F.col("source").alias("_source"), "at.*"), "mix-parts")
    equal = reached(LEVELS).groupBy("source", "part", "before", "left", "order").agg(F.sum("size").alias("size"))
    last = (equal.withColumn("sum", F.col("before") + F.sum("size").over(source.orderBy("order")) - F.col("size") / 2)
            .groupBy("source", "part").agg(F.max(F.when(F.col("sum") <= F.col("left"), F.col("order"))).alias("cut")))
    cuts = last.select(F.col("source").alias("_source"), F.coalesce("cut", F.col("part") / float(PARTS ** LEVELS)).alias("cut"))
    return (rates.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("cut", F.coalesce("cut", F.lit(-1.0))))


def copies_in_mix(plan: DataFrame, docs: DataFrame, source: Column, draw: Column, priority: Column,
                  max_copies: int = 2) -> DataFrame:
    """``docs`` with ``mix``: a struct of ``source_size``, ``target`` and ``copies``."""
    expected = F.least(F.lit(float(max_copies)), F.col("_plan.rate") * priority)
    copies = F.floor(expected) + F.coalesce(_order(expected, draw) <= F.col("_plan.cut"), F.lit(False)).cast("long")
    plan = plan.select(F.struct("source", "source_size", "target", "rate", "cut").alias("_plan"))
    return (docs.join(plan, source.eqNullSafe(F.col("_plan.source")))
            .withColumn("mix", F.struct("_plan.source_size", "_plan.target", copies.alias("copies"))).drop("_plan"))


WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_copies: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 5,
                priority: Column | None = None) -> DataFrame:
    """``docs`` with ``mix``: ``size`` in words, the source's ``source_size`` and
    ``target``, and the ``copies`` of the document that the mix holds (maybe 0).

    The mix has ``share`` times the words of ``docs``.  Sources, in the order
    of their names with null last, have the given weights in turn; no source
    exceeds ``max_copies`` times its size, and no document that many copies.
    The words taken from a source come within half a document of its target.
    A null text has size 0.  Rows equal in id and text are drawn together.
    The same rows and ``seed`` give the same mix.  A column already called
    ``mix`` is replaced.
    """
    docs = docs.drop("mix")
    priority = F.lit(1.0) if priority is None else F.greatest(F.coalesce(priority.cast("double"), F.lit(0.0)), F.lit(0.0))
    draw = random_draw(seed, id_col, text_col)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(docs.select(F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw"),
                                priority.alias("priority")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = written(totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)), "mix-sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    plan = written(mix_plan(sized, capped_targets(sources, budget, F.col("source_size") * max_copies), max_copies), "mix-plan")
    mixed = copies_in_mix(plan, docs, docs[source_col], draw, priority, max_copies)
    return mixed.withColumn("mix", F.struct(size.alias("size"), "mix.source_size", "mix.target", "mix.copies"))
