"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size says how often each of its words should
appear.  The whole part of that ratio is certain: every document is copied so
often.  For the rest, documents are ranked by their random odds divided by
their inclusion odds (Rosén, 1997) and taken in that order until the source's
remaining words are reached.  Longer documents have more context to learn from,
so they are likelier to be taken: the inclusion probability grows with the number
of binary digits of the length.  They are drawn first and the shorter ones fill
what they leave, so totals come close to the targets.

Only the documents around a source's cut-off are ever ranked one by one; the
others are settled by sums over ranges of the ranking value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.tables import read_table, written

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
VALUE_BITS, RANGE_BITS = 40, 10
"""Ranking values are integers of so many bits; their first bits name the range in which words are summed."""
SHORT_SHARE = 0.25
"""Share of a source's words, from its shortest documents on, that is drawn last."""


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line ends; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words each source should contribute, from rows of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the words of all of them.  No target exceeds ``most`` times its source; what
    it cannot take goes to the others by weight.  The windows run over one row
    for each source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    weighted = weighted.withColumn("_most", F.lit(float(most)) * F.col("source_size")).withColumn("_all", F.sum("source_size").over(Window.partitionBy()))
    return fill_by_weight(weighted, [], "source").select("source", "source_size", F.col("_filled").alias("target"))


def fill_by_weight(rows: DataFrame, group: list[str], tie: str) -> DataFrame:
    """Share out ``_all`` of each group by ``_weight``, with no row above its ``_most``, as ``_filled``.

    Rows fill up to a common level, which is the highest that any number of full
    rows leaves to the rest.
    """
    filling = Window.partitionBy(*group).orderBy(F.col("_most") / F.col("_weight"), F.col(tie).asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("_all") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    levels = rows.withColumn("_level", left / F.sum("_weight").over(onward))
    level = F.max("_level").over(Window.partitionBy(*group))
    return levels.withColumn("_filled", F.least(F.col("_most"), level * F.col("_weight")))


def cut_off(drawn: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the last ranking value to take, ``cut``, and the words taken up to it, ``taken``.

    ``drawn`` has source, value and size, ``budgets`` one row of source and
    budget for each source.  The words taken come as near to the budget as
    whole documents in ranking order allow.
    """
    shift = VALUE_BITS - RANGE_BITS
    ranges = drawn.groupBy("source", F.shiftright("value", shift).alias("range")).agg(F.sum("size").alias("words"))
    end = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    sums = ranges.withColumn("end", end).alias("r").join(budgets.alias("b"), F.expr("r.source <=> b.source"))
    edges = sums.where("end > budget AND end - words <= budget").selectExpr("r.source", "range", "end - words AS before", "budget")
    inside = drawn.alias("d").join(edges.alias("e"), F.expr(f"d.source <=> e.source AND shiftright(d.value, {shift}) = e.range"))
    steps = inside.groupBy("d.source", "value", "before", "budget").agg(F.sum("size").alias("words"))
    taken = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("value"))
    steps = steps.select("source", "budget", F.col("value").alias("cut"), taken.alias("taken"))
    nothing = edges.selectExpr("source", "budget", f"shiftleft(range, {shift}) - 1 AS cut", "before AS taken")
    nearest = steps.union(nothing).groupBy("source").agg(F.min_by(F.struct("cut", "taken"), F.struct(F.abs(F.col("taken") - F.col("budget")), "cut")).alias("at"))
    totals = drawn.groupBy("source").agg(F.sum("size").alias("words"))
    found = totals.alias("t").join(nearest.alias("n"), F.expr("t.source <=> n.source"), "left")
    everything = F.struct(F.lit(1 << VALUE_BITS).alias("cut"), F.col("words").alias("taken"))
    return found.select("t.source", F.coalesce("at", everything).alias("at")).select("source", "at.cut", "at.taken")


def inclusion_odds(known: DataFrame) -> DataFrame:
    """Per source and size class the inclusion probability ``p``, from documents with their source's ``part``.

    ``part`` is the share of the source's words to draw.  The expected words of
    all classes add up to it, and ``p`` is in proportion to the class number
    unless that would be above 1.  Also returns the class's ``words`` and those
    ``expected``; there are a few dozen rows for each source.
    """
    classes = known.groupBy("source", "source_size", "part", "class").agg(F.sum("size").alias("words")).where("words > 0")
    weighted = classes.selectExpr("*", "CAST(class * words AS double) AS _weight", "CAST(words AS double) AS _most", "part * source_size AS _all")
    shared = fill_by_weight(weighted, ["source"], "class")
    return shared.selectExpr("source", "source_size", "class", "words", "_filled AS expected", "least(_filled / words, 1D) AS p")


def with_ranking_value(known: DataFrame, odds: DataFrame, seed: int) -> DataFrame:
    """Documents with the value by which they are drawn: random odds over inclusion odds, as an integer."""
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    joined = known.alias("d").join(odds.alias("o"), F.expr("d.source <=> o.source AND d.class = o.class"))
    value = F.expr("u * (1 - p) / (u * (1 - p) + (1 - u) * p)") * float((1 << VALUE_BITS) - 1)
    return joined.select("d.*", "p", "short", random.alias("u")).withColumn("value", F.floor(value)).drop("u", "p")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes: whole copies of it, ``most`` at the highest.

    Returns doc_id, size, source_size, target (its source's) and taken.  A
    document's draw depends on its id and ``seed`` alone, so reruns agree and
    rows with the same id are taken alike.  Null texts have no words; null is a
    source like the others.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.greatest("source_size", F.lit(1))).otherwise(0.0)
    joined = sizes.alias("d").join(written(targets, "source-targets").alias("t"), F.expr("d.source <=> t.source"))
    known = joined.select(
        "doc_id", "d.source", "size", "source_size", "target", F.floor(ratio).alias("copies"), (ratio - F.floor(ratio)).alias("part"), F.length(F.bin("size")).alias("class")
    )

    # The smallest classes that hold enough words are short.
    smaller = Window.partitionBy("source").orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    short = F.coalesce(F.sum("words").over(smaller), F.lit(0)) < SHORT_SHARE * F.col("source_size")
    odds = written(inclusion_odds(known).withColumn("short", short), "inclusion-odds")
    strata = odds.groupBy("source").agg(F.sum("expected").alias("budget"), F.sum(F.when(F.col("short"), 0.0).otherwise(F.col("expected"))).alias("long_budget"))
    ranked = with_ranking_value(known.where("size > 0"), odds, seed)

    long_cut = written(cut_off(ranked.where("NOT short"), strata.selectExpr("source", "long_budget AS budget")), "mix-long")
    left = strata.alias("s").join(long_cut.alias("l"), F.expr("s.source <=> l.source"), "left")
    left = left.selectExpr("s.source", "greatest(budget - coalesce(taken, 0), 0D) AS budget")
    short_cut = cut_off(ranked.where("short"), left)
    cuts = written(short_cut.withColumn("short", F.lit(True)).union(long_cut.withColumn("short", F.lit(False))), "mix-cuts")

    decided = ranked.alias("r").join(cuts.alias("c"), F.expr("r.source <=> c.source AND r.short = c.short"))
    copies = F.col("copies") + (F.col("value") <= F.col("cut")).cast("long")
    taken = decided.select("doc_id", "size", "source_size", "target", (F.col("size") * F.least(copies, F.lit(most))).alias("taken"))
    return taken.union(known.where("size = 0").selectExpr("doc_id", "size", "source_size", "target", "0L AS taken"))


def mixed_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words each gives to a mix that weighs its sources 1, 2 and 3 in turn."""
    return mix(read_table(spark, data_dir, "documents"))


def mixed_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is copied, left out where it isn't.

    Documents without words add nothing to a mix and are left out.
    """
    taken = mix(docs, weights, most, seed).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("_copies")).distinct()
    copied = docs.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return copied.select(*docs.columns)
