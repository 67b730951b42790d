"""Mix sources to target sizes by entropy balancing.

Of all ways to repeat documents so that each source reaches its target number of words, the rates
closest to "every document once" (in relative entropy) are exponential tilts: a document of s words
is taken min(most, exp(lambda * s)) times, with one lambda for each source. The lambdas solve a
convex problem whose gradient and curvature are sums over documents. Since documents of equal source
and size have equal rates, Newton's steps run on a table of (source, size) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
SPREAD = 256
KEY = ["source", "no_source"]


def word_count(text: Column) -> Column:
    """The number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Add `target` to one row per source with its `source_size`.

    The sources, by code point and null last, take the weights in turn and divide `share` times all
    words among them; none gets more than `most` times its own size, and the others share the rest.
    """
    ordered = Window.orderBy("no_source", "source")
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(ordered) - 1) % len(weights)]
    full = (F.col("source_size") * most).cast("double")
    t = totals.withColumn("weight", turn).withColumn("full", full).withColumn("ratio", full / F.col("weight"))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "no_source", "source")
    before = F.coalesce(F.sum("full").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    # if the sources below this one are full, the others get this much for each unit of weight
    level = (F.sum("source_size").over(everything) * share - before) / rest
    t = t.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return t.withColumn("target", F.least("full", F.col("weight") * F.col("level"))).drop("weight", "full", "ratio", "level")


def _balanced(sizes: DataFrame, sources: DataFrame, most: int, scratch: Scratch, steps: int = 60) -> DataFrame:
    """Each source's `tilt` per word, found by Newton's method kept inside a shrinking bracket."""
    log_most = F.log(F.lit(float(most)))
    state = sources.where("source_size > 0 and target > 0").select(
        *KEY, "target", "source_size",
        F.when(F.col("target") >= F.col("source_size"), 0.0).otherwise(F.log(F.col("target") / F.col("source_size")) / F.col("least")).alias("low"),
        F.when(F.col("target") <= F.col("source_size"), 0.0).otherwise(log_most / F.col("least")).alias("high"),
    )
    # a source that is wanted in full takes every document as often as allowed
    full = F.col("target") >= F.col("source_size") * most * (1 - 1e-12)
    state = scratch.save(state.withColumn("tilt", F.when(full, F.col("high")).otherwise(0.0)).withColumn("gap", F.lit(1.0)))
    for _ in range(steps):
        rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))
        words = F.col("n") * F.col("size") * rate
        sums = sizes.join(state.select(*KEY, "tilt"), KEY).groupBy(*KEY).agg(
            F.sum(words).alias("f"), F.sum(F.when(rate < most, words * F.col("size")).otherwise(0.0)).alias("slope")
        )
        over = F.col("f") - F.col("target")
        moved = state.drop("gap").join(sums, KEY).withColumns(
            {"gap": F.abs(over) / F.col("target"), "low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")),
             "high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))}
        )
        newton = F.col("tilt") - F.try_divide(over, F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(F.col("gap") < 1e-9, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        before, state = state, scratch.save(moved.withColumn("tilt", step).drop("f", "slope"))
        scratch.drop(before)
        if state.where("gap >= 1e-6").isEmpty():
            break
    return state.select(*KEY, "tilt")


def _whole_copies(groups: DataFrame, most: int, scratch: Scratch) -> DataFrame:
    """Round the copies of each (source, size) group so that each source's words come near its target.

    Copies are added up from small documents to large ones, and each group gets the difference of the rounded
    sums. So documents of about the same size are taken as often as their rates say, however few share a size.
    What is missing or too much then is a few documents' words, which are filled or removed from large documents
    to small ones until none fits. If more than half the smallest document is missing then, the small documents may
    be used up where a large one is needed: one document too many is taken, and the excess is removed
    in the same way. This goes on, adding and removing in turn, as long as it brings the sum closer.
    """
    source = Window.partitionBy(*KEY)
    larger = source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
    off, sign = F.abs("missing"), F.signum("missing").cast("bigint")
    # copies that can be added, or removed if there are too many words
    room = F.when(F.col("size") == 0, 0).when(F.col("missing") > 0, most * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
    fits = (room > 0) & (F.col("size") <= off)

    def fill(g: DataFrame, each: Column = room) -> DataFrame:
        """Add or remove what fits, `each` copies of a group at most; at least halves what a fitting document leaves open."""
        g = g.withColumn("room", F.when(fits, each).otherwise(0))
        before = F.coalesce(F.sum(F.col("room") * F.col("size")).over(larger), F.lit(0))
        more = F.floor((off - before) / F.greatest("size", F.lit(1)))
        g = g.withColumn("copies", F.col("copies") + sign * F.greatest(F.lit(0), F.least("room", more)))
        return g.withColumn("missing", missing)

    def fill_up(g: DataFrame) -> DataFrame:
        while True:
            g = scratch.save(fill(fill(fill(g))))
            if g.where(fits).isEmpty():
                return g

    so_far = F.round(F.sum(F.col("n") * F.col("rate")).over(source.orderBy("size"))).cast("bigint")
    g = groups.withColumn("so_far", so_far).withColumn("copies", F.col("so_far") - F.lag("so_far", 1, 0).over(source.orderBy("size")))
    g = g.drop("so_far").withColumn("missing", missing)
    # one copy for each group first, which stays closest to the rates
    g = fill_up(fill(g, F.least(room, F.lit(1)))).withColumn("best", F.col("copies")).withColumn("best_off", F.lit(float("inf")))
    least = F.min(F.when(F.col("size") > 0, F.col("size"))).over(source)
    while True:
        closer = off < F.col("best_off")
        g = g.withColumns(
            {"best": F.when(closer, F.col("copies")).otherwise(F.col("best")), "best_off": F.least(off, "best_off"), "open": closer & (off > least / 2)}
        )
        g = scratch.save(g)
        if g.where("open").isEmpty():
            return g.select(*KEY, "size", "n", F.col("best").alias("copies"))
        next_size = F.min(F.when(room > 0, F.col("size"))).over(source)
        one = F.when(F.col("open") & (F.col("size") == next_size), sign).otherwise(0)
        g = fill_up(g.withColumn("copies", F.when(F.col("open"), F.col("copies") + one).otherwise(F.col("best"))).withColumn("missing", missing))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns for every row: id, size (its words), source_size, target (both of its source, in words),
    copies and taken (copies times size). Copies are whole, `most` at the most; a source's taken
    words differ from its target by about its smallest documents. The same table gives the same mix.

    - A null text has 0 words and is never taken. Null is a source of its own, the last one.
    - Rows with equal or null ids each get a row. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    source = F.col(source_column)
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(source, F.lit("")).alias("source"), source.isNull().alias("no_source"),
        word_count(F.col(text_column)).alias("size"),
    )
    rows = scratch.save(rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD))))
    parts = rows.groupBy(*KEY, "size", "part").agg(F.count("*").alias("m"))
    sizes = scratch.save(rows.groupBy(*KEY, "size").agg(F.count("*").alias("n")))
    totals = sizes.groupBy(*KEY).agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least")
    )
    sources = scratch.save(source_targets(totals, weights, share, most))
    tilts = _balanced(sizes.where("size > 0"), sources, most, scratch)
    rate = F.least(F.lit(float(most)), F.exp(F.coalesce("tilt", F.lit(0.0)) * F.col("size")))
    rate = F.when(F.col("target") > 0, rate).otherwise(0.0)
    groups = sizes.join(sources.select(*KEY, "target"), KEY).join(tilts, KEY, "left").withColumn("rate", rate)
    groups = _whole_copies(groups, most, scratch)

    # a group's copies go round its documents in a fixed order; the order is built from many parts
    order = Window.partitionBy(*KEY, "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("m").over(order), F.lit(0))).join(groups, [*KEY, "size"])
    parts = parts.select(*KEY, "size", "part", "before", "n", "copies")
    place = F.row_number().over(Window.partitionBy(*KEY, "size", "part").orderBy(F.xxhash64("id"), "id"))
    out = rows.withColumn("place", place).join(parts, [*KEY, "size", "part"])
    copies = F.expr("copies div n") + (F.col("before") + F.col("place") <= F.col("copies") % F.col("n")).cast("int")
    out = out.withColumn("times", F.when(F.col("size") > 0, copies).otherwise(0).cast("int"))
    return out.join(sources.drop("least"), KEY).select(
        F.col("id").alias(id_column), "size", "source_size", "target", F.col("times").alias("copies"), (F.col("times") * F.col("size")).alias("taken")
    )
