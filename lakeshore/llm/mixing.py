"""Mix document sources to target weights by Pareto order sampling.

Each source gets a target number of words.  The target divided by the source's
size is the expected number of copies of each of its documents: the whole part
is certain, and the rest is the document's chance of one more copy.  Documents
are ranked by the odds of a random number divided by the odds of that chance,
and the first ones of each source get the extra copy until its target is
reached.  A last document that fits the remaining gap best closes it.

The random numbers are hashes of a document's id and text, so a rerun takes the
same documents.  No source is sorted as a whole: sums over a fixed number of
rank ranges find where its target falls, and only that range is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import saved
from lakeshore.sources import read_table

#: Ranges of ranks that are summed for each source.
RANGES = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources in
    code point order, NULL last, take the ``weights`` in turn and share ``share``
    times the total size.  No target exceeds ``most`` times its source's size;
    what is cut off goes to the others by weight.  Returns ``source``,
    ``source_size`` and ``target``.
    """
    # One row per source: the windows see sums, not documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # Sources reach their caps in the order of cap by weight.  The level is the
    # first at which the sources not yet at their caps use up what is left.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    leveled = weighted.withColumn("place", F.row_number().over(filling)).withColumn(
        "level", left / F.sum("weight").over(after)
    )
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct("place", "level"))
    level = F.min(fits).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return leveled.select("source", "source_size", target.alias("target"))


def _extra_chance() -> Column:
    copies = F.col("target") / F.col("source_size")
    return F.when(F.col("source_size") > 0, copies - F.floor(copies)).otherwise(0.0)


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    Returns every row and column of ``documents`` with ``mix``, a struct of
    ``size`` (words), ``source_size``, ``target`` (of the source) and ``copies``; an
    existing column ``mix`` is replaced.
    NULL texts have no words.  Documents without words are never taken.  Rows
    that repeat an id and its text are taken or left together.
    """
    random = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_column}`"), F.col(f"`{text_column}`")), F.lit((1 << 53) - 1))
    chance = (random + 0.5) / float(1 << 53)
    measured = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "mix")).alias("row"),
        F.col(f"`{source_column}`").alias("source"),
        word_count(F.col(f"`{text_column}`")).alias("size"),
        (chance / (1 - chance)).alias("odds"),
    )
    sizes = saved(measured.select("source", "size", "odds"), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).withColumn("extra", _extra_chance())
    # The wanted extra words of a source, beyond its whole copies.
    targets = saved(targets.withColumn("wanted", F.col("extra") * F.col("source_size")), "targets")

    def with_targets(df: DataFrame) -> DataFrame:
        own = targets.withColumnRenamed("source", "of")
        return df.join(own, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    rank = F.col("odds") / (F.col("extra") / (1 - F.col("extra")))
    ranked = with_targets(sizes.where("size > 0")).where("extra > 0").withColumn("rank", rank)
    ranked = ranked.withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES))
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranked.groupBy("source", "range", "wanted").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
    last = saved(ranges.where("before <= wanted and before + words > wanted").select("source", "range", "before"), "last-ranges")
    on = F.col("source").eqNullSafe(F.col("own")) & (F.col("range") == F.col("last"))
    within = ranked.join(last.select(F.col("source").alias("own"), F.col("range").alias("last"), "before"), on)
    # Rows of equal rank are copies of one row and stay together.
    in_rank = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = within.withColumn("reached", F.col("before") + F.sum("size").over(in_rank)).withColumn(
        "fits", F.col("reached") <= F.col("wanted")
    )
    cut = reached.groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("rank"))).alias("inside"),
        F.min("rank").alias("first"),
        F.max(F.when(F.col("fits"), F.col("reached"))).alias("full"),
        F.first("before").alias("before"),
        F.first("wanted").alias("wanted"),
    )
    cut = saved(
        cut.select(
            F.col("source").alias("own"),
            F.coalesce("inside", F.col("first") * (1 - 1e-15)).alias("cut"),
            (F.col("wanted") - F.coalesce("full", "before")).alias("gap"),
        ),
        "cuts",
    )
    outside = ranked.join(cut, F.col("source").eqNullSafe(F.col("own"))).where("rank > cut")
    closing = outside.groupBy("own").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "rank", "gap")).alias("best"))
    closing = closing.where("best.off < best.gap").select(F.col("own").alias("closes"), F.col("best.rank").alias("closing"))
    cuts = saved(
        cut.join(closing, F.col("own").eqNullSafe(F.col("closes")), "left").select("own", "cut", "closing"), "mix-cuts"
    )
    decided = with_targets(measured).join(cuts, F.col("source").eqNullSafe(F.col("own")), "left")
    taken = (rank <= F.coalesce("cut", F.lit(float("inf")))) | F.coalesce(rank == F.col("closing"), F.lit(False))
    copies = F.floor(F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0))) + F.when(
        (F.col("extra") > 0) & taken, 1
    ).otherwise(0)
    mix = F.struct(
        "size", "source_size", "target", F.when(F.col("size") > 0, copies).otherwise(0).cast("long").alias("copies")
    )
    return decided.select("row.*", mix.alias("mix"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, without ``mix``."""
    return (
        mixed.where("mix.copies > 0")
        .withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
        .drop("mix")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all ``documents`` takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "source",
    )
