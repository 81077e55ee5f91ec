"""Mix sources to target shares by Pareto order sampling.

Each source gets a target number of words. A target of 2.3 times the source's
size means that every document is taken twice and a sample worth 0.3 of the
source once more. The sample ranks documents by random odds divided by
inclusion odds (Pareto order sampling) and takes them in that order until their
words fill what is left of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import WORD_PATTERN, written

# Documents per ranking bin; running totals are taken over bins first and over
# single documents only inside the bin in which a source's target is reached.
BIN_DOCUMENTS = 1000


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def random_unit(id_column: Column, seed: int) -> Column:
    """A repeatable random number in (0, 1) for each id."""
    bits = F.xxhash64(F.lit(seed), id_column).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def pareto_rank(unit: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds; low ranks are taken first."""
    return (unit / (1 - unit)) / (inclusion / (1 - inclusion))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   max_copies: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, NULL last, weigh ``weights``, repeating. They
    share the words of all sources by weight; a source never gets more than
    ``max_copies`` times its size, and the excess goes to the others by weight.
    With the sources sorted by how soon they reach that limit, the limited ones
    are a prefix, so running totals give the final share without iterating.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_copies)
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Words per unit of weight if exactly the sources before this one are limited.
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    shared = limited.withColumn("share", share)
    fits = F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))
    # The first source that keeps its share sets the share of all that follow.
    return (shared.withColumn("share", F.first(fits, ignorenulls=True).over(
                fill.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("target", F.coalesce(F.col("share") * F.col("weight"), F.col("limit")).cast("double"))
            .drop("weight", "limit", "share"))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: float = 3.0,
                seed: int = 17) -> DataFrame:
    """One row per source saying which documents the mix takes and how often.

    ``sized`` has ``doc_id``, ``source`` and ``size``. The result has
    ``source_size``, ``target``, the certain ``copies`` of every document, the
    highest Pareto rank (``cut``) that is taken once more, and the one document
    (``closing_id``) whose size best closes the gap that the cut leaves.
    """
    sources = written(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")),
        weights, max_copies), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = (sources.withColumn("copies", F.floor(ratio).cast("int"))
               .withColumn("inclusion", ratio - F.floor(ratio))
               .withColumn("rest", F.col("target") - F.floor(ratio) * F.col("source_size"))
               .withColumn("bins", F.ceil(F.col("documents") / BIN_DOCUMENTS)))
    ranked = _with_plan(sized, sources, "inclusion", "rest", "bins", "copies").where("inclusion > 0")
    # Within a source the rank rises with the random number, so equal steps of
    # that number are bins in rank order.
    unit = random_unit(F.col("doc_id"), seed)
    ranked = (ranked.withColumn("rank", pareto_rank(unit, F.col("inclusion")))
              .withColumn("bin", F.floor(unit * F.col("bins"))))

    by_bin = Window.partitionBy("source").orderBy("bin")
    bins = (ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"),
                                                F.min("rank").alias("lowest"))
            .withColumn("reached", F.sum("words").over(by_bin)))
    edge = (bins.where("reached > rest").groupBy("source")
            .agg(F.min_by(F.struct("bin", F.expr("reached - words").alias("before"), "lowest"), "bin").alias("edge"))
            .select(F.col("source").alias("edge_source"), "edge.*").withColumnRenamed("bin", "edge_bin"))
    inside = ranked.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("bin") == F.col("edge_bin")))
    # Repeated rows share a rank, and the default frame takes or leaves them together.
    running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    cuts = (inside.withColumn("running", running).groupBy("source")
            .agg(F.max(F.when(F.col("running") <= F.col("rest"), F.col("rank"))).alias("last"),
                 F.max(F.when(F.col("running") <= F.col("rest"), F.col("running"))).alias("filled"),
                 F.first("before").alias("before"), F.first("lowest").alias("lowest"), F.first("rest").alias("rest"))
            # With nothing taken from the edge bin, everything below its lowest rank is.
            .select("source", F.coalesce("last", F.col("lowest") * (1 - 1e-12)).alias("cut"),
                    (F.col("rest") - F.coalesce("filled", "before")).alias("gap")))
    cuts = written(cuts, "mix-cuts")
    left = (_with_plan(ranked.select("doc_id", "source", "size", "rank"), cuts, "cut", "gap")
            .where("rank > cut and size > 0 and size < 2 * gap")
            .groupBy("source").agg(F.min_by("doc_id", F.struct(F.abs(F.col("size") - F.col("gap")), "rank"))
                                   .alias("closing_id")))
    plan = _with_plan(_with_plan(sources, cuts, "cut"), left, "closing_id")
    return written(plan.select("source", "source_size", "target", "copies", "inclusion", "cut", "closing_id"),
                   "mix-plan")


def copies_taken(id_column: Column, seed: int = 17) -> Column:
    """How often the mix takes a document, given the columns of its source's plan."""
    rank = pareto_rank(random_unit(id_column, seed), F.col("inclusion"))
    once_more = (F.col("inclusion") > 0) & (F.coalesce(rank <= F.col("cut"), F.lit(False))
                                            | F.coalesce(id_column == F.col("closing_id"), F.lit(False)))
    return F.col("copies") + once_more.cast("int")


def _with_plan(df: DataFrame, plan: DataFrame, *columns: str) -> DataFrame:
    """Left join per-source columns; NULL is a source like any other."""
    side = plan.select(F.col("source").alias("plan_source"), *columns)
    return df.join(side, F.col("source").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: float = 3.0,
                  seed: int = 17) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (words taken, repeats counted). A NULL or empty
    text has size 0 and adds nothing; documents without a source form a source
    of their own; repeated rows are taken together; an empty table gives an
    empty result. The same rows give the same mix on every run.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = mixing_plan(sized, weights, max_copies, seed)
    mixed = _with_plan(sized, plan, "source_size", "target", "copies", "inclusion", "cut", "closing_id")
    return (mixed.withColumn("copies", copies_taken(F.col("doc_id"), seed))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeat_mixed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: float = 3.0,
                 seed: int = 17) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it.

    A document without words, such as a NULL or empty one, is kept once; repeated rows are taken
    together; an empty table gives an empty result.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = mixing_plan(sized, weights, max_copies, seed)
    side = F.struct("copies", "inclusion", "cut", "closing_id")
    columns = [F.col(f"doc.`{c}`") for c in docs.columns]
    joined = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
              .join(plan.select(F.col("source").alias("plan_source"), side.alias("plan")),
                    F.col("doc.source").eqNullSafe(F.col("plan_source")), "left")
              .select("doc", "plan.*"))
    taken = F.when(~F.coalesce("doc.text", F.lit("")).rlike(WORD_PATTERN), F.lit(1)).otherwise(
        copies_taken(F.col("doc.doc_id"), seed))
    return joined.withColumn("copy", F.explode(F.array_repeat(F.lit(1), taken.cast("int")))).select(*columns)
