"""Mixes sources of a corpus to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight; taking
the smallest keys first is a weighted random sample.  A source gives all its
documents as often as its target holds its size, and fills the rest in key
order.  The place where a source's rest is full is found by summing sizes per
key range first and looking at single rows in one range only, so no task sorts
a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlogflow.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3


def word_count(text: Column | str) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column | str, words: Column) -> Column:
    """Between 0.25 and 1: texts whose words are of usual length on average count most."""
    away = F.abs(F.length(text) / F.greatest(words, F.lit(1)) - 6)
    return F.coalesce(F.greatest(1 - away / 8, F.lit(0.25)), F.lit(0.25))


def sampling_rank(id_column: str, text: Column | str, weight: Column, seed: int = 0) -> Column:
    """The document's exponential key as a number from 0 to 1, smallest first; equal for equal id and text."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), id_column, text), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    return 1 - F.pow(uniform, 1 / weight)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, have the weights of
    :data:`SOURCE_WEIGHTS` in turn and share the sum of all sizes.  A target
    stops at :data:`MOST_EPOCHS` times the source's size and the excess goes to
    the others by weight: the sources that stop come first when ordered by this
    limit per weight, so running sums tell where sharing begins.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    weighted = sizes.withColumn("weight", F.get(weights, place % len(SOURCE_WEIGHTS)).cast("double"))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    limit = F.col("source_size") * MOST_EPOCHS
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        weighted.withColumn("limit", limit)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("turn", F.row_number().over(order))
        .withColumn("free", F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("turn"))).over(everything))
        .withColumn("stops", F.coalesce(F.col("turn") < F.col("free"), F.lit(True)))
        .withColumn("common", F.max(F.when(F.col("turn") == F.col("free"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("stops"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).cast("double"))
        .select(*sizes.columns, "target")
    )


def _draws(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> Column:
    words = word_count(text_column)
    return F.struct(
        F.col(source_column).alias("source"), words.alias("size"),
        sampling_rank(id_column, text_column, quality_weight(text_column, words), seed).alias("rank"),
    )


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0,
    mix_column: str = "mix",
) -> DataFrame:
    """The documents with a struct ``mix_column``: ``size``, ``source_size``, ``target`` and ``taken``.

    It replaces a column that already has this name.

    ``taken`` is how many words the mix takes from the document: its size times
    the full epochs of its source, and once more if it is among the first by
    sampling rank that fill the rest of the target; the last of these gives only
    as many words as are missing.  Reruns with one ``seed``
    agree.  A null text has size 0, null is a source of its own, rows equal in
    id and text are taken alike.
    """
    drawn = materialize(docs.select(_draws(docs, id_column, text_column, source_column, seed).alias("drawn")).select("drawn.*"))
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("ranges"))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(
        source_targets(sizes).withColumn("epochs", full).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    ranged = (
        drawn.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("range", F.floor(F.col("rank") * F.col("ranges"))).select("source", "range", "rank", "size", "rest")
    )
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    last = materialize(
        ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("inside"))
        .withColumn("before", F.sum("inside").over(running) - F.col("inside"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("inside") > F.col("rest")))
        .select(F.col("source").alias("of"), F.col("range").alias("at"), "before")
    )
    within = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    fits = F.col("filled") <= F.col("rest")
    reached = (
        ranged.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .withColumn("filled", F.col("before") + F.sum("size").over(within))
        .groupBy("source", "range", "before", "rest")
        .agg(F.min(F.when(~fits, F.col("rank"))).alias("last_rank"), F.max(F.when(fits, F.col("filled"))).alias("filled"))
        .select(F.col("source").alias("of"), "range", "last_rank", F.round(F.col("rest") - F.coalesce("filled", "before")).alias("part"))
    )
    plan = ["source_size", "target", "epochs", "ranges", "range", "last_rank", "part"]
    packed = materialize(
        targets.join(reached, F.col("source").eqNullSafe(F.col("of")), "left").select(F.col("source").alias("of"), F.struct(*plan).alias("plan"))
    )
    own = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != mix_column]).alias("doc"), _draws(docs, id_column, text_column, source_column, seed).alias("drawn"))
    at, rank = F.floor(F.col("drawn.rank") * F.col("plan.ranges")), F.col("drawn.rank")
    before_last = (at < F.col("plan.range")) | ((at == F.col("plan.range")) & (rank < F.col("plan.last_rank")))
    more = F.when(before_last, F.col("drawn.size")).when(rank == F.col("plan.last_rank"), F.col("plan.part")).otherwise(0)
    taken = F.col("drawn.size") * F.col("plan.epochs") + more
    mix = F.struct("drawn.size", "plan.source_size", "plan.target", taken.cast("long").alias("taken"))
    return own.join(packed, F.col("drawn.source").eqNullSafe(F.col("of"))).select("doc.*", mix.alias(mix_column))
