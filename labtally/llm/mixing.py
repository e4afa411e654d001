"""Mixing sources to target weights.

Every source gets a number of words to give.  Whole passes over the source
come first; the rest is a weighted sample without replacement (Efraimidis and
Spirakis, "Weighted random sampling with a reservoir", 2006): each document
draws an exponential key divided by its quality weight, and documents are taken
in the order of their keys until the words are reached.

The order is never computed in one place.  Keys fall into slices of equal
ratio; slices are summed first, and only rows within a slice are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.session import ensure_checkpoint_dir

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus, and the most that a source gives of each of its words.
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2.0
#: Slices for each factor e between keys: the fullest has about 1/2700 of a source's rows.
SLICES = 1000
#: The plan, about 100 bytes for each source, is sent to every task up to so many sources.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.01 to 1: the cubed share of letters, digits, white space and plain punctuation."""
    plain = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()-]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.01), F.pow(1 - plain, F.lit(3))), F.lit(0.01))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_EPOCHS
) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row for each source.

    The sources share ``total_share`` of all words by weight.  None gets more
    than ``most`` times its own; what that leaves goes to the others by weight.
    A null source is the last.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights) + 1)
    weighted = sizes.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * most)
    # The sources that reach their ceiling are those with the lowest ceiling for their weight.
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    filled = weighted.withColumn("level", level)
    # Below the first source that stays under its ceiling, all others get that source's level.
    settled = F.max(F.when(F.col("level") * F.col("weight") < F.col("ceiling"), F.col("level"))).over(everything)
    target = F.least(F.col("ceiling"), F.coalesce(settled, F.lit(float("inf"))) * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most: float = MOST_EPOCHS,
    quality: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (``copies`` times ``size``).

    ``copies`` is how often the mix holds the document.  The document in which a
    source reaches its target is taken if that brings the source nearer to it.

    ``quality`` is a weight above 0 (default: ``text_quality``); a null or lower
    one counts as 0.000001.  The same ids always draw the same keys.  Rows with
    equal ids, or without one, draw equal keys and are ordered by size.  A null
    text has no words: it is in every whole pass and taken with its
    neighbours in the sample.  Null sources are one source.  Columns of
    ``docs`` with the names above are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    weight = F.greatest(F.coalesce(quality if quality is not None else text_quality(F.col("text")), F.lit(1e-6)), F.lit(1e-6))
    uniform = (F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    keyed = docs.withColumn("size", word_count(F.col("text"))).withColumn("_key", -F.log(uniform) / weight)
    keyed = keyed.withColumn("_slice", F.floor(F.log("_key") * SLICES))

    keys = keyed.select("source", "_slice", "_key", "size").checkpoint()
    slices = keys.groupBy("source", "_slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, total_share, most)
    plan = targets.select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("_passes"),
    ).withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    # The slice in which each source reaches what is left of its target, and the last key taken there.
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        slices.withColumn("_before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .join(plan, same_source)
        .where(F.col("_before") + F.col("slice_size") > F.col("_rest"))
        .groupBy("_source").agg(F.min("_slice").alias("_last_slice"), F.min("_before").alias("_before"), F.first("_rest").alias("_rest"))
    )
    in_order = Window.partitionBy("_source").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        keys.join(reached, same_source & (F.col("_slice") == F.col("_last_slice")))
        .withColumn("_middle", F.col("_before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)) + F.col("size") / 2)
        .groupBy("_source").agg(
            F.first("_last_slice").alias("_last_slice"), F.max(F.when(F.col("_middle") <= F.col("_rest"), F.col("_key"))).alias("_last_key")
        )
    )
    plan = plan.join(cuts.withColumnRenamed("_source", "_cut_source"), F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
    plan = plan.drop("_cut_source").checkpoint()
    # The documents stay where they are unless there are very many sources.
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    sampled = (F.col("_slice") < F.col("_last_slice")) | ((F.col("_slice") == F.col("_last_slice")) & (F.col("_key") <= F.col("_last_key")))
    return (
        keyed.join(plan, same_source)
        .withColumn("copies", (F.col("_passes") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*docs.columns, "size", "source_size", "target", "copies", "taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as the mix holds it, numbered from 1 in ``copy``."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select(*[c for c in docs.columns if c != "copy"], F.explode(F.expr("sequence(1, copies)")).alias("copy"))


def document_mix(spark, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
