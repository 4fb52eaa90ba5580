"""Mix documents so that sources reach target weights, by nested hash thresholds.

Every document has a fixed 48-bit hash.  A source that needs a part of its words takes the
documents whose hash lies below a threshold.  The threshold comes from histograms: words are
summed by source and hash bucket, the bucket where the running sum passes the budget is
found, and only that bucket is cut finer, until it holds one hash value.  Documents are
filtered by the threshold and never sorted, and the same input always gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollsight.llm.tables import small_side, written
from rollsight.llm.words import WORD_PATTERN

HASH_BITS, BUCKET_BITS = 48, 12


def text_size(text: Column) -> Column:
    """Words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with the columns the mix works on; a null source is a source of its own."""
    return docs.withColumns({
        "mix_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "mix_size": text_size(F.col("text")),
        "mix_spot": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS),
    })


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source: ``share`` of all words, split by weight.

    Sources in code-point order (null last) take ``weights`` in turn.  No target exceeds
    ``most`` times its source; what that frees goes to the others by weight.  With sources
    ordered by the level at which they fill up, the common level is the highest that any
    prefix of full sources leaves for the rest.  One row per source.
    """
    every = Window.partitionBy(F.lit(0))
    named = every.orderBy(F.col("mix_source") == "", "mix_source")
    filled = every.orderBy(F.col("room") / F.col("weight"), "mix_source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filled), F.lit(0.0))
    totals = (
        sizes.groupBy("mix_source").agg(F.sum("mix_size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")))
        .withColumn("room", F.col("source_size") * F.lit(float(most)))
    )
    level = (F.sum("source_size").over(every) * share - before("room")) / (F.sum("weight").over(every) - before("weight"))
    return (
        totals.withColumn("level", level)
        .withColumn("target", F.least("room", F.max("level").over(every) * F.col("weight")))
        .select("mix_source", "source_size", "target")
    )


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes over its documents, and the hash below which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select("mix_source", F.lit(0).cast("long").alias("low"), (F.col("target") - whole * F.col("source_size")).alias("rest"))
    hinted = small_side(targets) is not targets
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        span = 1 << (shift + BUCKET_BITS)
        running = Window.partitionBy("mix_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        state = (
            sizes.join(F.broadcast(state) if hinted else state, "mix_source")
            .where((F.col("mix_spot") >= F.col("low")) & (F.col("mix_spot") < F.col("low") + span))
            .groupBy("mix_source", "low", "rest", F.shiftright(F.col("mix_spot") - F.col("low"), shift).alias("bucket"))
            .agg(F.sum("mix_size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
            .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
            .select("mix_source", (F.col("low") + F.shiftleft("bucket", shift)).alias("low"), (F.col("rest") - F.col("before")).alias("rest"), "words")
        )
    last = F.when(F.col("rest") * 2 >= F.col("words"), F.col("low") + 1).otherwise(F.col("low"))
    return targets.join(state.select("mix_source", last.alias("below")), "mix_source", "left").withColumn("whole", whole.cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (``size * copies``).

    ``docs`` has ``doc_id``, ``text`` and ``source``, each possibly null; result columns that are already
    there are replaced.  Rows equal in ``doc_id`` and ``text`` share one hash and are taken
    together.  A source whose target is below half of its smallest piece takes nothing.
    """
    kept = docs.drop("size", "source_size", "target", "copies", "taken")
    sizes = written(_keyed(docs).select("mix_source", "mix_size", "mix_spot"), "mix-sizes")
    targets = written(source_targets(sizes, weights, share, most), "mix-targets")
    plan = written(_thresholds(sizes, targets), "mix-thresholds")
    copies = F.col("whole") + F.when(F.col("mix_spot") < F.col("below"), 1).otherwise(0)
    return (
        _keyed(kept).join(small_side(plan), "mix_source")
        .withColumn("copies", copies)
        .withColumn("taken", F.col("mix_size") * F.col("copies"))
        .select(*kept.columns, F.col("mix_size").alias("size"), "source_size", "target", "copies", "taken")
    )
