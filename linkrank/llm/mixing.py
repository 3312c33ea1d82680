"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a target number of words. Whole epochs of a source are taken first;
the rest of its target is a sample of its documents. Every document draws an
exponential key divided by its quality weight (Efraimidis and Spirakis, 2006), and
documents are taken in key order until the running total of words reaches the budget.

The running totals go over narrow rows and are distributed, so one source may hold
any share of the documents. What is left is one row per source: its epochs and the
last key taken, which every document then compares with its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.ordering import join_per_key, running_totals
from linkrank.sources.files import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Relative weights dealt to the sources in name order, over and over.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Share of letters and white space in a text, squared: texts made of marks and
    digits come late. At least 0.01, also for null and empty texts."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")) / F.length(text)
    return F.greatest(F.when(F.length(text) > 0, plain * plain), F.lit(0.01))


def _sampling_key(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
    return -F.log((bits + F.lit(0.5)) * F.lit(2.0**-53)) / quality_weight(F.col("text"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of sources (``source, source_size``), which share the total of all sizes
    by weight. No target exceeds ``MAX_EPOCHS`` times its source; what it would get
    beyond that goes to the others by weight."""
    named = running_totals(
        sizes,
        [F.col("source").isNull(), F.col("source")],
        {"_before": F.col("source_size"), "_rank": F.lit(1)},
    ).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("_rank") % len(SOURCE_WEIGHTS) + 1).cast("int"))
    )
    cap = F.col("source_size") * MAX_EPOCHS
    filled = running_totals(
        named, [cap / F.col("_weight"), F.col("_rank")], {"_capped": cap, "_weights": F.col("_weight")}
    ).checkpoint()
    total, weights = filled.agg(F.sum("source_size"), F.sum("_weight")).first()
    # Were exactly the sources before this one capped, the others would get this many
    # words per unit of weight. The true level is the greatest of these values.
    level = (F.lit(float(total or 0)) - F.col("_capped")) / (F.lit(float(weights or 1)) - F.col("_weights"))
    highest = filled.agg(F.max(level)).first()[0] or 0.0
    target = F.least(cap.cast("double"), F.col("_weight") * F.lit(highest))
    return filled.select("source", "source_size", "_before", target.alias("target"))


def with_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies``: how often the mix takes each row.

    Columns of these names in ``docs`` are replaced. A null source is a source of its own
    and comes last; rows that repeat id and text are taken alike.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    keyed = docs.withColumns({"size": word_count(F.col("text")), "_key": _sampling_key(seed)})
    # Two passes over the totals and the order: read the texts once for both.
    narrow = keyed.select("source", "doc_id", "size", "_key").checkpoint()
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes).checkpoint()
    epochs = F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9))
    ).otherwise(0)
    targets = targets.withColumn("_epochs", epochs).withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))

    ordered = running_totals(
        narrow, [F.col("source").isNull(), F.col("source"), F.col("_key"), F.col("doc_id")], {"_at": F.col("size")}
    )
    left = F.col("target") - F.col("_epochs") * F.col("source_size")
    middle = F.col("_at") - F.col("_before") + F.col("size") / 2
    last = (
        join_per_key(ordered, targets, same)
        .where((F.col("size") > 0) & (middle < left))
        .groupBy(F.col("source").alias("_of"))
        .agg(F.max("_key").alias("_last"))
    )
    plan = targets.join(last, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of", "_before").checkpoint()
    return (
        join_per_key(keyed, plan, same)
        .withColumn("copies", F.col("_epochs") + F.coalesce((F.col("_key") <= F.col("_last")).cast("long"), F.lit(0)))
        .drop("_source", "_key", "_last", "_epochs")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table: words taken of every document."""
    return with_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` as mixed: a document taken twice is there twice, one not taken is not. All
    columns keep their values, whatever their names. Null and empty texts have no words and
    are there as often as their source is taken whole."""
    repeated = F.explode(F.expr("sequence(1, copies)")).alias("_copy")
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("_doc"))
    return with_copies(rows).where("copies > 0").select("_doc", repeated).select("_doc.*")
