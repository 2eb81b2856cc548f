"""Mix documents of several sources to target weights by repeating documents.

Words are summed per source. Each source's target gives its repetition rate, and
every document is taken ``floor(rate)`` times, plus one more copy with a
probability equal to the fraction. The draws are seeded by hashes of ``doc_id``, so a
rerun takes the same copies however the data are partitioned. Among documents of a
source and of like size the draws are spread evenly (systematic sampling): each still
has that probability, but a source stays closer to its target than with independent
draws, even if it has few documents.

Null and blank texts count no words and null sources form a source of their own.
Repeated rows are drawn separately. One row per source reaches the window that sets
the targets; documents are ordered only within cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
CELL_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ...). Weights go round
    the sources in code-point order, null last. All sizes together are shared out by
    weight; a target stops at ``most`` times its source's size, and the excess goes
    to the others until none is above."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
               .withColumn("cap", F.col("source_size") * float(most)))
    # Sources reach their cap in order of cap / weight. The common share per weight
    # is settled at the first source that stays below its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    ranked = (weighed.withColumn("place", F.row_number().over(order))
              .withColumn("capped", F.sum("cap").over(order) - F.col("cap"))
              .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy())))
    per_weight = (F.col("total") - F.col("capped")) / F.col("open")
    settled = F.when(per_weight <= F.col("cap") / F.col("weight"), F.struct("place", per_weight.alias("level")))
    level = F.min(settled).over(Window.partitionBy())["level"]
    return (ranked.withColumn("level", level)
            .select(*sources.columns, F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its word count ``size``, its source's
    ``source_size`` and ``target``, and the number of ``copies`` to take."""
    work = Workspace(docs.sparkSession, "source-mix")
    sized = work.save(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(totals, weights, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(F.lit(0.0))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rated = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", rate).withColumn("draw", draw)
             .withColumn("like", F.floor(F.log2(F.col("size") + 1)))
             .withColumn("cell", F.pmod("draw", F.ceil(F.col("docs") / CELL_ROWS))))
    cell = ["of", "like", "cell"]
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("draw", "doc_id", "size"))
    start = F.pmod(F.xxhash64(F.lit(seed), *cell), F.lit(1 << 40)) / float(1 << 40)
    fraction = F.col("rate") - F.floor("rate")
    extra = F.floor(start + place * fraction) - F.floor(start + (place - 1) * fraction)
    return rated.select("doc_id", "size", "source_size", "target",
                        F.least(F.floor("rate") + extra, F.lit(int(most))).cast("int").alias("copies"))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents in the proportions 5, 2, 1 takes of each."""
    mixed = mix_sources(spark.read.parquet(table_file(folder, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
