"""Compare the members of groups with each other in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, group: str, member: str, rows: int,
                size: Column | None = None, most: int = 1) -> DataFrame:
    """Deal each group's members into parts of about ``rows`` members, or of less if
    their ``size`` would add up to more than ``most``, and copy every member to the blocks ``(part_a, part_b)`` in which its part meets another
    part or itself. Any two members of a group meet in exactly one block, so a
    group of any size is compared in full by tasks of bounded size. Added
    columns: ``part``, ``part_a``, ``part_b`` (``part_a <= part_b``). Groups of
    one member are left out."""
    full = F.greatest(F.col("n") / rows, F.col("total") / most)
    parts = (members.groupBy(group)
             .agg(F.count("*").alias("n"), F.sum(F.lit(0) if size is None else size).alias("total")).where("n > 1")
             .select(group, F.least("n", F.ceil(full)).cast("int").alias("parts")))
    dealt = members.join(parts, group).withColumn(
        "part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (dealt.withColumn("other", other)
            .withColumn("part_a", F.least("part", "other"))
            .withColumn("part_b", F.greatest("part", "other"))
            .drop("other", "parts"))
