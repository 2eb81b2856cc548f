"""Near-duplicate embeddings by NN-descent.

1. Equal vectors count as one, with the number of its copies as weight.
2. Random hyperplanes deal the vectors into small blocks, which are compared in full.
   The best matches start a graph of short neighbour lists. There are as many deals as
   a pair at the threshold needs to meet in a block with a chance of ``RECALL``.
3. Each pass joins lists on their common member: two neighbours of one vector are
   likely neighbours of each other. Better ones replace worse ones, but links above the
   threshold stay in the graph however full a list is, so a dense group cannot crowd
   out its links to other groups.
4. An audit compares vectors with all others until it has seen ``LINKED`` vectors with
   links. While the graph misses links of more than a share of ``1 - RECALL`` of them, it
   gets another pass. If the passes do not suffice, or if the table has fewer linked
   vectors than that, all vectors are compared with all others.
5. The links are chained to components, whose members are compared in blocks. That makes
   the link counts complete however large a group is.

Cosines are taken in double precision. Null and zero vectors and vectors with null or
non-finite components link with nothing, nor do vectors of different lengths. Rows
that repeat a ``vec_id`` count as one vector and each get its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.pair_blocks import pair_blocks
from marketlens.llm.vectors import usable
from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file

NEIGHBOURS = 8
TABLES_AT_ONCE = 4
MOST_TABLES = 64
BLOCK_ROWS = 256
LINKED = 300
FIRST_SLICE = 1024
SLICE_VALUES = 1 << 20  # most vector components that the driver holds at once
RECALL = 0.99
MOST_PASSES = 6

_GRAPH = "a long, b long, cosine double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), float)


def _best_pairs(ids: np.ndarray, cosine: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """For each row its ``most`` best matches among the others."""
    most = min(most, len(ids) - 1)
    at = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
    return np.repeat(ids, most), ids[at].ravel(), np.take_along_axis(cosine, at, 1).ravel()


def _cosines(units: np.ndarray) -> np.ndarray:
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    return cosine


def _spanning_links(ids: np.ndarray, cosine: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """Enough of the links in a block to join all that its links join."""
    linked = cosine >= threshold
    new, a, b = linked.any(1), [], []
    for first in np.flatnonzero(new):
        todo = [first] if new[first] else []
        new[first] = False
        while todo:
            i = todo.pop()
            found = np.flatnonzero(linked[i] & new)
            new[found] = False
            todo += found.tolist()
            a += [i] * len(found)
            b += found.tolist()
    a, b = np.array(a, int), np.array(b, int)
    return ids[a], ids[b], cosine[a, b]


def _shorten(graph: DataFrame, threshold: float) -> DataFrame:
    """Number the entries of each list from the best, and keep the first ones and all
    links. Ties go by a hash, so that no vector fills the lists of all its copies."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    return (graph.select("a", "b", "cosine").dropDuplicates(["a", "b"]).withColumn("place", F.row_number().over(order))
            .where((F.col("place") <= NEIGHBOURS) | (F.col("cosine") >= threshold)))


def _bits(rows: int) -> int:
    return max(0, int(np.ceil(np.log2(max(1, rows / BLOCK_ROWS)))))


def start_tables(rows: int, threshold: float) -> int:
    """How many deals bring a pair at the threshold together with a chance of ``RECALL``."""
    together = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** _bits(rows)
    if together >= RECALL:
        return 1
    return int(min(MOST_TABLES, np.ceil(np.log(1 - RECALL) / np.log1p(-max(together, 1e-9)))))


def deal_blocks(units: DataFrame, rows: int, width: int, tables: range, threshold: float) -> DataFrame:
    """Compare the vectors that fall on the same sides of random hyperplanes."""
    bits = _bits(rows)
    planes = [np.random.default_rng([3, t]).normal(size=(bits, width)) for t in tables]

    def deal(batches):
        for batch in batches:
            matrix = np.array([np.resize(u, width) for u in batch["unit"]]).reshape(-1, width)
            for t, normals in enumerate(planes):
                side = ((matrix @ normals.T > 0).astype(np.int64) << np.arange(bits)).sum(1)
                yield batch[["vec_id", "unit"]].assign(
                    bucket=(batch["width"].astype(np.int64) * len(planes) + t) * (1 << bits) + side)

    def run(block: pd.DataFrame) -> pd.DataFrame:
        if len(block) < 2:
            return pd.DataFrame({"a": [], "b": [], "cosine": []})
        ids, cosine = block["vec_id"].to_numpy(), _cosines(_matrix(block["unit"]))
        found = zip(_best_pairs(ids, cosine, NEIGHBOURS), _spanning_links(ids, cosine, threshold))
        return pd.DataFrame(dict(zip("a b cosine".split(), map(np.concatenate, found))))

    dealt = units.select("vec_id", "unit", "width").mapInPandas(deal, "vec_id long, unit array<double>, bucket long")
    return (pair_blocks(dealt, "bucket", "vec_id", 2 * BLOCK_ROWS)
            .groupBy("bucket", "part_a", "part_b").applyInPandas(run, _GRAPH))


def join_lists(graph: DataFrame, units: DataFrame, rows: int, threshold: float) -> DataFrame:
    """Compare the members of each list, reverse entries included."""
    lists = graph.where(F.col("place") <= NEIGHBOURS).select("a", "b", "cosine")
    both = _shorten(lists.unionAll(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")), threshold)
    chunks = max(1, rows // BLOCK_ROWS)

    def run(block: pd.DataFrame) -> pd.DataFrame:
        found = [_best_pairs(g["b"].to_numpy(), _cosines(_matrix(g["unit"])), NEIGHBOURS // 2)
                 for _, g in block.groupby("a") if len(g) > 1]
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip("a b cosine".split(), columns))).drop_duplicates(["a", "b"])

    return (both.where(F.col("place") <= NEIGHBOURS).select("a", "b")
            .join(units.select(F.col("vec_id").alias("b"), "unit"), "b")
            .withColumn("chunk", F.pmod(F.xxhash64("a"), F.lit(chunks)))
            .groupBy("chunk").applyInPandas(run, _GRAPH))


def all_links(units: DataFrame, rows: int, width: int, threshold: float) -> Iterator[DataFrame]:
    """All links by brute force, those of one random slice of the vectors at a time."""
    draw = F.pmod(F.xxhash64(F.lit("audit"), "vec_id"), F.lit(1 << 30))
    most = max(1, SLICE_VALUES // width)

    def links_of(own: pd.DataFrame):
        def run(batches):
            for batch in batches:
                for size, part in own.groupby("width"):
                    other = batch[batch["width"] == size]
                    if other.empty:
                        continue
                    ids, units = other["vec_id"].to_numpy(), _matrix(other["unit"]).T
                    for start in range(0, len(part), BLOCK_ROWS):
                        some = part.iloc[start:start + BLOCK_ROWS]
                        i, j = np.nonzero(_matrix(some["unit"]) @ units >= threshold)
                        yield pd.DataFrame({"a": some["vec_id"].to_numpy()[i], "b": ids[j]})

        return run

    start, size = 0, min(FIRST_SLICE, most)
    while start < 1 << 30:
        end = min(1 << 30, start + max(1, (size << 30) // max(1, rows)))
        own = units.where((draw >= start) & (draw < end)).select("vec_id", "unit", "width").toPandas()
        yield units.select("vec_id", "unit", "width").mapInPandas(links_of(own), "a long, b long").where("a != b")
        start, size = end, min(2 * size, most)


def _count_links(threshold: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        units, ids, part = _matrix(block["unit"]), block["vec_id"].to_numpy(), block["part"].to_numpy()
        copies = block["copies"].to_numpy()
        a, b = part == block["part_a"].iloc[0], part == block["part_b"].iloc[0]
        linked = (units[a] @ units[b].T >= threshold) & (ids[a][:, None] != ids[b][None, :])
        counts = [pd.DataFrame({"vec_id": ids[a], "n": linked @ copies[b]})]
        if block["part_a"].iloc[0] != block["part_b"].iloc[0]:
            counts.append(pd.DataFrame({"vec_id": ids[b], "n": copies[a] @ linked}))
        return pd.concat(counts)

    return run


def link_groups(units: DataFrame, rows: int, width: int, threshold: float, work: Workspace) -> DataFrame:
    """The components ``(node, component)`` of all linked vectors."""
    slices = (work.save(links, f"audit-{k}") for k, links in enumerate(all_links(units, rows, width, threshold)))
    audit, linked = units.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b")).limit(0), 0
    for links in slices:
        audit, linked = audit.unionAll(links), linked + links.select("a").distinct().count()
        if linked >= LINKED:
            break
    else:  # every vector has been compared with all others
        return connected_components(audit, work, "groups")

    graph, tables, saved = None, start_tables(rows, threshold), 0

    def add(found: DataFrame) -> None:
        nonlocal graph, saved
        graph = work.save(_shorten(found if graph is None else graph.drop("place").unionAll(found), threshold), f"graph-{saved}")
        if saved:
            work.drop(f"graph-{saved - 1}")
        saved += 1

    for first in range(0, tables, TABLES_AT_ONCE):
        add(deal_blocks(units, rows, width, range(first, min(tables, first + TABLES_AT_ONCE)), threshold))
    for step in range(MOST_PASSES):
        if step:
            first = tables + step * TABLES_AT_ONCE
            add(deal_blocks(units, rows, width, range(first, first + TABLES_AT_ONCE), threshold))
        add(join_lists(graph, units, rows, threshold))
        found = graph.where(F.col("cosine") >= threshold).select("a", "b")
        groups = connected_components(found, work, f"groups-{step}")
        ends = [groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")) for c in "ab"]
        missed = (audit.join(ends[0], "a", "left").join(ends[1], "b", "left")
                  .where("not coalesce(a_group = b_group, false)").select("a").distinct().count())
        if missed == 0:
            return groups
        if missed <= (1 - RECALL) * linked:
            break
    else:
        for links in slices:
            audit = audit.unionAll(links)
    return connected_components(found.unionAll(audit), work, "groups")


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``,
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``."""
    work = Workspace(vectors.sparkSession, "near-vectors")
    values = F.transform("embedding", lambda x: x.cast("double"))
    largest = F.aggregate(F.col("values"), F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x)))
    length = F.sqrt(F.aggregate(F.col("scaled"), F.lit(0.0), lambda a, x: a + x * x))
    every = work.save(
        vectors.where(usable("embedding")).select("vec_id", values.alias("values")).withColumn("largest", largest)
        .where("largest > 0").withColumn("scaled", F.transform("values", lambda x: x / F.col("largest")))
        .withColumn("length", length).dropDuplicates(["vec_id"])
        .select("vec_id", F.transform("scaled", lambda x: x / F.col("length")).alias("unit"), F.size("scaled").alias("width")), "every")
    # Two hashes of 64 bits stand for the vector, so that only they are moved.
    hashed = every.select("vec_id", F.xxhash64("unit").alias("h"), F.xxhash64(F.lit("second"), "unit").alias("i"))
    first = work.save(hashed.groupBy("h", "i").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "first")
    units = work.save(every.join(first.select(F.col("first").alias("vec_id"), "copies"), "vec_id"), "units")
    rows, width = units.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(1))).first()
    groups = link_groups(units, rows, width, threshold, work)

    members = units.join(groups, F.col("vec_id") == F.col("node")).select("component", "vec_id", "unit", "copies")
    counts = (pair_blocks(members, "component", "vec_id", BLOCK_ROWS).groupBy("component", "part_a", "part_b")
              .applyInPandas(_count_links(threshold), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n")))
    of_first = (first.join(counts.withColumnRenamed("vec_id", "first"), "first", "left")
                .join(groups.withColumnRenamed("node", "first"), "first", "left")
                .select("h", "i", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "first").alias("component")))
    known = hashed.join(of_first, ["h", "i"]).select("vec_id", "n_links", "component")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicates(spark.read.parquet(table_file(folder, "embeddings")))
