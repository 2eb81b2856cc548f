"""Exact top-k search by inner product with vector approximations.

Each component is quantised to one of 16 cells between the block's least and
greatest value. The cells alone give an upper and a lower bound of every score.
Exact vectors are then read in order of their upper bound, until the bound of the
next one is below the k-th score found: from there on nothing can change the result.

Queries and candidates meet in blocks of bounded size. A block answers with at most k
rows per query, and the best k over all blocks are the result. Null vectors and
vectors with null or non-finite components take no part, vectors of another length
than the query's are no candidates, and neither are rows with the query's own
``vec_id``. A query id that is repeated is answered once. Equal scores go by the
smaller ``vec_id``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import usable
from marketlens.sources.tables import table_file

CELLS = 16
QUERY_ROWS = 2048
CANDIDATE_ROWS = 8192
READ = 32  # exact vectors read at a time


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """Rows ``(query_id, vec_id, score)`` of the ``k`` best vectors per query.
    All inputs hold whole numbers, so that sums in double precision are exact."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    low, high = vectors.min(0), vectors.max(0)
    width = np.maximum(high - low, 1) / CELLS
    cell = np.minimum((vectors - low) // width, CELLS - 1).astype(np.uint8)
    floor, ceiling = low + cell * width, low + (cell + 1) * width
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = up @ ceiling.T + down @ floor.T + 1e-6
    rows = []
    for q, own, bound in zip(queries, query_ids, bounds):
        bound[ids == own] = -np.inf
        by_bound = np.argsort(-bound, kind="stable")
        best = np.empty((0, 2))  # score, position
        for start in range(0, len(ids), READ):
            at = by_bound[start:start + READ]
            if bound[at[0]] == -np.inf or len(best) == k and bound[at[0]] < best[-1, 0]:
                break
            at = at[bound[at] > -np.inf]
            best = np.vstack([best, np.column_stack([vectors[at] @ q, at])])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
        rows += [(int(own), int(ids[int(p)]), int(s)) for s, p in best]
    return rows


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``vectors`` has ``vec_id`` and ``vector`` (whole numbers as doubles). Returns
    ``query_id, rank, vec_id, score``."""
    rows = vectors.select("vec_id", "vector", F.size("vector").alias("width"))
    queries = vectors.where(is_query).dropDuplicates(["vec_id"]).select("vec_id", "vector", F.size("vector").alias("width"))
    parts = [max(1, -(-frame.count() // size)) for frame, size in ((queries, QUERY_ROWS), (rows, CANDIDATE_ROWS))]

    def deal(frame: DataFrame, side: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(parts[side])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(parts[1 - side] - 1)))
        return (frame.withColumn("own", own).withColumn("other", every)
                .select("vec_id", "vector", "width", F.lit(side == 0).alias("query"),
                        F.col("own" if side == 0 else "other").alias("query_part"),
                        F.col("other" if side == 0 else "own").alias("part")))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        asked = block["query"].to_numpy()
        found = []
        if asked.any() and not asked.all():
            matrix, ids = np.array(block["vector"].tolist(), float), block["vec_id"].to_numpy()
            found = search_block(matrix[asked], ids[asked], matrix[~asked], ids[~asked], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = (deal(queries, 0).unionAll(deal(rows, 1)).groupBy("query_part", "part", "width")
            .applyInPandas(run, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(table_file(folder, "embeddings")).where(usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return top_matches(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, 5)
