"""Pack tokenised documents into as few fixed-length training sequences as possible.

A grouping genetic algorithm works on whole sequences ("bins") rather than on
single placements. Crossover takes well-filled bins of one solution into another,
removes the bins that now hold documents twice, and puts the displaced documents
back by best fit. Documents are dealt into shards of bounded size, which hold more
documents if these are short: each shard ends with a part-filled sequence, so it has to
fill many. Several islands
evolve each shard's solutions from different seeds, pass their elites on to the
next island between epochs, and the best solution of each shard is taken. The
number of shards grows with the corpus, the work per task does not.

Null and empty texts hold the end token alone. Documents longer than a sequence
are cut into full pieces, with the remainder as the first piece. Repeated rows and
ids are packed as separate documents; further columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tokens import token_ids
from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file

SEQUENCE = 2048
END_TOKEN = 0
SHARD_ROWS = 4096
SHARD_SEQUENCES = 256  # least number that a shard fills, if there are several shards
ISLANDS = 2
EPOCHS = 2
PARENTS = 3
CROSSOVERS = 6

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SOLUTION = ("shard long, island int, bins int, doc_id array<long>, piece array<int>, start array<long>, "
             "length array<long>, ids_crc32 array<long>, bin array<int>")
_FIELDS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece of at most ``sequence`` tokens, with a checksum of its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), END_TOKEN).astype("<u4")
                cuts = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)] if len(ids) > sequence else [0, len(ids)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))] if rows
                else [pa.array([], t) for t in (pa.int64(), pa.int32(), *[pa.int64()] * 3)], _FIELDS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECE)


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], room: list[int], size: int) -> None:
    """Put each item into the open bin it fills best, in the order given."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set if a bin has r tokens of room
    for b, r in enumerate(room):
        if r:
            by_room[r].append(b)
            open_rooms |= 1 << r
    for item in items:
        need = lengths[item]
        fitting = open_rooms >> need
        if fitting:
            r = need + (fitting & -fitting).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
            bins[b].append(item)
        else:
            r, b = size, len(bins)
            bins.append([item])
            room.append(0)
        room[b] = left = r - need
        if left:
            by_room[left].append(b)
            open_rooms |= 1 << left


def _cost(room: list[int], size: int) -> float:
    """Fewer bins first; among equals, the one whose free room lies together."""
    return len(room) - sum((r / size) ** 2 for r in room) / (len(room) + 1)


def crossover(lengths: list[int], into: list[list[int]], donor: list[list[int]], size: int,
              rng: np.random.Generator) -> tuple[list[list[int]], list[int]]:
    """Inject a random half of the donor's fullest bins into another solution."""
    fill = lambda group: sum(lengths[i] for i in group)
    injected = [g for g in donor if fill(g) >= 0.999 * size]
    injected = [g for g, take in zip(injected, rng.random(len(injected)) < 0.5) if take]
    placed = {i for g in injected for i in g}
    bins, displaced = [list(g) for g in injected], []
    for group in into:
        if placed.isdisjoint(group):
            bins.append(list(group))
        else:
            displaced += [i for i in group if i not in placed]
    # Also open the emptiest bins, so that displaced documents can regroup.
    bins.sort(key=fill, reverse=True)
    for _ in range(min(len(bins), 1 + len(bins) // 50)):
        if fill(bins[-1]) < size:
            displaced += bins.pop()
    room = [size - fill(g) for g in bins]
    displaced.sort(key=lengths.__getitem__, reverse=True)
    best_fit(lengths, displaced, bins, room, size)
    return bins, room


def evolve(lengths: list[int], elites: list[list[list[int]]], size: int, seed: int) -> list[list[int]]:
    """Improve a small population and return its best solution."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // size)
    population = [(_cost(room := [size - sum(lengths[i] for i in g) for g in e], size), e) for e in elites]
    while len(population) < PARENTS:
        # Decreasing order, blurred differently for each parent.
        blur = 1 + 0.1 * len(population) * rng.random(len(lengths))
        order = np.argsort(-np.array(lengths) * blur, kind="stable").tolist()
        bins, room = [], []
        best_fit(lengths, order, bins, room, size)
        population.append((_cost(room, size), bins))
    for _ in range(CROSSOVERS):
        population.sort(key=lambda p: p[0])
        if len(population[0][1]) == least:
            break
        a, b = rng.choice(len(population), 2, replace=False)
        bins, room = crossover(lengths, population[a][1], population[b][1], size, rng)
        if (cost := _cost(room, size)) < population[-1][0]:
            population[-1] = (cost, bins)
    return min(population, key=lambda p: p[0])[1]


def _groups(assigned: np.ndarray) -> list[list[int]]:
    order = np.argsort(assigned, kind="stable")
    return [g.tolist() for g in np.split(order, np.flatnonzero(np.diff(assigned[order])) + 1)]


def _solution(shard: int, island: int, items: dict, elites: list[list[list[int]]], size: int, epoch: int) -> pd.DataFrame:
    lengths = [int(x) for x in items["length"]]
    bins = evolve(lengths, elites, size, seed=(shard * 1000 + island) * 10 + epoch)
    assigned = np.empty(len(lengths), np.int32)
    for b, group in enumerate(bins):
        assigned[group] = b
    return pd.DataFrame([{"shard": shard, "island": island, "bins": len(bins), **items, "bin": assigned}])


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces``. Full pieces are
    sequences of their own."""
    whole = pieces.where(F.col("length") >= size).select(
        *_FIELDS, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < size)
    rows, tokens = rest.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    shards = max(1, min(-(-rows // SHARD_ROWS), tokens // (SHARD_SEQUENCES * size)))

    def start(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"])
        return _solution(int(key[0]), int(key[1]), {f: rows[f].to_numpy() for f in _FIELDS}, [], size, 0)

    def go_on(epoch: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("bins", kind="stable")
            items = {f: rows[f].iloc[0] for f in _FIELDS}
            return _solution(int(key[0]), int(key[1]), items, [_groups(np.asarray(b)) for b in rows["bin"]], size, epoch)

        return run

    elites = (rest.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
              .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
              .groupBy("shard", "island").applyInPandas(start, _SOLUTION))
    for epoch in range(1, EPOCHS):
        migrants = elites.withColumn("island", (F.col("island") + 1) % ISLANDS)
        elites = elites.unionAll(migrants).groupBy("shard", "island").applyInPandas(go_on(epoch), _SOLUTION)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch["best"]:
                out = pd.DataFrame({f: row[f] for f in [*_FIELDS, "bin"]}).sort_values("bin", kind="stable")
                out["sequence_id"] = (int(row["shard"]) << 24) + out["bin"].astype("int64")
                out["offset"] = out.groupby("bin")["length"].cumsum() - out["length"]
                yield out.drop(columns="bin")

    best = elites.groupBy("shard").agg(
        F.min_by(F.struct(*elites.columns), F.struct("bins", "island")).alias("best"))
    return whole.unionAll(best.select("best").mapInPandas(place, f"{_PIECE}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack every piece: columns
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    work = Workspace(docs.sparkSession, "packing")
    return pack(work.save(token_pieces(docs, tokenizer, sequence), "pieces"), sequence)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, by the 50k byte-level tokenizer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(table_file(folder, "documents")), tokenizer)
