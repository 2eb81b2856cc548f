"""Similarity join of documents by the Jaccard index of their word shingles.

The overlap of all document pairs is the product of the sparse document by
shingle matrix with its transpose. The product is taken in blocks, and only in
blocks that can hold a linked pair:

1. Equal shingle sets form one class, of which one document goes on.
2. When the shingles of linked sets are put in one order, the sets share one of the
   first few: with ``n`` shingles, one more than may be missing from the other set.
   The order is from rare to frequent, so common phrases and passages hardly ever
   come first. Sets with enough shingles of their own have no partner at all and are
   left out before any shingle is moved; the others are chained together by the rare
   shingles they share, and each chain is a candidate group.
3. Each set also has a sketch, the number of its shingles in each of about a quarter
   as many buckets. Sketches differ by no more than their sets do, so pairs whose
   sketches differ by more than linked sets of their sizes can are ruled out, most of
   them by coarser sketches already. That splits the candidate groups into small ones before any whole set is
   moved. Pairs that other pairs have connected need no comparison here.
4. Within each group the incidence rows are multiplied block by block. Overlap
   counts accumulate over column slices, and pairs that can no longer reach the
   overlap that their sizes ask for are discarded. Sets whose sizes alone rule out a
   link are kept out of each other's blocks. Blocks are bounded in rows and in bytes.
5. Links found are reduced to a spanning forest inside each block, and the
   connected components of what remains are the result.

The result is exact for every threshold: no cap on groups, partners or text
length. Null and blank texts have an empty set and link with nothing. Rows that
repeat a ``doc_id`` count as one document with several texts: they share a
component. Further columns of the input are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.hashing import NONE, U, mix, shingle_set
from marketlens.llm.pair_blocks import pair_blocks
from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file

BLOCK_ROWS = 1024
BLOCK_BYTES = 8 << 20
BATCH_TEXTS = 64
SKETCH_CELLS = 1 << 21
COLUMN_SLICE = 4096
SLOT_BITS = 10  # shingles are counted in as many groups as these bits can tell apart
FILTER_BITS = 29  # at most 64 MB that tell repeated shingles from others
DEALT_SHINGLES = 1 << 20


def _fingerprint(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    sums = np.array([shingles.sum(dtype=U), mix(shingles ^ U(0xA5A5A5A5A5A5A5A5)).sum(dtype=U)], U)
    return tuple(mix(sums + U(len(shingles))))


def _sketch(shingles: np.ndarray) -> bytes:
    buckets = max(8, 1 << max(0, int(len(shingles)).bit_length() - 2))
    counts = np.bincount((shingles % U(buckets)).astype(np.int64), minlength=buckets)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """The texts of a batch one at a time, as all together may be large."""
    return (text.as_py() for text in batch.column("text").cast(pa.large_binary()))


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(start, BATCH_TEXTS)


def shingle_sizes(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, set size ``n_shingles``, a 128-bit fingerprint and a sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            sets = [shingle_set(t, words) for t in _texts(batch)]
            marks = np.array([_fingerprint(s) for s in sets], U).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(marks[:, 0].copy()), pa.array(marks[:, 1].copy()), pa.array(map(_sketch, sets), pa.binary())],
                ["doc_id", "n_shingles", "mark", "mark2", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, mark long, mark2 long, sketch binary")


def _distinct_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Fingerprint and shingles of each set that is not empty. Copies within a task
    come once, those of other tasks again."""
    done: set[int] = set()
    for batch in _small_batches(batches):
        for text in _texts(batch):
            shingles = shingle_set(text, words)
            mark = int(_fingerprint(shingles)[0].view(np.int64))
            if len(shingles) and mark not in done:
                if len(done) >= 1_000_000:
                    done.clear()
                done.add(mark)
                yield mark, shingles


def _dealt(sets: list[np.ndarray]) -> pa.RecordBatch:
    """Shingles by their leading bits, each as the 32 bits that follow, twice at most."""
    values = np.sort(np.concatenate(sets))
    values = values[np.append([True, True], values[2:] != values[:-2])[:len(values)]]
    ends = np.searchsorted(values, np.arange(1, 1 << SLOT_BITS, dtype=U) << U(64 - SLOT_BITS))
    parts = np.split((values >> U(32 - SLOT_BITS)).astype(np.uint32), ends)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], ["slot", "part"])


def repeated_shingles(docs: DataFrame, words: int, total: int, work: Workspace) -> np.ndarray:
    """A table of bits, packed in bytes, with the bit of every shingle set that two texts
    share. Its place is given by the shingle's leading bits, so some shingles of a single
    text find their bit set as well. ``total`` is the number of shingles in all texts."""
    places = min(FILTER_BITS, max(SLOT_BITS + 6, int(total).bit_length() - 1)) - SLOT_BITS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for _, shingles in _distinct_sets(batches, words):
            held.append(shingles)
            count += len(shingles)
            if count >= DEALT_SHINGLES:
                yield _dealt(held)
                held, count = [], 0
        if held:
            yield _dealt(held)

    def mark(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.concatenate([np.frombuffer(p, np.uint32) for p in parts["part"]]))
        bits = np.zeros(1 << places, np.uint8)
        bits[values[1:][values[1:] == values[:-1]] >> np.uint32(32 - places)] = 1
        return pd.DataFrame({"slot": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    dealt = docs.select("text").mapInArrow(deal, "slot int, part binary")
    table = np.zeros((1 << SLOT_BITS, 1 << places - 3), np.uint8)
    for row in work.save(dealt.groupBy("slot").applyInPandas(mark, "slot int, bits binary"), "repeated").toLocalIterator():
        table[row.slot] = np.frombuffer(row.bits, np.uint8)
    work.drop("repeated")
    return table.ravel()


def _has_bit(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    at = (shingles >> U(64 - (8 * len(table)).bit_length() + 1)).astype(np.int64)
    return (table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def _rare_shared_shingles(docs: DataFrame, words: int, num: int, den: int, repeated: Broadcast) -> DataFrame:
    """Rows ``(shingle, mark)`` such that any two linked sets have a shingle in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mark, shingles in _distinct_sets(batches, words):
            shared = shingles[_has_bit(repeated.value, shingles)]
            # A linked set lacks fewer than ``first`` of these shingles. Those of this set
            # alone come first in the order and take up places without a partner.
            first = len(shingles) + 1 - -(-num * len(shingles) // den)
            places = first - (len(shingles) - len(shared))
            if places > 0:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shared.view(np.int64)), pa.array(np.full(len(shared), mark)),
                     pa.array(np.full(len(shared), places))], ["shingle", "mark", "places"])

    rows = (docs.select("text").mapInArrow(run, "shingle long, mark long, places long")
            .repartition("shingle").dropDuplicates(["shingle", "mark"]))
    counted = rows.withColumn("sets", F.count("*").over(Window.partitionBy("shingle")))
    order = Window.partitionBy("mark").orderBy("sets", "shingle")
    return counted.withColumn("place", F.row_number().over(order)).where("place <= places and sets > 1").select("shingle", "mark")


def _chains(rows: DataFrame) -> DataFrame:
    """Link each set to the next one that has the same shingle. Rows stream in
    order of the shingle, so one shared by very many sets needs no memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty((2, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.hstack([last, np.array([c.to_numpy() for c in batch.columns])])
            same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1])
            found = np.unique(np.array([rows[1, :-1][same], rows[1, 1:][same]]), axis=1)
            last = rows[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(x.copy()) for x in found], ["a", "b"])

    return (rows.repartition("shingle").sortWithinPartitions("shingle", "mark")
            .mapInArrow(run, "a long, b long").distinct())


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shingles that can count in an overlap: those of two documents at least."""
    if left is right:
        values, counts = np.unique(np.concatenate(left), return_counts=True)
        return values[counts > 1]
    return np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)))


def _column_numbers(shingles: np.ndarray, columns: np.ndarray) -> np.ndarray:
    if not len(columns):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(columns, shingles), len(columns) - 1)
    return at[columns[at] == shingles]


def _incidence(rows: list[np.ndarray], start: int, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width), np.float32)
    for i, columns in enumerate(rows):
        matrix[i, columns[np.searchsorted(columns, start):np.searchsorted(columns, start + width)] - start] = 1
    return matrix


def overlap_links(left: list[np.ndarray], right: list[np.ndarray], num: int, den: int) -> np.ndarray:
    """Boolean matrix of the pairs with ``den * overlap >= num * union``. To compare a
    list with itself, pass it twice; the diagonal is then without meaning."""
    sides = [left, right]
    sizes = [np.array([len(s) for s in side]) for side in sides]
    need = -(-num * (sizes[0][:, None] + sizes[1][None, :]) // (num + den))  # least overlap for these sizes
    open_pairs = np.minimum(sizes[0][:, None], sizes[1][None, :]) >= need
    if left is right:
        np.fill_diagonal(open_pairs, False)
    kept = [np.arange(len(side)) for side in sides]
    # Documents with too few common shingles drop out, which leaves fewer common ones.
    while open_pairs.any():
        columns = _common(*sides)
        rows = [[_column_numbers(s, columns) for s in sides[0]]]
        rows.append(rows[0] if left is right else [_column_numbers(s, columns) for s in sides[1]])
        counts = [np.array([len(r) for r in side]) for side in rows]
        open_pairs = open_pairs & (np.minimum(counts[0][:, None], counts[1][None, :]) >= need[np.ix_(*kept)])
        stay = [open_pairs.any(1), open_pairs.any(0)]
        if stay[0].all() and stay[1].all():
            break
        open_pairs = open_pairs[np.ix_(*stay)]
        kept = [k[s] for k, s in zip(kept, stay)]
        same = [[side[i] for i in np.flatnonzero(s)] for side, s in zip(sides, stay)]
        sides = [same[0], same[0]] if left is right else same
    linked = np.zeros(need.shape, bool)
    if not open_pairs.any():
        return linked

    need = need[np.ix_(*kept)]
    overlap = np.zeros(need.shape, np.int64)
    for start in range(0, len(columns), COLUMN_SLICE):
        width = min(COLUMN_SLICE, len(columns) - start)
        overlap += (_incidence(rows[0], start, width) @ _incidence(rows[1], start, width).T).astype(np.int64)
        rest = [np.array([len(r) - np.searchsorted(r, start + width) for r in side]) for side in rows]
        open_pairs &= overlap + np.minimum(rest[0][:, None], rest[1][None, :]) >= need
        if not open_pairs.any():
            break
    linked[np.ix_(*kept)] = open_pairs
    return linked


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Link every document of the block to the smallest id it reaches there."""
    big = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        new_b = np.minimum(b, np.where(linked, a[:, None], big).min(0, initial=big))
        new_a = np.minimum(a, np.where(linked, new_b[None, :], big).min(1, initial=big))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    links = pd.DataFrame({"a": np.concatenate([left, right]), "b": np.concatenate([a, b])})
    return links[links["a"] != links["b"]].drop_duplicates()


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of ``a[i]`` and ``b[i]``. ``label`` holds each node's
    smallest companion, before and after."""
    while (label[a] != label[b]).any():
        onto = np.arange(len(label))
        np.minimum.at(onto, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (onto[onto] != onto).any():
            onto = onto[onto]
        label = onto[label]
    return label


def _folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches with fewer buckets. They differ by no more than the ones given."""
    summed = sketches.reshape(len(sketches), -1, width).sum(1, dtype=np.int32)
    return np.minimum(summed, 1 << 14).astype(np.int16)


def sketch_components(left: np.ndarray, right: np.ndarray | None, room: np.ndarray) -> np.ndarray:
    """Components over the pairs of a row of ``left`` and one of ``right`` that differ by
    at most ``room``; without ``right``, over the pairs within ``left``. The result has a
    label for each row of ``left``, then of ``right``."""
    own = right is None
    right = left if own else right
    width = left.shape[1]
    slack = room.astype(np.int32)
    for x, y in zip(*(np.ascontiguousarray(_folded(side, max(8, width // 4)).T) for side in (left, right))):
        slack -= np.abs(x[:, None] - y[None, :])
    a, b = np.nonzero(np.triu(slack >= 0, 1) if own else slack >= 0)
    order = np.argsort(-slack[a, b], kind="stable")  # the likeliest first
    a, b = a[order], b[order]
    shift = 0 if own else len(left)
    label = np.arange(len(left) + (0 if own else len(right)))
    step = max(1, SKETCH_CELLS // width)
    for start in range(0, len(a), step):
        i, j = a[start:start + step], b[start:start + step]
        apart = label[i] != label[j + shift]
        i, j = i[apart], j[apart]
        near = np.abs(left[i] - right[j]).sum(1, dtype=np.int64) <= room[i, j]
        label = _merge(label, i[near], j[near] + shift)
    return label


def _sketch_links(num: int, den: int):
    """Link the documents of a block that their sketches do not keep apart."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        width = min(map(len, block["sketch"]))
        folded = np.concatenate([_folded(np.frombuffer(s, np.uint8)[None], width) for s in block["sketch"]])
        ids, part, sizes = (block[c].to_numpy(np.int64) for c in ("doc_id", "part", "n_shingles"))
        own = block["part_a"].iloc[0] == block["part_b"].iloc[0]
        a, b = (np.flatnonzero(part == block[p].iloc[0]) for p in ("part_a", "part_b"))
        room = (sizes[a][:, None] + sizes[b][None, :]) * (den - num) // (den + num)
        label = sketch_components(folded[a], None if own else folded[b], room)
        nodes = ids[a] if own else np.concatenate([ids[a], ids[b]])
        links = pd.DataFrame({"a": nodes, "b": nodes[label]})
        return links[links["a"] != links["b"]]

    return run


def _block_links(num: int, den: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, U) for s in block["shingles"]]
        ids, part = block["doc_id"].to_numpy(np.int64), block["part"].to_numpy()
        a = np.flatnonzero(part == block["part_a"].iloc[0])
        b = np.flatnonzero(part == block["part_b"].iloc[0])
        left = [sets[i] for i in a]
        right = left if block["part_a"].iloc[0] == block["part_b"].iloc[0] else [sets[i] for i in b]
        return _forest(overlap_links(left, right, num, den), ids[a], ids[b])

    return run


def _candidate_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Shingle sets, as packed bytes, of the documents in ``wanted``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            sets = [shingle_set(t, words) for t in _texts(batch)]
            same = [int(_fingerprint(s)[0].view(np.int64)) == m
                    for s, m in zip(sets, batch.column("mark").to_pylist())]
            if any(same):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("group").filter(pa.array(same)), batch.column("doc_id").filter(pa.array(same)),
                     pa.array([s.tobytes() for s, ok in zip(sets, same) if ok], pa.binary())],
                    ["group", "doc_id", "shingles"])

    return (docs.select("doc_id", "text").join(wanted, "doc_id").select("group", "doc_id", "mark", "text")
            .mapInArrow(run, "group long, doc_id long, shingles binary"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable over links
    between documents whose sets of ``words``-word shingles have a Jaccard index
    of at least ``percent`` / 100."""
    num, den = percent, 100
    work = Workspace(docs.sparkSession, "similar-documents")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = work.save(shingle_sizes(docs, words), "sizes")
    classes = (sizes.where("n_shingles > 0").groupBy("mark", "mark2")
               .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))

    def compare(members: DataFrame, size: Column, data: str, run) -> DataFrame:
        # Linked sets are at most one step of den / num apart in size.
        level = F.floor(F.log(size) / math.log(den / num) + 1e-9)
        near = members.withColumn("level", F.explode(F.array(level, level + 1)))
        cells = near.withColumn("cell", F.xxhash64("group", "level")).drop("group", "level")
        block = ["cell", "part_a", "part_b"]
        # Few bytes can mean many comparisons, so the number of tasks is set here and not
        # left to adaptive execution, which would merge small partitions.
        return (pair_blocks(cells, "cell", "doc_id", BLOCK_ROWS, F.octet_length(data), BLOCK_BYTES)
                .repartition(tasks, *block).groupBy(*block).applyInPandas(run, "a long, b long"))

    total = sizes.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_shingles(docs, words, total, work))
    chained = connected_components(_chains(_rare_shared_shingles(docs, words, num, den, repeated)), work, "chains")
    repeated.unpersist()
    wanted = work.save(classes.join(chained, F.col("mark") == F.col("node")).select(
        F.col("component").alias("group"), F.col("first_id").alias("doc_id"), "mark"), "wanted")
    sketches = sizes.join(wanted, ["doc_id", "mark"]).select("group", "doc_id", "n_shingles", "sketch")
    groups = connected_components(compare(sketches, F.col("n_shingles"), "sketch", _sketch_links(num, den)), work, "groups")
    grouped = wanted.join(groups, F.col("doc_id") == F.col("node")).select(F.col("component").alias("group"), "doc_id", "mark")
    sets = work.save(_candidate_sets(docs, grouped, words), "sets")
    links = compare(sets, F.octet_length("shingles") / 8, "shingles", _block_links(num, den))
    copies = (sizes.join(classes.where("copies > 1"), ["mark", "mark2"])
              .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    reached = connected_components(links.unionAll(copies), work, "links")

    result = work.save(
        sizes.join(reached, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "result")
    work.drop("sizes", "sets", "wanted")
    return result


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(table_file(folder, "documents")), words=3, percent=90)
