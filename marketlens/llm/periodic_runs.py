"""Find stretches of text that repeat with a period, and collapse them.

A run is a stretch of words in which words ``q`` apart are identical, for the smallest
such ``q``, that no neighbouring word extends. Runs of at least ``repeats`` periods and
``least`` words are reported. For each period ``p`` only places on a grid of step ``p``
are compared: a run of four periods covers three grid places in a row, so a few equal
words there are the sign of a candidate. A grammar of the texts (see ``grammar``) then
gives the exact extension of each candidate to both sides.

Words are runs of anything but ASCII white space, compared as they stand. Null, empty
and blank texts have no words and no runs, and their collapsed text is empty. Rows are
treated one by one, so repeated rows and ids do not matter; columns other than
``doc_id`` and ``text`` are ignored. Texts are handled in blocks of bounded size, except
that one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.grammar import Grammar

BLOCK_BYTES = 3 << 20
RUN = "struct<start:long,length:long,period:long>"


def _candidates(words: np.ndarray, ends: np.ndarray, periods: range) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that may start a run. ``words`` holds texts by falling length,
    ``ends[n]`` is where the texts of at least ``n`` words end."""
    places, found = [], []
    for p in periods:
        grid = words[:ends[4 * p]:p]
        equal = grid[1:] == grid[:-1]
        at = np.flatnonzero(equal[1:] & equal[:-1]) * p
        for shift in range(1, min(p, 8)):
            if not len(at):
                break
            at = at[words[at + shift] == words[at + shift + p]]
        places.append(at)
        found.append(np.full(len(at), p))
    return np.concatenate(places), np.concatenate(found)


def _within(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which stretches lie within one of ``runs`` (start, length, period)."""
    if not len(runs):
        return np.zeros(len(starts), bool)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    reach = np.append(np.maximum.accumulate(runs[:, 0] + runs[:, 1]), -1)
    return reach[np.searchsorted(runs[:, 0], starts, side="right") - 1] >= ends


def _lay_out(texts: list[np.ndarray], order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts of ``order``, by falling length, in one array, each followed by a separator
    that occurs nowhere else; where each starts; and ``ends`` as in ``_candidates``."""
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    words = np.empty(starts[-1], np.int64)
    for k, i in enumerate(order):
        words[starts[k]:starts[k + 1] - 1] = texts[i]
        words[starts[k + 1] - 1] = -1 - k
    return words, starts, starts[np.searchsorted(-sizes, -np.arange(sizes[0] + 1), side="right")]


def _octaves(longest: int) -> Iterator[range]:
    """Periods that fit four times, in ranges without a number and its multiple."""
    p = 1
    while 4 * p <= longest:
        yield range(p, min(2 * p, longest // 4 + 1))
        p *= 2


def find_runs(texts: list[np.ndarray], least: int = 6, repeats: int = 4) -> list[np.ndarray]:
    """Per text, given as numbers of words, its runs as rows (start, length, period)
    by start and period. ``repeats`` is 4 or more."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= max(least, repeats)]
    if not len(order):
        return found
    # Only texts with a candidate need a grammar.
    words, starts, ends = _lay_out(texts, order)
    hit = np.zeros(len(order), bool)
    for periods in _octaves(len(ends) - 1):
        hit[np.searchsorted(starts, _candidates(words, ends, periods)[0], side="right") - 1] = True
    order = order[hit]
    if not len(order):
        return found
    words, starts, ends = _lay_out(texts, order)
    forward, backward = (Grammar(np.append(w, -1 - len(order))) for w in (words, words[::-1]))

    runs = np.empty((0, 3), np.int64)
    for periods in _octaves(len(ends) - 1):
        at, period = _candidates(words, ends, periods)
        new = ~_within(runs, at, at + 2 * period)  # a run of a shorter period explains the others
        at, period = at[new], period[new]
        before = backward.common(len(words) - at, len(words) - at - period)
        length = before + forward.common(at, at + period) + period
        kept = length >= np.maximum(least, repeats * period)
        runs = np.concatenate([runs, np.unique(np.stack([at - before, length, period], 1)[kept], axis=0)])
    # A stretch may have been found with multiples of its period, too.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    for i, own in zip(order, np.split(runs, np.searchsorted(owner, np.arange(1, len(order))))):
        found[i] = own
    return found


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that are in no run after its first period, joined by a space."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _blocks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    block, held = [], 0
    for text in texts:
        block.append((text or b"").split())  # bytes split at ASCII white space alone
        held += len(text or b"")
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    yield block


def periodic_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of words, its ``runs`` (start, length,
    period) by start and period, and the ``collapsed`` text, in which each run keeps its
    first period only."""
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch.column("text").cast(pa.large_binary()).to_pylist()):
                sizes = [len(words) for words in block]
                flat = pa.array([w for words in block for w in words], pa.binary()).dictionary_encode()
                numbers = flat.indices.to_numpy().astype(np.int64)
                runs = find_runs(np.split(numbers, np.cumsum(sizes)[:-1]) if block else [], least, repeats)
                rows = np.concatenate([*runs, np.empty((0, 3), np.int64)])
                offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(done, len(block)), pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                        [pa.array(np.ascontiguousarray(c)) for c in rows.T], fields=list(run_type))),
                    pa.array(map(_collapse, block, runs), pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                done += len(block)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, runs array<{RUN}>, collapsed string")
