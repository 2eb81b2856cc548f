"""Rolling long-only allocation: calendars, lookback windows, moments,
candidate portfolios and the efficient frontier, for many baskets and
rebalance dates at once.

Layout and cost at scale:

* ``complete_dates`` joins monthly returns to basket members and keeps months
  where every member has a return; one row per basket and month carries the
  members' returns as aligned arrays.
* The rebalance calendar is built from parameters (a couple of dozen dates),
  so windows are a broadcast range join against it, with no shuffle of the
  return rows.
* Moments are exact sample statistics computed with ``covar_samp`` per member
  pair: the rows of a window are shuffled once, then exploded into their k*k
  pairs and aggregated where they are; no self-join is needed.
* The frontier is the only Python step: ``mapInPandas`` over moment rows, each
  row solved independently and exactly (``functions.frontier``). Moment rows are
  tiny (k means and a k*k matrix), so no raw return row crosses into Python.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.frontier import frontier_weights

ANCHOR = dt.date(2014, 10, 31)
CALENDAR_END = dt.date(2024, 10, 31)
STEP_MONTHS = 6
LOOKBACK_YEARS = 5
N_CANDIDATES = 100_000
N_POINTS = 100
PERIODS = 12
SEED = 42
TIE_TOL = 1e-9


def rebalance_calendar(spark: SparkSession, anchor: dt.date = ANCHOR, end: dt.date = CALENDAR_END,
                       step: int = STEP_MONTHS, years: int = LOOKBACK_YEARS) -> DataFrame:
    """Rebalance dates ``anchor + step*k`` months (each offset from the anchor,
    clamped to the month's end) up to ``end``, with the first day of the month
    ``years`` before as ``sample_start``."""
    months = (end.year - anchor.year) * 12 + (end.month - anchor.month)
    n = months // step + 1
    as_of = F.add_months(F.lit(anchor), (F.col("id") * step).cast("int"))
    cal = spark.range(n).select(as_of.alias("as_of")).filter(F.col("as_of") <= F.lit(end))
    return cal.select("as_of", F.trunc(F.add_months("as_of", -12 * years), "month").alias("sample_start"))


def complete_dates(returns: DataFrame, members: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Months on which every member of a basket has a log return; members and
    returns as aligned arrays in ascending ticker order."""
    r = returns.filter(F.col("log_ret").isNotNull()).select("ticker", "date", "log_ret")
    m = members.select(*keys, "ticker", F.col("size").cast("long").alias("size"))
    joined = r.join(m, "ticker")
    grouped = joined.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("n"), F.first("size").alias("size"),
        F.sort_array(F.collect_list(F.struct("ticker", "log_ret"))).alias("rets"),
    )
    return grouped.filter(F.col("n") == F.col("size")).select(
        *keys, "date", F.col("rets.ticker").alias("tickers"), F.col("rets.log_ret").alias("log_rets")
    )


def lookback_sample(complete: DataFrame, calendar: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Complete rows inside each rebalance window (both ends inclusive). The
    calendar is a handful of parameter-built rows, so it is broadcast."""
    cal = F.broadcast(calendar.select("as_of", "sample_start"))
    cond = (complete["date"] >= cal["sample_start"]) & (complete["date"] <= cal["as_of"])
    return complete.join(cal, cond).select(*keys, "as_of", "date", "tickers", "log_rets")


def basket_moments(sample: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Mean vector and sample covariance matrix per basket and date. The months of a
    window are brought together before they are exploded into pairs: a month of k members
    is one row, but each task that held some of the months would pass on k*k partial sums."""
    k = F.size("log_rets")
    idx = F.sequence(F.lit(0), k - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(idx, lambda j: F.struct(
        i.alias("i"), j.alias("j"), F.col("tickers")[i].alias("asset"),
        F.col("log_rets")[i].alias("xi"), F.col("log_rets")[j].alias("xj")))))
    windows = sample.repartition(*keys, "as_of")
    exploded = windows.select(*keys, "as_of", F.explode(pairs).alias("p"))
    # The asset follows from i. As a key it leaves only numbers to aggregate, which needs no sort.
    stats = exploded.groupBy(*keys, "as_of", "p.i", "p.j", "p.asset").agg(
        F.covar_samp("p.xi", "p.xj").alias("cov"), F.avg("p.xi").alias("mean_i"), F.count(F.lit(1)).alias("n_obs"),
    )
    packed = stats.groupBy(*keys, "as_of").agg(
        (F.max("i") + 1).alias("k"), F.max("n_obs").alias("n_obs"),
        F.sort_array(F.collect_list(F.struct("i", "j", "asset", "cov", "mean_i"))).alias("entries"),
    )
    kk = F.col("k")
    rows = F.sequence(F.lit(0), kk - 1)
    assets = F.transform(rows, lambda i: F.col("entries")[i * kk + i]["asset"])
    mu = F.transform(rows, lambda i: F.col("entries")[i * kk + i]["mean_i"])
    cov = F.transform(rows, lambda i: F.transform(rows, lambda j: F.col("entries")[i * kk + j]["cov"]))
    return packed.filter(F.col("n_obs") >= 2).select(
        *keys, "as_of", assets.alias("assets"), "n_obs", mu.alias("mu"), cov.alias("cov")
    )


def covariance_long(moments: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Every ordered member pair's covariance, in long form."""
    rows = moments.select(*keys, "as_of", "assets", F.posexplode("cov").alias("i", "row"))
    cells = rows.select(*keys, "as_of", "assets", "i", F.posexplode("row").alias("j", "cov"))
    return cells.select(
        *keys, "as_of", F.col("assets")[F.col("i")].alias("asset_a"), F.col("assets")[F.col("j")].alias("asset_b"),
        "cov",
    )


def rate_asof(rates: DataFrame, calendar: DataFrame, sheet: str = "GBP_1M") -> DataFrame:
    """Latest dated rate row of ``sheet`` inside each window (largest row
    number on a date tie); ``rf_annual = rate_pct / 100``, null if missing."""
    r = rates.filter((F.col("sheet") == sheet) & F.col("date").isNotNull()).select("date", "row_no", "rate_pct")
    cal = calendar.select("as_of", "sample_start")
    joined = F.broadcast(cal).join(r, (r["date"] >= cal["sample_start"]) & (r["date"] <= cal["as_of"]))
    last = joined.groupBy("as_of").agg(F.max(F.struct("date", "row_no", "rate_pct")).alias("last"))
    return last.select("as_of", F.col("last.date").alias("rate_date"), (F.col("last.rate_pct") / 100).alias("rf_annual"))


# ---------------------------------------------------------------------------
# Portfolio arithmetic on array columns (stays in the JVM)


def dot(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def quad_form(w: F.Column, cov: F.Column) -> F.Column:
    """w' C w for an array ``w`` and a matrix ``C`` given as array of rows."""
    return dot(F.transform(cov, lambda row: dot(row, w)), w)


def annual_return(w: F.Column, mu: F.Column, periods: int = PERIODS) -> F.Column:
    return periods * dot(w, mu)


def annual_risk(w: F.Column, cov: F.Column, periods: int = PERIODS) -> F.Column:
    return F.sqrt(F.greatest(F.lit(0.0), periods * quad_form(w, cov)))


def _chunk_rng(seed: int, key_values: tuple, chunk: int) -> np.random.Generator:
    """Counter-based generator for one chunk of one basket and date: the same
    (seed, keys, chunk) always gives the same draws, wherever it runs."""
    digest = hashlib.blake2b(repr((seed, key_values, chunk)).encode("utf-8"), digest_size=16).digest()
    return np.random.Generator(np.random.Philox(key=int.from_bytes(digest, "little")))


def _draw_weights(seed: int, key_values: tuple, chunk: int, rows: int, k: int) -> np.ndarray:
    """``rows`` x ``k`` uniform draws on (0, 1), each row divided by its sum."""
    u = (_chunk_rng(seed, key_values, chunk).integers(0, 2 ** 53, size=(rows, k)) + 0.5) / float(2 ** 53)
    return u / u.sum(axis=1, keepdims=True)


def _stats(w: np.ndarray, mu: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ret = PERIODS * (w @ mu)
    risk = np.sqrt(np.clip(PERIODS * np.einsum("ti,ij,tj->t", w, cov, w), 0.0, None))
    return ret, risk


def _chunks(moments: DataFrame, n: int, chunk: int, keys: tuple[str, ...]) -> DataFrame:
    """One row per (basket, date, chunk of ids), spread over tasks so that no
    basket's candidates are generated in a single task."""
    n_chunks = -(-n // chunk)
    rows = moments.select(*keys, "as_of", "mu", "cov",
                          F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk"))
    return _spread(rows, keys)


def _spread(chunks: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Deal out chunks by key. They are tiny until their candidates are drawn, so the number
    of partitions is stated; adaptive execution would merge them into one task."""
    return chunks.repartition(4 * chunks.sparkSession.sparkContext.defaultParallelism, *keys, "as_of", "chunk")


def _candidate_schema(moments: DataFrame, keys: tuple[str, ...]) -> T.StructType:
    return T.StructType([moments.schema[k] for k in keys] + [
        T.StructField("as_of", T.DateType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("ret", T.DoubleType()),
        T.StructField("risk", T.DoubleType()),
    ])


def candidate_portfolios(moments: DataFrame, n: int = N_CANDIDATES, seed: int = SEED,
                         keys: tuple[str, ...] = ("basket_id",), chunk: int = 5_000) -> DataFrame:
    """``n`` random long-only portfolios per moments row: k uniform draws on
    (0, 1) divided by their sum (not uniform on the simplex), with annualised
    return and risk. Ids are generated in chunks; each chunk's draws come from
    a counter-based generator keyed by (seed, basket keys, date, chunk), so the
    table is reproducible and independent of partitioning, and the work of one
    basket spreads over many tasks. NumPy evaluates each chunk in one batch
    and hands it to Spark as Arrow arrays, with no per-row Python objects."""
    keys = tuple(keys)
    schema = _candidate_schema(moments, keys)

    def generate(batches):
        for batch in batches:
            types = {name: batch.schema.field(name).type for name in (*keys, "as_of")}
            for row in batch.to_pylist():
                mu = np.asarray(row["mu"], dtype=float)
                cov = np.asarray(row["cov"], dtype=float)
                key_values = tuple(row[k] for k in keys) + (str(row["as_of"]),)
                first = int(row["chunk"]) * chunk
                rows = min(chunk, n - first)
                if rows <= 0:
                    continue
                k = len(mu)
                w = _draw_weights(seed, key_values, int(row["chunk"]), rows, k)
                ret, risk = _stats(w, mu, cov)
                offsets = pa.array(np.arange(0, rows * k + 1, k, dtype=np.int32))
                cols = [pa.array([row[c]] * rows, type=types[c]) for c in keys]
                cols += [pa.array([row["as_of"]] * rows, type=types["as_of"]),
                         pa.array(np.arange(first, first + rows, dtype=np.int64)),
                         pa.ListArray.from_arrays(offsets, pa.array(w.ravel())),
                         pa.array(ret), pa.array(risk)]
                yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in schema.fields])

    return _chunks(moments, n, chunk, keys).mapInArrow(generate, schema)


def corner_portfolios(moments: DataFrame, keys: tuple[str, ...] = ("basket_id",), first_id: int = N_CANDIDATES) -> DataFrame:
    """One portfolio wholly in each member, ids ``first_id + i``."""
    rows = moments.select(*keys, "as_of", "mu", "cov", F.posexplode("mu").alias("i", "_m"))
    slots = F.sequence(F.lit(0), F.size("mu") - 1)
    weights = F.transform(slots, lambda j: F.when(j == F.col("i"), F.lit(1.0)).otherwise(F.lit(0.0)))
    out = rows.select(*keys, "as_of", "mu", "cov", (F.col("i") + first_id).cast("long").alias("portfolio_id"),
                      weights.alias("weights"))
    return with_stats(out, keys)


def with_stats(portfolios: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Attach annualised ``ret`` and ``risk`` from the row's ``mu`` and ``cov``."""
    return portfolios.select(
        *keys, "as_of", "portfolio_id", "weights",
        annual_return(F.col("weights"), F.col("mu")).alias("ret"),
        annual_risk(F.col("weights"), F.col("cov")).alias("risk"),
    )


def with_simple_sharpe(portfolios: DataFrame) -> DataFrame:
    """Return over risk with no rate subtracted; null when risk is 0."""
    return portfolios.withColumn("sharpe", F.when(F.col("risk") != 0, F.col("ret") / F.col("risk")))


def target_grid(moments: DataFrame, points: int = N_POINTS, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """``points`` evenly spaced annual targets from ``12 min(mu)`` to ``12 max(mu)``."""
    lo = PERIODS * F.array_min("mu")
    hi = PERIODS * F.array_max("mu")
    p = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    rows = moments.select(*keys, "as_of", lo.alias("lo"), hi.alias("hi"), p)
    target = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(
        F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    return rows.select(*keys, "as_of", F.col("point").cast("int").alias("point"), target.alias("target"))


def _frontier_schema(moments: DataFrame, keys: tuple[str, ...]) -> T.StructType:
    fields = [moments.schema[k] for k in keys] + [
        T.StructField("as_of", T.DateType()),
        T.StructField("point", T.IntegerType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("risk", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
    return T.StructType(fields)


def efficient_frontier(moments: DataFrame, points: int = N_POINTS, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Long-only minimum-risk weights for every target of every moments row. A
    target without a solution is an error.

    Each moments row is an independent problem, so the rows are solved where
    they are with ``mapInPandas``: no shuffle, and a task only ever holds the
    moments of the rows in its Arrow batch.
    """
    keys = tuple(keys)
    schema = _frontier_schema(moments, keys)

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                mu = np.asarray(row.mu, dtype=float) * PERIODS
                cov = np.array([np.asarray(r, dtype=float) for r in row.cov]) * PERIODS
                lo, hi = mu.min(), mu.max()
                grid = lo + np.arange(points) * (hi - lo) / (points - 1)
                grid[-1] = hi
                w, var = frontier_weights(mu, cov, grid)
                if np.isnan(var).any():
                    name = ", ".join(f"{k} {getattr(row, k)}" for k in keys)
                    raise ValueError(f"no portfolio for {np.isnan(var).sum()} of {points} targets: {name}, as of {row.as_of}")
                risk = np.sqrt(np.clip(var, 0.0, None))
                frame = pd.DataFrame({
                    "point": np.arange(points, dtype=np.int32), "target": grid, "risk": risk,
                    "weights": [list(x) for x in w],
                })
                for k in keys:
                    frame[k] = getattr(row, k)
                frame["as_of"] = row.as_of
                out.append(frame[[f.name for f in schema.fields]])
            if out:
                yield pd.concat(out, ignore_index=True)

    src = moments.select(*keys, "as_of", "mu", "cov")
    return src.mapInPandas(solve, schema)


def _group(keys: tuple[str, ...]) -> Window:
    return Window.partitionBy(*keys, "as_of")


def min_variance_portfolio(frontier: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Lowest grid point whose risk is within 1e-9 relative of the least risk."""
    least = F.min("risk").over(_group(keys))
    near = frontier.withColumn("_least", least).filter(F.col("risk") <= F.col("_least") * (1 + TIE_TOL))
    first = F.row_number().over(_group(keys).orderBy("point"))
    return near.withColumn("_r", first).filter(F.col("_r") == 1).select(
        *keys, "as_of", "point", "target", "risk", "weights"
    )


def max_sharpe_portfolio(frontier: DataFrame, rate: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Grid point with the largest ``(target - rf_annual) / risk`` over the
    whole grid; the lowest point among those within 1e-9 relative."""
    r = rate.filter(F.col("rf_annual").isNotNull()).select("as_of", "rf_annual")
    f = frontier.join(F.broadcast(r), "as_of").filter(F.col("risk") > 0)
    f = f.withColumn("sharpe", (F.col("target") - F.col("rf_annual")) / F.col("risk"))
    best = F.max("sharpe").over(_group(keys))
    near = f.withColumn("_best", best).filter(F.col("sharpe") >= F.col("_best") - TIE_TOL * F.abs("_best"))
    first = F.row_number().over(_group(keys).orderBy("point"))
    return near.withColumn("_r", first).filter(F.col("_r") == 1).select(
        *keys, "as_of", "point", "target", "risk", "rf_annual", "sharpe", "weights"
    )


def efficient_branch(frontier: DataFrame, min_var: DataFrame, max_sharpe: DataFrame,
                     keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Frontier points from the minimum-variance point upward, flagged."""
    mv = min_var.select(*keys, "as_of", F.col("point").alias("_mv"))
    ms = max_sharpe.select(*keys, "as_of", F.col("point").alias("_ms"))
    f = frontier.join(mv, [*keys, "as_of"]).join(ms, [*keys, "as_of"], "left")
    f = f.filter(F.col("point") >= F.col("_mv"))
    return f.select(
        *keys, "as_of", "point", "target", "risk",
        (F.col("point") == F.col("_mv")).alias("is_min_variance"),
        F.coalesce(F.col("point") == F.col("_ms"), F.lit(False)).alias("is_max_sharpe"),
    )


def capital_allocation_line(max_sharpe: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    return max_sharpe.select(
        *keys, "as_of", F.col("rf_annual").alias("intercept"),
        ((F.col("target") - F.col("rf_annual")) / F.col("risk")).alias("slope"),
        F.col("risk").alias("end_risk"), F.col("target").alias("end_return"),
    )


def allocation_history(min_var: DataFrame, max_sharpe: DataFrame, moments: DataFrame,
                       keys: tuple[str, ...] = ("basket_id",), ticker_col: str = "ticker") -> DataFrame:
    """Weights of both chosen portfolios per member, rounded half to even to
    six places."""
    chosen = min_var.select(*keys, "as_of", F.lit("min_variance").alias("kind"), "weights").unionByName(
        max_sharpe.select(*keys, "as_of", F.lit("max_sharpe").alias("kind"), "weights"))
    chosen = chosen.join(moments.select(*keys, "as_of", "assets"), [*keys, "as_of"])
    rows = chosen.select(*keys, "as_of", "kind", F.explode(F.arrays_zip(
        F.col("assets").alias("ticker"), F.col("weights").alias("weight"))).alias("z"))
    return rows.select(*keys, "as_of", "kind", F.col("z.ticker").alias(ticker_col),
                       F.bround("z.weight", 6).alias("weight"))


def portfolio_stats(history: DataFrame, moments: DataFrame, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Return and risk of each chosen portfolio at its rounded weights."""
    packed = history.groupBy(*keys, "as_of", "kind").agg(
        F.map_from_entries(F.collect_list(F.struct("ticker", "weight"))).alias("wmap"))
    j = packed.join(moments.select(*keys, "as_of", "assets", "mu", "cov"), [*keys, "as_of"])
    w = F.transform("assets", lambda a: F.coalesce(F.col("wmap")[a], F.lit(0.0)))
    j = j.withColumn("w", w)
    return j.select(
        *keys, "as_of", "kind", annual_return(F.col("w"), F.col("mu")).alias("ret"),
        annual_risk(F.col("w"), F.col("cov")).alias("risk"),
        F.aggregate("w", F.lit(0.0), lambda acc, x: acc + x).alias("weight_sum"),
    )


def _bucket_points(ret: np.ndarray, lo: float, hi: float, points: int) -> list[tuple[int, np.ndarray]]:
    """(point, mask) for every grid point whose bucket |ret - target| <= h/2
    holds at least one of ``ret``."""
    h = (hi - lo) / (points - 1)
    out = []
    if h > 0:
        nearest = np.floor((ret - lo) / h + 0.5).astype(np.int64)
        for p in np.unique(np.concatenate([nearest - 1, nearest, nearest + 1])):
            if 0 <= p < points:
                t = hi if p == points - 1 else lo + p * (hi - lo) / (points - 1)
                mask = np.abs(ret - t) <= h / 2
                if mask.any():
                    out.append((int(p), mask))
    else:
        mask = np.abs(ret - lo) <= 0
        if mask.any():
            out.extend((p, mask) for p in range(points))
    return out


def sampled_frontier(moments: DataFrame, n: int = N_CANDIDATES, seed: int = SEED, points: int = N_POINTS,
                     keys: tuple[str, ...] = ("basket_id",), chunk: int = 5_000) -> DataFrame:
    """Least sampled risk per target bucket over the same candidates as
    ``candidate_portfolios`` (draws and corners). Each chunk is reduced to at
    most ``points`` partial rows (count and least risk per bucket) inside its
    task, so the candidate rows are never materialised or shuffled; a
    ``groupBy`` then combines the partials."""
    keys = tuple(keys)
    schema = T.StructType([moments.schema[k] for k in keys] + [
        T.StructField("as_of", T.DateType()), T.StructField("point", T.IntegerType()),
        T.StructField("target", T.DoubleType()), T.StructField("n", T.LongType()),
        T.StructField("risk", T.DoubleType()),
    ])
    n_chunks = -(-n // chunk)

    def reduce_chunks(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                mu = np.asarray(row.mu, dtype=float)
                cov = np.array([np.asarray(r, dtype=float) for r in row.cov])
                key_values = tuple(getattr(row, k) for k in keys) + (str(row.as_of),)
                c = int(row.chunk)
                if c < n_chunks:
                    rows = min(chunk, n - c * chunk)
                    w = _draw_weights(seed, key_values, c, rows, len(mu))
                else:
                    w = np.eye(len(mu))
                ret, risk = _stats(w, mu, cov)
                lo, hi = PERIODS * mu.min(), PERIODS * mu.max()
                for p, mask in _bucket_points(ret, lo, hi, points):
                    t = hi if p == points - 1 else lo + p * (hi - lo) / (points - 1)
                    out.append(tuple(getattr(row, k) for k in keys) + (row.as_of, p, t, int(mask.sum()),
                                                                        float(risk[mask].min())))
            if out:
                yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    chunks = moments.select(*keys, "as_of", "mu", "cov",
                            F.explode(F.sequence(F.lit(0), F.lit(n_chunks))).alias("chunk"))
    partial = _spread(chunks, keys).mapInPandas(reduce_chunks, schema)
    return partial.groupBy(*keys, "as_of", "point").agg(
        F.first("target").alias("target"), F.sum("n").alias("n_candidates"), F.min("risk").alias("best_risk"))


def sampled_frontier_from(candidates: DataFrame, moments: DataFrame, points: int = N_POINTS,
                     keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Least sampled risk per target bucket ``|ret - target| <= h / 2``.

    Each candidate is assigned to its nearest grid point (and the neighbours,
    for rows exactly on a bucket edge) by arithmetic, so no join against the
    grid is needed; the aggregation is partial before the shuffle.
    """
    lo = PERIODS * F.array_min("mu")
    hi = PERIODS * F.array_max("mu")
    bounds = moments.select(*keys, "as_of", lo.alias("lo"), hi.alias("hi"))
    c = candidates.join(bounds, [*keys, "as_of"])
    h = (F.col("hi") - F.col("lo")) / (points - 1)
    nearest = F.floor((F.col("ret") - F.col("lo")) / h + 0.5).cast("int")
    near = F.when(h > 0, F.array(nearest - 1, nearest, nearest + 1)).otherwise(F.sequence(F.lit(0), F.lit(points - 1)))
    c = c.select(*keys, "as_of", "ret", "risk", "lo", "hi", F.explode(near).alias("point"))
    target = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(
        F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    c = c.filter((F.col("point") >= 0) & (F.col("point") < points)).withColumn("target", target)
    c = c.filter(F.abs(F.col("ret") - F.col("target")) <= (F.col("hi") - F.col("lo")) / (points - 1) / 2)
    return c.groupBy(*keys, "as_of", "point").agg(
        F.first("target").alias("target"), F.count(F.lit(1)).alias("n_candidates"), F.min("risk").alias("best_risk")
    ).withColumn("point", F.col("point").cast("int"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the steps that SQL can state exactly.

CALENDAR_CTE = """
calendar AS (
  SELECT as_of, CAST(date_trunc('month', as_of - INTERVAL 5 YEAR) AS DATE) AS sample_start FROM (
    SELECT CAST(DATE '2014-10-31' + to_months(CAST(6 * k AS INTEGER)) AS DATE) AS as_of FROM range(0, 21) t(k)
  ) WHERE as_of <= DATE '2024-10-31'
)"""

COMPLETE_DATES_CTE = """
complete_dates AS (
  SELECT basket_id, date, tickers, log_rets FROM (
    SELECT m.basket_id, r.date, list(r.ticker ORDER BY r.ticker) AS tickers,
           list(r.log_ret ORDER BY r.ticker) AS log_rets, count(*) AS n, max(m.size) AS size
    FROM monthly_returns r JOIN basket_members m ON r.ticker = m.ticker
    WHERE r.log_ret IS NOT NULL GROUP BY m.basket_id, r.date
  ) WHERE n = size
),
lookback AS (
  SELECT c.basket_id, k.as_of, c.date, c.tickers, c.log_rets
  FROM complete_dates c JOIN calendar k ON c.date BETWEEN k.sample_start AND k.as_of
),
lookback_cells AS (
  SELECT basket_id, as_of, date, tickers, i, log_rets[i] AS x
  FROM (SELECT *, unnest(range(1, len(log_rets) + 1)) AS i FROM lookback)
),
pair_cov AS (
  SELECT a.basket_id, a.as_of, a.i, b.i AS j, covar_samp(a.x, b.x) AS cov, avg(a.x) AS mean_i,
         count(*) AS n_obs, any_value(a.tickers) AS tickers
  FROM lookback_cells a JOIN lookback_cells b
    ON a.basket_id = b.basket_id AND a.as_of = b.as_of AND a.date = b.date
  GROUP BY a.basket_id, a.as_of, a.i, b.i
),
cov_rows AS (
  SELECT basket_id, as_of, i, list(cov ORDER BY j) AS row, max(CASE WHEN i = j THEN mean_i END) AS mu_i,
         max(n_obs) AS n_obs, any_value(tickers) AS tickers
  FROM pair_cov GROUP BY basket_id, as_of, i
),
moments AS (
  SELECT basket_id, as_of, any_value(tickers) AS assets, max(n_obs) AS n_obs,
         list(mu_i ORDER BY i) AS mu, list(row ORDER BY i) AS cov
  FROM cov_rows GROUP BY basket_id, as_of HAVING max(n_obs) >= 2
)"""


def _allocation_sql():
    from marketlens.operators.features import CLEAN_BARS_CTE, MONTHLY_BARS_CTE, _with
    from marketlens.sources.master import BASKET_MEMBERS_CTE
    from marketlens.sources.rates import PARSED_RATES_CTE

    return _with(CLEAN_BARS_CTE, PARSED_RATES_CTE, MONTHLY_BARS_CTE, BASKET_MEMBERS_CTE, CALENDAR_CTE,
                 COMPLETE_DATES_CTE)


_ALLOCATION_BASE = _allocation_sql()

REBALANCE_CALENDAR_SQL = "WITH " + CALENDAR_CTE + "\nSELECT * FROM calendar"
COMPLETE_DATES_SQL = _ALLOCATION_BASE + "\nSELECT * FROM complete_dates"
LOOKBACK_SAMPLE_SQL = _ALLOCATION_BASE + "\nSELECT * FROM lookback"
BASKET_MOMENTS_SQL = _ALLOCATION_BASE + "\nSELECT * FROM moments"
COVARIANCE_MATRIX_SQL = _ALLOCATION_BASE + """
SELECT p.basket_id, p.as_of, p.tickers[p.i] AS asset_a, p.tickers[p.j] AS asset_b, p.cov
FROM pair_cov p JOIN moments m ON p.basket_id = m.basket_id AND p.as_of = m.as_of"""
RATE_ASOF_SQL = _ALLOCATION_BASE + """
SELECT k.as_of, arg_max(r.date, (r.date, r.row_no)) AS rate_date,
       arg_max(r.rate_pct, (r.date, r.row_no)) / 100 AS rf_annual
FROM calendar k JOIN rates r ON r.sheet = 'GBP_1M' AND r.date IS NOT NULL
  AND r.date BETWEEN k.sample_start AND k.as_of
GROUP BY k.as_of"""
TARGET_RETURNS_SQL = _ALLOCATION_BASE + """
SELECT basket_id, as_of, CAST(p AS INTEGER) AS point,
  CASE WHEN p = 99 THEN 12 * list_max(mu) ELSE 12 * list_min(mu) + p * (12 * list_max(mu) - 12 * list_min(mu)) / 99 END
    AS target
FROM moments, range(0, 100) t(p)"""
CORNER_PORTFOLIOS_SQL = _ALLOCATION_BASE + """
SELECT basket_id, as_of, CAST(100000 + i - 1 AS BIGINT) AS portfolio_id,
  list_transform(range(1, len(mu) + 1), lambda j: CASE WHEN j = i THEN 1.0 ELSE 0.0 END) AS weights,
  12 * mu[i] AS ret, sqrt(12 * cov[i][i]) AS risk
FROM (SELECT *, unnest(range(1, len(mu) + 1)) AS i FROM moments)"""
