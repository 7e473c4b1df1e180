"""NumPy kernels of the isolation forest, run inside Spark tasks.

This module imports only NumPy, pandas and Arrow and is shipped to Python workers
by value, so executors need no install of the package.  Trees use heap
numbering: the children of node ``i`` are ``2i + 1`` (values <= threshold)
and ``2i + 2``.  A node row holds ``feature`` (-1 for a leaf), ``threshold``
and, for a leaf, ``path`` = depth + c(leaf size).
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa

EULER_GAMMA = 0.5772156649


def average_path_length(n: int) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def max_depth_for(psi: int) -> int:
    """Height limit of a tree grown on ``psi`` rows: ceil(log2(max(psi, 2)))."""
    return int(math.ceil(math.log2(max(psi, 2))))


def node_seed(seed: int, market: str, tree: int, node: int) -> int:
    """Stable 64-bit seed of one node's random draws."""
    digest = hashlib.blake2b(f"{seed}|{market}|{tree}|{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little")


def grow_tree(
    x: np.ndarray, market: str, tree: int, seed: int, max_depth: int
) -> list[tuple[int, int, float, float, int]]:
    """Grow one isolation tree on the rows of ``x`` (n x features).

    Returns node rows ``(node, feature, threshold, path, size)``.  A node
    splits on a feature drawn uniformly among its non-constant features, at a
    threshold drawn uniformly in [min, max); growth stops at one row, at
    identical rows, or at ``max_depth``.
    """
    nodes: list[tuple[int, int, float, float, int]] = []
    stack = [(0, 0, np.arange(x.shape[0]))]
    while stack:
        node, depth, members = stack.pop()
        size = int(members.shape[0])
        block = x[members]
        lo = block.min(axis=0) if size else np.zeros(x.shape[1])
        hi = block.max(axis=0) if size else np.zeros(x.shape[1])
        varying = np.flatnonzero(hi > lo)
        if size <= 1 or depth >= max_depth or varying.size == 0:
            nodes.append((node, -1, 0.0, depth + average_path_length(size), size))
            continue
        rng = np.random.default_rng(node_seed(seed, market, tree, node))
        feature = int(varying[rng.integers(varying.size)])
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        if threshold >= hi[feature]:
            threshold = float(lo[feature])
        nodes.append((node, feature, threshold, 0.0, size))
        go_left = block[:, feature] <= threshold
        stack.append((2 * node + 2, depth + 1, members[~go_left]))
        stack.append((2 * node + 1, depth + 1, members[go_left]))
    return nodes


def fit_group(pdf: pd.DataFrame, seed: int, features: list[str]) -> pd.DataFrame:
    """``applyInPandas`` body: one (market, tree) sample to its node rows."""
    columns = ["market", "tree", "node", "feature", "threshold", "path", "size"]
    if pdf.empty:
        return pd.DataFrame(columns=columns)
    pdf = pdf.sort_values(["ticker", "date"], kind="mergesort")
    market = str(pdf["market"].iloc[0])
    tree = int(pdf["tree"].iloc[0])
    psi = int(pdf["psi"].iloc[0])
    x = pdf[features].to_numpy(dtype=np.float64)
    rows = grow_tree(x, market, tree, seed, max_depth_for(psi))
    out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "path", "size"])
    out.insert(0, "tree", tree)
    out.insert(0, "market", market)
    return out[columns]


def pack_market(nodes: pd.DataFrame, trees: int) -> dict:
    """One market's node rows as dense arrays (trees x slots), with its ``psi``."""
    slots = int(nodes["node"].max()) + 1
    feature = np.full((trees, slots), -1, dtype=np.int16)
    threshold = np.zeros((trees, slots), dtype=np.float64)
    path = np.zeros((trees, slots), dtype=np.float64)
    at = nodes["tree"].to_numpy(dtype=np.int64), nodes["node"].to_numpy(dtype=np.int64)
    feature[at] = nodes["feature"].to_numpy(dtype=np.int16)
    threshold[at] = nodes["threshold"].to_numpy(dtype=np.float64)
    path[at] = nodes["path"].to_numpy(dtype=np.float64)
    # A tree's first node holds its whole sample.
    return {"feature": feature, "threshold": threshold, "path": path, "psi": int(nodes["size"].max())}


def pack_forest(nodes: pd.DataFrame, trees: int) -> dict[str, dict]:
    """The packed trees of every market."""
    return {str(m): pack_market(group, trees) for m, group in nodes.groupby("market", sort=True)}


def mean_path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Mean over trees of depth + c(leaf size) for each row of ``x``."""
    feature, threshold, path = forest["feature"], forest["threshold"], forest["path"]
    trees = feature.shape[0]
    n = x.shape[0]
    tree_ix = np.arange(trees)[:, None]
    row_ix = np.arange(n)[None, :]
    idx = np.zeros((trees, n), dtype=np.int64)
    while True:
        f = feature[tree_ix, idx]
        internal = f >= 0
        if not internal.any():
            break
        value = x[row_ix, np.where(internal, f, 0)]
        right = value > threshold[tree_ix, idx]
        idx = np.where(internal, 2 * idx + 1 + right, idx)
    h = path[tree_ix, idx]
    total = np.zeros(n, dtype=np.float64)
    for t in range(trees):
        total += h[t]
    return total / trees


def raw_scores(mean_h: np.ndarray, psi: int) -> np.ndarray:
    """-2^(-mean h / c(psi)); -0.5 when psi = 1.  Lower is more anomalous."""
    if psi <= 1:
        return np.full(mean_h.shape, -0.5)
    return -np.power(2.0, -mean_h / average_path_length(psi))


def score_batches(batches, forest_by_market, features):
    """``mapInPandas`` body: add ``raw_score`` to every row of every batch."""
    for pdf in batches:
        if pdf.empty:
            yield pdf.assign(raw_score=pd.Series(dtype="float64"))
            continue
        out = np.empty(len(pdf), dtype=np.float64)
        markets = pdf["market"].to_numpy()
        for market in pd.unique(markets):
            mask = markets == market
            x = pdf.loc[mask, features].to_numpy(dtype=np.float64)
            forest = forest_by_market[str(market)]
            out[mask] = raw_scores(mean_path_lengths(x, forest), forest["psi"])
        yield pdf.assign(raw_score=out)


def score_sorted(batches, features, trees):
    """``mapInArrow`` body: rows scored with the trees that come just before them.

    Each group of equal ``market`` and ``group`` has tree nodes in ``node``,
    followed by rows in ``row``.  Groups without trees give nothing.
    """
    current, nodes, forest = None, [], None
    for batch in batches:
        market, group = batch.column("market").to_pylist(), batch.column("group").to_pylist()
        keys = list(zip(market, group))
        is_row = batch.column("row").is_valid().to_numpy(zero_copy_only=False)
        starts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if keys[start] != current:
                current, nodes, forest = keys[start], [], None
            first_row = start + int((~is_row[start:end]).sum())
            if first_row > start:
                part = batch.column("node").slice(start, first_row - start)
                nodes.append(pa.RecordBatch.from_struct_array(part).to_pandas())
            if first_row == end:
                continue
            if nodes:
                forest, nodes = pack_market(pd.concat(nodes), trees), []
            if forest is None:
                continue
            rows = pa.RecordBatch.from_struct_array(batch.column("row").slice(first_row, end - first_row))
            x = np.column_stack([rows.column(c).to_numpy(zero_copy_only=False) for c in features])
            scores = raw_scores(mean_path_lengths(x, forest), forest["psi"])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(scores)], names=[*rows.schema.names, "raw_score"]
            )
