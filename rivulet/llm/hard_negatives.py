"""Mine hard negatives with cover trees over norm-augmented vectors.

For each anchor, a positive is one of the best-scoring rows with its label, and hard
negatives are the best rows of other labels whose inner product lies in a window
below the positive's. Every vector gets one more entry that brings all to the same
length, so a larger inner product means a smaller distance and the triangle
inequality bounds the products of everything inside a ball.

The rows are dealt into trees of bounded size. In a tree, each point covers others
within a radius that halves from level to level; its true covering radius is kept.
A search goes into the ball with the best bound first, skips balls that lie outside
all windows or below the results so far, and takes exact products of the rest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import prepare, stored
from rivulet.llm.vectors import is_finite, scaled

TREE_ROWS = 4096
ANCHORS = 1024  # searched by one task
NODE = "slot long, parent int, node int, radius double, top double"


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Parent (-1 for the first row) and covering radius of every row, and the common length."""
    n = len(vectors)
    squares = (vectors**2).sum(axis=1)
    top = squares.max(initial=0)
    points = np.hstack([vectors, np.sqrt(top - squares)[:, None]])
    parent, radius = np.full(n, -1), np.zeros(n)
    distance = lambda i, rows: np.sqrt(np.maximum(((points[rows] - points[i])**2).sum(axis=1), 0))
    rest = np.arange(1, n)
    away = distance(0, rest)
    work = [(0, rest, away, away.max(initial=0))]
    radius[0] = away.max(initial=0)
    while work:
        centre, rows, away, level = work.pop()
        if not len(rows):
            continue
        if away.max() == 0:  # copies of the centre
            parent[rows] = centre
            continue
        near = away <= level / 2
        work.append((centre, rows[near], away[near], level / 2))
        far = rows[~near]
        while len(far):
            new, far = far[0], far[1:]
            parent[new] = centre
            away = distance(new, far)
            own = away <= level / 2
            radius[new] = away[own].max(initial=0)
            work.append((new, far[own], away[own], level / 2))
            far = far[~own]
    return parent, radius, float(top)


class Searcher:
    """Finds the best rows of a cover tree within windows of the inner product."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, parent: np.ndarray, radius: np.ndarray, top: float):
        self.vectors, self.ids, self.radius, self.top = vectors, ids, radius, top
        order = np.argsort(parent, kind="stable")
        ends = np.searchsorted(parent[order], np.arange(-1, len(parent)), side="right")
        self.children = [order[a:b] for a, b in zip(ends[:-1], ends[1:])]
        self.covers = ends[1:] > ends[:-1]  # also copies, at radius 0

    def best(self, query: np.ndarray, allowed: np.ndarray, windows: np.ndarray, most: int) -> list[np.ndarray]:
        """For each window (lowest, highest), the rows with the ``most`` largest products.

        Ties go to the smaller id. Only rows in ``allowed`` are taken.
        """
        length = float(query @ query) + self.top
        scores = np.empty(len(self.vectors))
        found = [np.empty(0, dtype=np.int64) for _ in windows]
        floors = windows[:, 0].copy()
        slack = 1e-9 * length + 1e-6
        heap: list[tuple[float, float, int]] = []

        def visit(rows: np.ndarray) -> None:
            """Take the products of rows; what they cover waits with its bounds."""
            own = scores[rows] = self.vectors[rows] @ query
            able = allowed[rows]
            for w, (_, highest) in enumerate(windows):
                fit = rows[able & (own >= floors[w]) & (own <= highest)]
                if len(fit):
                    both = np.concatenate([found[w], fit])
                    found[w] = both[np.lexsort((self.ids[both], -scores[both]))[:most]]
                    if len(found[w]) == most:
                        floors[w] = scores[found[w][-1]]
            wide = self.covers[rows]
            if wide.any():
                away = np.sqrt(np.maximum(length - 2 * own[wide], 0))
                upper = (length - np.maximum(away - self.radius[rows[wide]], 0)**2) / 2 + slack
                lower = (length - (away + self.radius[rows[wide]])**2) / 2 - slack
                for entry in zip(-upper, lower, rows[wide].tolist()):
                    heapq.heappush(heap, entry)

        visit(np.array([0]))
        while heap:
            upper, lower, node = heapq.heappop(heap)
            if ((-upper >= floors) & (lower <= windows[:, 1])).any():
                visit(self.children[node])
        return found


def _search(trees: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """The best rows of every tree for every anchor and window.

    ``anchors`` has ``slot, label, x, part`` and ``windows``, an array of products
    ``lowest, highest``. Returns ``slot, window, id, score``.
    """
    parts = anchors.agg(F.max("part")).first()[0]
    count = trees.agg(F.max("tree")).first()[0]
    if parts is None or count is None:
        return trees.sparkSession.createDataFrame([], "slot long, window int, id long, score long")

    def search(tree: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(tree) and len(some):
            tree = tree.sort_values("node")
            labels, slots = tree.label.to_numpy(), tree.slot.to_numpy()
            vectors = np.vstack(tree.x.to_numpy()).astype(float)
            searcher = Searcher(vectors, tree.id.to_numpy(), tree.parent.to_numpy(), tree.radius.to_numpy(), tree.top.iloc[0])
            for slot, label, x, windows in zip(some.slot, some.label, some.x, some.windows):
                allowed = (labels == label) & (slots != slot) if same_label else labels != label
                query = np.asarray(x, dtype=float)
                wanted = np.array([[w["lowest"], w["highest"]] for w in windows], dtype=float)
                for w, found in enumerate(searcher.best(query, allowed, wanted, most)):
                    rows += [(slot, w, searcher.ids[i], int(vectors[i] @ query)) for i in found]
        return pd.DataFrame(rows, columns=["slot", "window", "id", "score"])

    left = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts))))
    right = anchors.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(count))))
    return left.groupBy("tree", "part").cogroup(right.groupBy("tree", "part")).applyInPandas(
        search, "slot long, window int, id long, score long")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, factor: int = 256) -> DataFrame:
    """Positives and hard negatives of the anchors among labelled embeddings.

    ``vectors`` needs ``vec_id, label, embedding``; ``is_anchor`` is a condition on its
    columns. Entries become whole numbers ``floor(factor * entry)``, and a score is the
    inner product with the anchor. An anchor's positives are its ``positives`` best other
    rows of the same label. A hard negative has another label and a score from ``lowest``
    to ``highest`` percent of the positive's. Ties go to the smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, up to ``negatives`` rows for each anchor and positive.

    Rows without a label, or whose vector is null or empty or holds null or non-finite
    entries, take no part, nor do vectors of another length than most. Repeated rows are
    rows of their own: each can be the other's positive. Anchors without positives or
    without negatives in the window give no rows, as does an empty table.
    """
    prepare(vectors.sparkSession)
    rows = stored(vectors.where(is_finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
                  .select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"),
                          scaled(F.col("embedding"), factor).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
                  .withColumn("slot", F.monotonically_increasing_id()))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).collect()[:1]
    rows = rows.where(F.size("x") == (sizes[0]["size"] if sizes else 0))
    dealt = lambda n, most: F.pmod(F.xxhash64("slot"), F.lit(max(1, -(-n // most)))).cast("int")
    rows = rows.withColumn("tree", dealt(rows.count(), TREE_ROWS))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        parent, radius, top = cover_tree(np.vstack(frame.x.to_numpy()).astype(float))
        return pd.DataFrame({"slot": frame.slot, "parent": parent, "node": np.arange(len(frame)), "radius": radius, "top": top})

    nodes = rows.select("tree", "slot", "x").groupBy("tree").applyInPandas(build, NODE)
    trees = stored(rows.select("tree", "slot", "id", "label", "x").join(nodes, "slot"))

    chosen = rows.where("anchor").select("slot", F.col("id").alias("anchor_id"), "label", "x")
    chosen = chosen.withColumn("part", dealt(chosen.count(), ANCHORS))
    everything = F.array(F.struct(F.lit(float("-inf")).alias("lowest"), F.lit(float("inf")).alias("highest")))
    best = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    found = stored(_search(trees, chosen.withColumn("windows", everything), positives, same_label=True)
                   .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
                   .groupBy("slot").agg(F.sort_array(F.collect_list(F.struct(
                       "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("positives")))

    # Whole percentages of whole scores: the windows are exact.
    windows = F.transform("positives", lambda p: F.struct(
        F.ceil(F.lit(lowest) * p["positive_score"] / F.lit(100)).cast("double").alias("lowest"),
        F.floor(F.lit(highest) * p["positive_score"] / F.lit(100)).cast("double").alias("highest")))
    ranked = Window.partitionBy("slot", "window").orderBy(F.desc("score"), "id")
    return (_search(trees, chosen.join(found, "slot").withColumn("windows", windows), negatives, same_label=False)
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
            .join(chosen.select("slot", "anchor_id").join(found, "slot"), "slot")
            .withColumn("p", F.get("positives", F.col("window")))
            .select("anchor_id", "p.positive_id", "rank", F.col("id").alias("negative_id"), "p.positive_score",
                    F.col("score").alias("negative_score")))
