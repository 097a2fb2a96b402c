"""Exact k-nearest-neighbour search without a cross join.

The training points are cut into boxes: each box is halved at the median of the feature that spreads
most in it, until boxes are small enough. The plan:

1. Search each query's own box: its k-th distance there is an upper bound on the true one.
2. Search every other box that isn't farther away than this bound; all others are skipped.
3. Keep the k best candidates per query, ordered by (distance, training id).

Box searches are cogrouped batches evaluated with NumPy, which cut the box into small cells and skip cells
in the same way. Queries sent to one box are split into chunks of about ``query_chunk`` (the box is copied
to each chunk), so no task holds an unbounded group. Tasks get the cuts and bounds of all boxes, one small
row for every ``box_size`` points, and look for boxes within reach in groups of neighbouring ones first.
Training points whose ``exclude`` value equals the query's are never neighbours (the query itself in
leave-one-out, or the query's own fold in cross-validation).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_OUT = "q long, t long, d double, y double"
#: Distances from queries to boxes that a task works out at a time.
CELLS = 4_000_000
#: Points in a cell of a box.
CELL_SIZE = 256
#: Points per box, on average, from which the cuts are worked out. Cuts only decide how points are dealt.
SAMPLE_SIZE = 1024


class Boxes:
    """A tree of cuts. Node 1 is the whole space; node i is cut into nodes 2i and 2i + 1."""

    def __init__(self, n_features: int):
        self.n_features, self.depth = n_features, 0
        self.features, self.cuts = np.zeros(1, np.int64), np.full(1, np.inf)

    def place(self, points: np.ndarray) -> np.ndarray:
        """The box of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.features[node]] > self.cuts[node])
        return node

    def halve(self, points: DataFrame, names: Sequence[str]) -> None:
        """Cut every box at the median of its widest feature (5th to 95th percentile), or, where all
        features are narrow, leave it whole as its first half."""
        spread = [F.percentile_approx(name, [0.05, 0.5, 0.95], 1000).alias(name) for name in names]
        extent = [F.max(name).alias(f"_{name}") for name in names]
        rows = points.groupBy(self.column(names).alias("box")).agg(*spread, *extent).collect()
        features, cuts = np.zeros(2 << self.depth, np.int64), np.full(2 << self.depth, np.inf)
        features[:len(self.features)], cuts[:len(self.cuts)] = self.features, self.cuts
        for row in rows:
            # a cut at the largest value would leave one half empty
            width = [high - low if middle < row[f"_{name}"] else -1.0 for name in names for low, middle, high in [row[name]]]
            widest = int(np.argmax(width))
            if width[widest] >= 0:
                features[row.box], cuts[row.box] = widest, row[names[widest]][1]
        self.features, self.cuts, self.depth = features, cuts, self.depth + 1

    def column(self, names: Sequence[str]) -> Column:
        """The box of each row of a table with these feature columns."""
        @F.pandas_udf("long")
        def box(*features: pd.Series) -> pd.Series:
            return pd.Series(self.place(np.column_stack([f.to_numpy(dtype=float) for f in features])))

        return box(*names)


def within_reach(low: np.ndarray, high: np.ndarray, points: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Which boxes (bounds ``low`` to ``high``) are no farther from each point than its ``reach``."""
    square = np.zeros((len(points), len(low)))
    for lower, upper, x in zip(low.T, high.T, points.T):
        gap = np.maximum(np.maximum(lower - x[:, None], x[:, None] - upper), 0)
        square += gap * gap
    return np.sqrt(square) <= reach[:, None] * (1 + 1e-9)


def _other_boxes(ids: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> Callable[..., Column]:
    """The boxes that a query has to look at besides its own, from its own box, reach and features.

    Boxes with a common node half-way up the tree of cuts form a group, and only groups within reach are
    looked into.
    """
    _, group = np.unique(ids >> depth // 2, return_inverse=True)
    groups = [np.flatnonzero(group == g) for g in range(group.max() + 1)]
    group_low, group_high = (np.array([side(bound[g], axis=0) for g in groups]) for side, bound in ((np.min, low), (np.max, high)))

    @F.pandas_udf("array<long>")
    def others(own: pd.Series, reach: pd.Series, *features: pd.Series) -> pd.Series:
        points = np.column_stack([f.to_numpy(dtype=float) for f in features])
        radius, mine, found = reach.to_numpy(dtype=float), own.to_numpy(), []
        step = max(1, CELLS // max(len(groups), *map(len, groups)))
        for at in range(0, len(points), step):
            part, limit, pairs = points[at:at + step], radius[at:at + step], []
            for members, near in zip(groups, within_reach(group_low, group_high, part, limit).T):
                rows = np.flatnonzero(near)
                row, box = np.nonzero(within_reach(low[members], high[members], part[rows], limit[rows]))
                pairs.append((rows[row], ids[members[box]]))
            rows, box = (np.concatenate(each) for each in zip(*pairs))
            order = np.argsort(rows, kind="stable")
            order = order[box[order] != mine[at + rows[order]]]
            found += np.split(box[order], np.searchsorted(rows[order], np.arange(1, len(part))))
        return pd.Series(found)

    return others


class Cells:
    """The points of one box, cut into cells of at most ``size`` points, or of equal ones.

    Node 0 is the whole box. ``children`` holds the two halves of a node, or twice the node itself if it is
    a cell; halves have larger numbers than the node.
    """

    def __init__(self, points: np.ndarray, size: int = CELL_SIZE):
        features, cuts, children = [], [], []
        self.members, levels = [np.arange(len(points))], [0]
        for node, members in enumerate(self.members):  # grows on the way
            feature, cut = self._cut(points[members[::len(members) // CELL_SIZE + 1]]) if len(members) > size else (0, math.inf)
            features.append(feature)
            cuts.append(cut)
            if cut == math.inf:
                children.append((node, node))
                continue
            children.append((len(self.members), len(self.members) + 1))
            above = points[members, feature] > cut
            self.members += [members[~above], members[above]]
            levels += [levels[node] + 1] * 2
            self.members[node] = members[:0]
        self.depth = max(levels)
        self.features, self.cuts, self.children = np.array(features), np.array(cuts), np.array(children)
        self.low, self.high = np.full((len(cuts), points.shape[1]), math.inf), np.full((len(cuts), points.shape[1]), -math.inf)
        for node in range(len(cuts) - 1, -1, -1):
            inside = points[self.members[node]] if cuts[node] == math.inf else None
            self.low[node] = self.low[children[node], :].min(axis=0) if inside is None else inside.min(axis=0)
            self.high[node] = self.high[children[node], :].max(axis=0) if inside is None else inside.max(axis=0)

    @staticmethod
    def _cut(points: np.ndarray) -> tuple[int, float]:
        """The widest feature (5th to 95th percentile) and its median, or the largest value that leaves
        points above it; an infinite cut if all points are equal."""
        ordered = np.sort(points, axis=0)
        width = ordered[len(ordered) * 95 // 100] - ordered[len(ordered) * 5 // 100]
        if not width.any():
            width = ordered[-1] - ordered[0]
        feature = int(np.argmax(width))
        values = ordered[:, feature]
        if values[0] == values[-1]:
            return 0, math.inf
        middle = values[len(values) // 2]
        return feature, float(middle if middle < values[-1] else values[np.searchsorted(values, middle) - 1])

    def place(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = self.children[node, (points[rows, self.features[node]] > self.cuts[node]).astype(int)]
        return node

    def within_reach(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's position and a cell that is no farther from the point than its ``reach``."""
        rows, node, found = np.arange(len(points)), np.zeros(len(points), np.int64), []
        reach = reach * (1 + 1e-9)
        while len(rows):
            x = points[rows]
            gap = np.maximum(np.maximum(self.low[node] - x, x - self.high[node]), 0)
            near = np.sqrt(np.einsum("ij,ij->i", gap, gap)) <= reach[rows]
            rows, node = rows[near], node[near]
            cell = self.children[node, 0] == node
            found.append((rows[cell], node[cell]))
            rows, node = np.repeat(rows[~cell], 2), self.children[node[~cell]].ravel()
        return tuple(np.concatenate(each) for each in zip(*found))

def _best(rows: np.ndarray, k: int, *order: np.ndarray) -> np.ndarray:
    """Positions of the first ``k`` entries of each row number, by ``order``."""
    at = np.lexsort((*order[::-1], rows))
    ordered = rows[at]
    return at[np.arange(len(at)) - np.searchsorted(ordered, ordered) < k]


def _box_search(k: int, d: int, use_exclude: bool, batch: int = 256):
    fcols = [f"f{i}" for i in range(d)]

    def search(qdf: pd.DataFrame, tdf: pd.DataFrame) -> pd.DataFrame:
        if not len(qdf) or not len(tdf):
            return pd.DataFrame({"q": [], "t": [], "d": [], "y": []})
        tx, tid, ty, tex = tdf[fcols].to_numpy(dtype=float), tdf["t"].to_numpy(), tdf["y"].to_numpy(dtype=float), tdf["x"].to_numpy()
        qx, qid, qex, reach = qdf[fcols].to_numpy(dtype=float), qdf["q"].to_numpy(), qdf["x"].to_numpy(), qdf["r"].to_numpy(dtype=float)
        # |q - t|^2 - |q|^2 = |t|^2 - 2 q.t is quick to get but rounded, so it only rules out points that are too
        # far by more than the rounding; the distances of the others are worked out in full
        length, longest = (qx * qx).sum(axis=1), (tx * tx).sum(axis=1)
        left, right = np.column_stack([-2 * qx, np.ones(len(qx))]), np.column_stack([tx, longest])
        slack = 1e-12 * (length + longest.max())
        cells = Cells(tx)

        def scan(rows: np.ndarray, cell: np.ndarray, reach: np.ndarray):
            """The best points of each cell for the queries paired with it: queries, points and distances."""
            order = np.argsort(cell, kind="stable")
            rows, cell = rows[order], cell[order]
            limit = reach * reach * (1 + 1e-8) - length + slack
            found, starts = [(rows[:0], rows[:0])], np.flatnonzero(np.diff(cell, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], len(cell))):
                members = cells.members[cell[start]]
                points = np.ascontiguousarray(right[members].T)
                for at in range(start, end, batch):
                    part = rows[at:min(at + batch, end)]
                    far = left[part] @ points
                    if use_exclude:
                        far[qex[part, None] == tex[members]] = np.inf
                    near = far <= np.minimum(limit[part], 1e300)[:, None]
                    many = np.flatnonzero(near.sum(axis=1) > k)
                    if len(many):
                        last = np.partition(far[many], k - 1, axis=1)[:, k - 1]
                        near[many] &= far[many] <= (last + 2 * slack[part[many]])[:, None]
                    query, point = np.nonzero(near)
                    found.append((part[query], members[point]))
            rows, points = (np.concatenate(each) for each in zip(*found))
            square = np.zeros(len(rows))
            for j in range(d):
                square += (qx[rows, j] - tx[points, j]) ** 2
            return rows, points, np.sqrt(square)

        own = cells.place(qx)
        rows, points, distance = scan(np.arange(len(qx)), own, reach)
        best = _best(rows, k, distance, tid[points])
        rows, points, distance = rows[best], points[best], distance[best]
        last = np.zeros(len(qx))
        np.maximum.at(last, rows, distance)
        reach = np.where(np.bincount(rows, minlength=len(qx)) >= k, np.minimum(last, reach), reach)
        more, cell = cells.within_reach(qx, reach)
        other = cell != own[more]
        rows, points, distance = (np.concatenate(each) for each in zip((rows, points, distance), scan(more[other], cell[other], reach)))
        best = _best(rows, k, distance, tid[points])
        return pd.DataFrame({"q": qid[rows[best]], "t": tid[points[best]], "d": distance[best], "y": ty[points[best]]})

    return search


def _search_boxes(queries: DataFrame, points: DataFrame, k: int, d: int, query_chunk: int, use_exclude: bool) -> DataFrame:
    """The best points of each box (column ``b``) for the queries sent to it; the points of a box with many
    queries are copied to each chunk of about ``query_chunk`` of them."""
    chunks = queries.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / query_chunk).cast("int").alias("chunks"))
    q = queries.join(chunks, "b").withColumn("c", F.pmod(F.xxhash64("q"), F.col("chunks")).cast("int")).drop("chunks")
    t = points.join(chunks, "b").withColumn("c", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")
    return q.groupBy("b", "c").cogroup(t.groupBy("b", "c")).applyInPandas(_box_search(k, d, use_exclude), _OUT)


def _without_spare_copies(points: DataFrame, names: Sequence[str], k: int, use_exclude: bool) -> DataFrame:
    """Drop the copies of a point that can't be among anyone's ``k`` nearest, as enough copies with smaller ids
    are just as near.

    Those are all but the first ``k``. If a query leaves out one value of ``x``, the first ``k`` of each value
    count, and of these the first ``2 k``, as at most ``k`` of them are left out.
    """
    limits = [([*names, "x"], k), (names, 2 * k)] if use_exclude else [(names, k)]
    for same, limit in limits:
        place = F.row_number().over(Window.partitionBy(*same).orderBy("t", "y"))
        points = points.withColumn("_copy", place).where(F.col("_copy") <= limit).drop("_copy")
    return points


def knn(
    queries: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    k: int,
    query_id: str,
    train_id: str,
    label: str,
    exclude: str | None = None,
    box_size: int = 16_384,
    query_chunk: int = 16_384,
) -> DataFrame:
    """The ``k`` nearest training points of every query by Euclidean distance over ``features``;
    ties at equal distance go to the smaller training id.

    Returns ``query_id, rank (1..k), neighbor_id, distance, neighbor_label``. Ids and ``exclude`` are
    whole numbers, and features have no missing values.
    """
    names = [f"f{i}" for i in range(len(features))]
    values = [F.col(f).cast("double").alias(name) for f, name in zip(features, names)]
    left_out = F.col(exclude).cast("long") if exclude else F.lit(0).cast("long")
    t = train.select(F.col(train_id).cast("long").alias("t"), *values, F.col(label).cast("double").alias("y"), left_out.alias("x"))
    # kept in the shared folder, as the cuts, their bounds and both searches read the points
    t = _without_spare_copies(t, names, k, exclude is not None).checkpoint()
    boxes = Boxes(len(names))
    some = t.sample(min(1.0, SAMPLE_SIZE / box_size), seed=1).select(*names).cache()
    for _ in range(max(0, math.ceil(math.log2(max(t.count(), 1) / box_size)))):
        boxes.halve(some, names)
    some.unpersist()
    t = t.withColumn("b", boxes.column(names))
    q = queries.select(F.col(query_id).cast("long").alias("q"), *values, left_out.alias("x"), F.lit(math.inf).alias("r"))
    q = q.withColumn("b", boxes.column(names))
    found = _search_boxes(q, t, k, len(names), query_chunk, exclude is not None)
    if boxes.depth:
        found = found.checkpoint()
        bounds = t.groupBy("b").agg(*[F.min(n).alias(f"min_{n}") for n in names], *[F.max(n).alias(f"max_{n}") for n in names]).collect()
        low, high = (np.array([[row[f"{side}_{n}"] for n in names] for row in bounds]) for side in ("min", "max"))
        others = _other_boxes(np.array([row.b for row in bounds]), low, high, boxes.depth)
        reach = found.groupBy("q").agg(F.when(F.count(F.lit(1)) >= k, F.max("d")).alias("_r"))
        rest = q.drop("r").join(reach, "q", "left").withColumn("r", F.coalesce("_r", F.lit(math.inf))).drop("_r")
        # kept, as the search reads it to count the queries of each box and to deal them
        rest = rest.withColumn("b", others("b", "r", *names)).checkpoint().withColumn("b", F.explode("b"))
        found = found.union(_search_boxes(rest, t, k, len(names), query_chunk, exclude is not None))
    nearest = Window.partitionBy("q").orderBy("d", "t")
    best = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return best.select(
        F.col("q").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("t").alias("neighbor_id"),
        F.col("d").alias("distance"), F.col("y").alias("neighbor_label"))


def vote(neighbors: DataFrame, query_id: str, k: int, weights: str = "uniform",
         labels: Sequence = (0, 1)) -> DataFrame:
    """Predicted class from the first ``k`` neighbours: most votes, or largest total weight 1/d
    (only zero-distance neighbours vote when there are any); ties go to the smallest label.

    Returns ``query_id, prediction`` and ``p_<label>`` vote shares.
    """
    nb = neighbors.where(F.col("rank") <= k)
    if weights == "distance":
        any_zero = F.min("distance").over(Window.partitionBy(query_id)) == 0
        wgt = F.when(any_zero, F.when(F.col("distance") == 0, 1.0).otherwise(0.0)).otherwise(
            1.0 / F.col("distance"))
    else:
        wgt = F.lit(1.0)
    nb = nb.withColumn("_w", wgt)
    aggs = [F.sum(F.when(F.col("neighbor_label") == lab, F.col("_w")).otherwise(0.0)).alias(f"_w{i}")
            for i, lab in enumerate(labels)]
    got = nb.groupBy(query_id).agg(F.sum("_w").alias("_tot"), *aggs)
    pred = F.lit(labels[0])
    best = F.col("_w0")
    for i in range(1, len(labels)):
        better = F.col(f"_w{i}") > best
        pred = F.when(better, F.lit(labels[i])).otherwise(pred)
        best = F.greatest(best, F.col(f"_w{i}"))
    shares = [F.when(F.col("_tot") > 0, F.col(f"_w{i}") / F.col("_tot")).otherwise(0.0).alias(f"p_{lab}")
              for i, lab in enumerate(labels)]
    return got.select(query_id, pred.alias("prediction"), *shares)


def vote_all(neighbors: DataFrame, query_id: str, k_max: int, labels: Sequence = (0, 1)) -> DataFrame:
    """Predictions of every (k, weighting) candidate for k = 1..k_max from one neighbour list:
    the votes for k are running sums up to rank k. Returns query_id, k, weights, prediction."""
    by_rank = Window.partitionBy(query_id).orderBy("rank")
    so_far = by_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"_zero": F.count_if(F.col("distance") == 0)}
    for i, lab in enumerate(labels):
        is_l = F.col("neighbor_label") == lab
        sums |= {
            f"_u{i}": F.count_if(is_l),
            f"_d{i}": F.sum(F.when(is_l & (F.col("distance") > 0), 1.0 / F.col("distance")).otherwise(0.0)),
            f"_z{i}": F.count_if(is_l & (F.col("distance") == 0)),
        }
    got = neighbors.where(F.col("rank") <= k_max).select(
        query_id, "rank", F.lead("rank").over(by_rank).alias("_next"), *[v.over(so_far).alias(c) for c, v in sums.items()])
    # with fewer than k_max neighbours, the last one's sums also stand for every larger k
    got = got.withColumn("k", F.explode(F.sequence("rank", F.coalesce(F.col("_next") - 1, F.lit(k_max)))))

    def pick(score):
        pred, best = F.lit(labels[0]), score(0)
        for i in range(1, len(labels)):
            pred = F.when(score(i) > best, F.lit(labels[i])).otherwise(pred)
            best = F.greatest(best, score(i))
        return pred

    uniform = pick(lambda i: F.col(f"_u{i}").cast("double"))
    dist = F.when(F.col("_zero") > 0, pick(lambda i: F.col(f"_z{i}").cast("double"))).otherwise(
        pick(lambda i: F.col(f"_d{i}")))
    both = got.select(query_id, "k", F.explode(F.array(
        F.struct(F.lit("uniform").alias("weights"), uniform.alias("prediction")),
        F.struct(F.lit("distance").alias("weights"), dist.alias("prediction")),
    )).alias("_c")).select(query_id, "k", "_c.*")
    return both
