"""Hard negatives for contrastive training, found in a multiway tree of embeddings.

The rows nearest to each split point form its subtree, and the tree stores how
near and how far each subtree comes to every split point. Scores are inner
products. With one coordinate more, which makes all rows equally long, a range
of scores becomes a ring of distances around the anchor. A subtree whose
distances rule out that ring is skipped. The split points of the whole table
are fitted on a bounded sample. Their subtrees are cut into blocks, each with
split points of its own, whose leaves are scored exactly.

Every search first visits the anchor's own subtree. What it finds there
narrows the ring for all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.llm.text import hashed_sample, written

EVERY, POSITIVES, NEGATIVES = 100, 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
SCALE = 256
SAMPLE_ROWS, SPLIT_POINTS, BLOCK_POINTS = 2048, 32, 16
BLOCK_ROWS, TEAM_ANCHORS = 4096, 512
NO_BOUND = 1 << 62


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, with zeros after the end of shorter ones."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes, flat = vectors.value_lengths().to_numpy(zero_copy_only=False), vectors.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class SplitPoints:
    """Split points, and for every subtree the range of its distances to each of them.

    ``longest`` is the largest squared length of any row.
    """

    def __init__(self, rows: np.ndarray, points: int, longest: float):
        self.longest = longest
        lifted = self._lifted(rows)
        chosen, apart = [0], np.full(len(rows), np.inf)
        while len(chosen) < min(points, len(rows)):
            apart = np.minimum(apart, ((lifted - lifted[chosen[-1]]) ** 2).sum(1))
            if apart.max() == 0:
                break
            chosen.append(int(apart.argmax()))
        self.points = lifted[chosen]
        self.near = np.full((len(chosen), len(chosen)), np.inf)
        self.far = np.full((len(chosen), len(chosen)), -np.inf)

    def _lifted(self, rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.float64)
        return np.column_stack([rows, np.sqrt(np.maximum(0, self.longest - (rows**2).sum(1)))])

    def _distances(self, lifted: np.ndarray) -> np.ndarray:
        squares = (lifted**2).sum(1)[:, None] + (self.points**2).sum(1) - 2 * lifted @ self.points.T
        return np.sqrt(np.maximum(0, squares))

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The subtree of each row; widens the ranges to hold the rows."""
        distances = self._distances(self._lifted(rows))
        subtree = distances.argmin(1)
        np.minimum.at(self.near, subtree, distances)
        np.maximum.at(self.far, subtree, distances)
        return subtree

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which subtrees (columns) may hold scores from ``low`` to ``high`` with each anchor (rows)."""
        anchors = anchors.astype(np.float64)
        squares = (anchors**2).sum(1) + self.longest
        inner, outer = (np.sqrt(np.maximum(0, squares - 2.0 * score))[:, None, None] for score in (high, low))
        slack = 1e-6 * np.sqrt(squares)[:, None, None]
        to_points = self._distances(np.column_stack([anchors, np.zeros(len(anchors))]))[:, None]
        ring = (self.near <= to_points + outer + slack) & (self.far >= to_points - outer - slack) & (self.far + to_points >= inner - slack)
        return ring.all(2)


class _Tree:
    """The table's rows by subtree and block, and the search through them."""

    def __init__(self, rows: DataFrame, total: int, longest: float, width: int):
        sample = hashed_sample(rows, "vec_id", total, SAMPLE_ROWS).select("vector").toArrow()["vector"]
        top = SplitPoints(_matrix(sample, width), SPLIT_POINTS, longest)
        points = len(top.points)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("subtree", pa.array(top.place(_matrix(batch["vector"], width)), pa.int64()))

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(points, np.int64)
            for batch in batches:
                counts += np.bincount(top.place(_matrix(batch["vector"], width)), minlength=points)
            subtree, point = np.divmod(np.arange(points**2), points)
            yield pa.record_batch([pa.array(c) for c in (subtree, point, top.near.ravel(), top.far.ravel(), counts[subtree])], ["subtree", "point", "near", "far", "n"])

        self.rows = written(rows.mapInArrow(place, "vec_id long, label int, vector array<long>, subtree long"), "embedding-subtrees")
        found = self.rows.select("vector").mapInArrow(ranges, "subtree long, point long, near double, far double, n long")
        found = found.groupBy("subtree", "point").agg(F.min("near").alias("near"), F.max("far").alias("far"), F.sum("n").alias("n")).toPandas()
        found = found.sort_values(["subtree", "point"])
        top.near, top.far = (found[c].to_numpy().reshape(points, points) for c in ("near", "far"))
        self.top, self.width, self.longest = top, width, longest
        self.blocks = np.maximum(1, -(-found["n"].to_numpy()[::points] // BLOCK_ROWS)).tolist()

    def _ask(self, anchors: DataFrame, windows: DataFrame, at_home: bool) -> DataFrame:
        """Each anchor with its windows, once for every block it must search: those of its own subtree, or of others."""
        top, width = self.top, self.width

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                low, high = batch["low"].to_numpy(), batch["high"].to_numpy()
                home = np.arange(len(top.points)) == batch["subtree"].to_numpy()[:, None]
                row, subtree = np.nonzero(home if at_home else ~home & top.reached(_matrix(batch["vector"], width), low, high))
                asked = batch.select(["anchor", "label", "vector", "windows"]).take(pa.array(row))
                yield asked.append_column("subtree", pa.array(subtree))

        ranges = windows.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_list(F.struct("place", "low", "high")).alias("windows"))
        schema = "anchor long, label int, vector array<long>, windows array<struct<place: long, low: long, high: long>>, subtree long"
        return anchors.join(ranges, "anchor").mapInArrow(route, schema).withColumn("block", F.explode(F.sequence(F.lit(0), self._blocks() - 1)))

    def _blocks(self):
        return F.element_at(F.array(*map(F.lit, self.blocks)), F.col("subtree").cast("int") + 1)

    def _visit(self, asked: DataFrame, teams: int, keep: int, same_label: bool) -> DataFrame:
        """``(anchor, place, vec_id, score)``: the best ``keep`` rows of each block in each window."""
        width, longest = self.width, self.longest

        def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
            found = []
            if len(asked) and len(rows):
                vectors, ids, labels = _matrix(rows["vector"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                anchors, windows = _matrix(asked["vector"], width), asked["windows"].to_pylist()
                node = SplitPoints(vectors, BLOCK_POINTS, longest)
                leaf = node.place(vectors)
                low, high = (np.array([pick(w[end] for w in own) for own in windows]) for pick, end in ((min, "low"), (max, "high")))
                reached = node.reached(anchors, low, high)
                scores = np.full((len(anchors), len(ids)), -2 * NO_BOUND)
                for place in range(reached.shape[1]):
                    here, members = np.flatnonzero(reached[:, place]), np.flatnonzero(leaf == place)
                    scores[np.ix_(here, members)] = _scores(anchors[here], vectors[members])
                for anchor, label, own, score in zip(asked["anchor"].to_pylist(), asked["label"].to_pylist(), windows, scores):
                    allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                    for window in own:
                        best = np.flatnonzero(allowed & (score >= window["low"]) & (score <= window["high"]))
                        if len(best) > keep:
                            best = best[score[best] >= -np.partition(-score[best], keep - 1)[keep - 1]]
                        best = best[np.lexsort((ids[best], -score[best]))[:keep]]
                        found.append((np.full(len(best), anchor), np.full(len(best), window["place"]), ids[best], score[best]))
            columns = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 4
            return pa.table(dict(zip(("anchor", "place", "vec_id", "score"), columns)))

        asked = asked.withColumn("team", F.pmod(F.xxhash64("anchor"), F.lit(teams)))
        rows = self.rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), self._blocks()).cast("int")).withColumn("team", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(teams - 1).cast("long"))))
        key = ["subtree", "block", "team"]
        return asked.groupBy(key).cogroup(rows.groupBy(key)).applyInArrow(search, "anchor long, place long, vec_id long, score long")

    def best(self, anchors: DataFrame, windows: DataFrame, teams: int, keep: int, same_label: bool) -> DataFrame:
        """``(anchor, place, vec_id, score, rank)``: the best ``keep`` rows in each window ``(anchor, place, low, high)`` of scores."""
        at_home = written(self._visit(self._ask(anchors, windows, True), teams, keep, same_label), "found-at-home")
        rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id"))
        last = at_home.withColumn("rank", rank).where(F.col("rank") == keep).select("anchor", "place", "score")
        narrower = windows.join(last, ["anchor", "place"], "left").select("anchor", "place", F.greatest("low", "score").alias("low"), "high")
        elsewhere = self._visit(self._ask(anchors, narrower, False), teams, keep, same_label)
        return at_home.union(elsewhere).withColumn("rank", rank).where(F.col("rank") <= keep)


def hard_negatives(embeddings: DataFrame, every: int = EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` from ``(vec_id, label, embedding)``.

    Anchors are the rows whose vec_id is divisible by ``every``; their
    positives are the ``positives`` best-scoring rows of the same label. For
    each, the ``negatives`` best rows of other labels are returned among those
    that score 30 to 90 percent of the positive. Equal scores go by vec_id.
    Components are rounded down to 1/256 and scores are sums of integers.

    Rows without an id or label, without a vector, or with a component that is
    null, infinite or not a number take no part. Of rows with one vec_id, that with
    the smallest label and vector counts. Shorter vectors end in zeros.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    rows = embeddings.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("int").alias("label"), vector.alias("vector")).alias("row"))
    rows = written(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    is_anchor = F.col("vec_id") % every == 0
    size = rows.agg(F.max(length).alias("longest"), F.max(F.size("vector")).alias("width"), F.count("*").alias("total"), F.count_if(is_anchor).alias("anchors")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size["anchors"]:
        return embeddings.sparkSession.createDataFrame([], schema)

    tree, teams = _Tree(rows, size["total"], size["longest"], size["width"]), -(-size["anchors"] // TEAM_ANCHORS)
    anchors = tree.rows.where(is_anchor).withColumnRenamed("vec_id", "anchor")
    everything = anchors.select("anchor", F.lit(0).cast("long").alias("place"), F.lit(-NO_BOUND).alias("low"), F.lit(NO_BOUND).alias("high"))
    alike = written(tree.best(anchors, everything, teams, positives, True).select("anchor", F.col("vec_id").alias("place"), F.col("score").alias("positive_score")), "positives")
    windows = alike.where("positive_score >= 0").select(
        "anchor", "place", F.expr(f"({LEAST_PERCENT} * positive_score + 99) div 100").alias("low"), F.expr(f"{MOST_PERCENT} * positive_score div 100").alias("high")
    )
    found = tree.best(anchors, windows, teams, negatives, False).join(alike, ["anchor", "place"])
    return found.select(F.col("anchor").alias("anchor_id"), F.col("place").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
