"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are dealt into shards of bounded size. Each shard builds a ball tree: every node knows the centre and radius of
its vectors, so that no inner product with a query ``q`` can exceed ``q . centre + |q| * radius``. A query visits nodes in
order of that bound and stops when the bound falls below its current k-th score. Queries are first answered on one
shard; their k-th scores there go with them to all other shards, which can then skip most of their nodes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.groups import runs
from farewatch.llm.storage import prepare_workers, store

SHARD, QUERY_BLOCK, LEAF = 8192, 4096, 128


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    children: tuple[Node, ...] = ()


def build_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Ball tree over ``vectors[rows]``: nodes are halved along the line between two far points."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    distance = np.linalg.norm(own - centre, axis=1)
    radius = float(distance.max())
    if len(rows) <= LEAF or radius == 0:
        return Node(centre, radius, rows)
    one = own[distance.argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    order = np.argsort(own @ (other - one), kind="stable")
    half = len(rows) // 2
    return Node(centre, radius, None, (build_tree(vectors, rows[order[:half]]), build_tree(vectors, rows[order[half:]])))


def search(tree: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, k: int, least: float,
           ) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` vectors for ``query`` among those that score at least ``least``, ties to the
    smaller id; the vector ``query_id`` itself is left out."""
    length = float(np.linalg.norm(query))

    def bound(node: Node) -> float:
        top = float(query @ node.centre) + length * node.radius
        return top + 1e-9 * (abs(top) + length * node.radius + 1)  # rounding must not hide a tie

    best_ids, best = np.zeros(0, dtype=np.int64), np.zeros(0)
    queue, count = [(-bound(tree), 0, tree)], 0
    while queue and -queue[0][0] >= least:
        node = heapq.heappop(queue)[2]
        for child in node.children:
            if (top := bound(child)) >= least:
                count += 1
                heapq.heappush(queue, (-top, count, child))
        if node.rows is not None:
            scores, found = vectors[node.rows] @ query, ids[node.rows]
            good = (scores >= least) & (found != query_id)
            best, best_ids = np.concatenate([best, scores[good]]), np.concatenate([best_ids, found[good]])
            if len(best) > k:
                top = np.lexsort((best_ids, -best))[:k]
                best, best_ids = best[top], best_ids[top]
            if len(best) == k:
                least = max(least, float(best.min()))
    return best_ids, best


def quantized(vector: Column, levels: int = 256) -> Column:
    """``floor(levels * x)`` of each component as whole numbers, null if any component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * levels).cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, whole)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``: ``query_id``, ``rank``
    (from 1), the row's id and ``score``. Fewer, if there are fewer rows.

    Ties go to the smaller id. A row isn't compared with its own id, and repeated ids count once (as the row with the
    smallest vector). Null vectors and ids take no part; components missing in the shorter of two vectors count as 0.
    Scores are exact for whole-number components while sums stay below 2^53. Every row is compared or excluded by its
    bound: queries travel in blocks to every shard.
    """
    prepare_workers(vectors.sparkSession)

    def table(rows: DataFrame, name: str) -> DataFrame:
        return store(rows.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
                     .groupBy(F.col(id_column).cast("long").alias("_id")).agg(F.min(vector_column).alias("_vector")), name)

    def parts(rows: int, size: int) -> int:
        return max(1, -(-rows // size))

    base, asked = table(vectors, "vectors"), table(queries, "queries")
    shards, blocks = parts(base.count(), SHARD), parts(asked.count(), QUERY_BLOCK)
    width = max(1, *(t.agg(F.coalesce(F.max(F.size("_vector")), F.lit(0))).first()[0] for t in (base, asked)))
    base = base.withColumn("_shard", F.pmod(F.xxhash64("_id"), F.lit(shards)).cast("int"))
    asked = asked.withColumn("_block", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):  # one shard with one block of queries
            least = rows.column("_least").to_numpy()
            ids, matrix = rows.column("_id").to_numpy(), _matrix(rows.column("_vector"), width)
            is_query = rows.column("_is_query").to_numpy()
            own, own_ids = matrix[~is_query], ids[~is_query]
            if not len(own):
                continue
            tree = build_tree(own)
            out = [(ids[q], *search(tree, own, own_ids, matrix[q], int(ids[q]), k, least[q]))
                   for q in np.flatnonzero(is_query).tolist()]
            if out:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in out], [len(f) for _, f, _ in out]).astype(np.int64)),
                    pa.array(np.concatenate([f for _, f, _ in out])), pa.array(np.concatenate([s for _, _, s in out]))],
                    names=["query_id", "_found", "_score"])

    def visit(asked: DataFrame, first: int, last: int) -> DataFrame:
        """Answers of shards ``first`` to ``last`` to all queries, which bring ``_least``."""
        def unit(shard: Column, block: Column) -> Column:
            return (shard * blocks + block).cast("long").alias("_unit")

        rows = base.filter(F.col("_shard").between(first, last)).withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        sent = asked.withColumn("_s", F.explode(F.sequence(F.lit(first), F.lit(last))))
        return (rows.select(unit(F.col("_shard"), F.col("_b")), "_id", "_vector", F.lit(0.0).alias("_least"), F.lit(False).alias("_is_query"))
                .union(sent.select(unit(F.col("_s"), F.col("_block")), "_id", "_vector", "_least", F.lit(True)))
                .repartition((last - first + 1) * blocks, "_unit").sortWithinPartitions("_unit")
                .mapInArrow(answer, "query_id long, _found long, _score double"))

    nothing = F.lit(float("-inf"))
    found = store(visit(asked.withColumn("_least", nothing), 0, 0), "first-answers")
    if shards > 1:
        reached = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("_score")).alias("_kth"))
        ready = (asked.join(reached, F.col("_id") == F.col("query_id"), "left")
                 .withColumn("_least", F.coalesce("_kth", nothing)).drop("query_id", "_kth"))
        found = found.union(visit(ready, 1, shards - 1))
    order = Window.partitionBy("query_id").orderBy(F.desc("_score"), "_found")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_found").alias(id_column), F.col("_score").alias("score")))
