"""Approximate nearest neighbours by inner product: inverted lists scanned in blocks of rotated dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import reliable
from tributary.sources.tables import read_table

NEIGHBOURS = 20
SAMPLE = 20_000  # vectors on which lists and probes are fitted
MAX_LISTS = 1024
BLOCK_ROWS = 4096  # a longer list is dealt out over blocks of about so many vectors
QUERY_ROWS = 32_768  # more queries are dealt out over parts of about so many, each of which reads the blocks
FIRST_DIMENSIONS = 16
# Standard errors by which a partial distance may mislead before its candidate is given up.
CONFIDENCE = 2.1
RECALL = 0.97  # aimed at on the sample when the number of probed lists is set


class ListIndex:
    """Centroids of the inverted lists, a random rotation, and the number of lists to probe.

    Vectors get one more component that makes all norms equal, so the largest inner product is the
    smallest distance.
    """

    def __init__(self, sample: np.ndarray, top_norm: float, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.top_norm = top_norm
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(random.normal(size=(size, size)))[0].astype(np.float32)
        points = self.lift(sample)
        count = int(np.clip(np.sqrt(len(points)), 1, MAX_LISTS))
        self.centres = points[random.choice(len(points), count, replace=False)]
        for _ in range(8):
            nearest = self.order(points)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, points)
            filled = np.bincount(nearest, minlength=count)
            self.centres = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], self.centres)
        self.probes = self.needed_probes(sample, points, random)

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.top_norm**2 - (vectors**2).sum(axis=1), 0))
        return (np.column_stack([vectors, rest]) @ self.rotation).astype(np.float32)

    def order(self, points: np.ndarray) -> np.ndarray:
        """Lists from the nearest centre to the farthest, a row for each point."""
        return np.argsort((self.centres**2).sum(axis=1) - 2 * points @ self.centres.T, axis=1, kind="stable")

    def needed_probes(self, sample: np.ndarray, points: np.ndarray, random: np.random.Generator) -> int:
        """The fewest lists that hold RECALL of the true neighbours of some sample vectors, found by comparing all."""
        chosen = random.choice(len(sample), min(256, len(sample)), replace=False)
        scores = sample[chosen] @ sample.T
        scores[np.arange(len(chosen)), chosen] = -np.inf
        true = np.argsort(-scores, axis=1)[:, :NEIGHBOURS]
        place = np.argsort(self.order(self.lift(sample[chosen], query=True)), axis=1)
        found = place[np.arange(len(chosen))[:, None], self.order(points)[:, 0][true]]
        return int(np.quantile(found, RECALL)) + 1


def scan(queries: np.ndarray, points: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, point) that may lie within ``bound``, the squared distance allowed for each query.

    Distances add up over blocks of dimensions, each twice the last.  After a block, the distance so
    far, scaled to all dimensions, is tested against the bound: as dimensions are rotated at random, a
    candidate beyond it by more than the error of so many dimensions is given up.
    """
    size, at, width = queries.shape[1], 0, FIRST_DIMENSIONS
    row = column = partial = None
    while at < size:
        end = min(size, at + width)
        if row is None:
            block, wanted = points[:, at:end], queries[:, at:end]
            partial = (wanted**2).sum(axis=1)[:, None] + (block**2).sum(axis=1) - 2 * wanted @ block.T
            slack = 1.0 if end == size else (1 + CONFIDENCE / np.sqrt(end)) ** 2
            row, column = np.nonzero(partial * (size / end) <= (bound * slack)[:, None])
            partial = partial[row, column]
        else:
            partial = partial + ((queries[row, at:end] - points[column, at:end]) ** 2).sum(axis=1)
            slack = 1.0 + 1e-4 if end == size else (1 + CONFIDENCE / np.sqrt(end)) ** 2
            keep = partial * (size / end) <= bound[row] * slack
            row, column, partial = row[keep], column[keep], partial[keep]
        at, width = end, width * 2
    return row, column


def best_in_block(index: ListIndex, queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` nearest vectors of one block for each query that probes it, scored on the original vectors."""
    out, ids = [], rows["id"].to_numpy()
    vectors = np.stack(rows["vector"].to_numpy()).astype(float)
    points = index.lift(vectors)
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        asked, query_ids = np.stack(part["vector"].to_numpy()).astype(float), part["id"].to_numpy()
        lifted = index.lift(asked, query=True)
        # The count-th nearest of a first few points bounds what the others have to reach.
        first = points[:max(4 * count, 64)]
        near = ((lifted[:, None] - first[None]) ** 2).sum(axis=2)
        bound = np.sort(near, axis=1)[:, count] * (1 + 1e-4) if len(first) > count else np.full(len(part), np.inf)
        row, column = scan(lifted, points, bound)
        other = ids[column] != query_ids[row]
        row, column = row[other], column[other]
        score = (asked[row] * vectors[column]).sum(axis=1)
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = rank < count
        out.append(pd.DataFrame({"query_id": query_ids[row[top]], "vec_id": ids[column[top]], "score": score[top]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query: query_id, rank, vec_id and score.

    Scores are in double precision on the original vectors; ties go to the smaller id.  A query's own
    row is no neighbour of it.  Ids must be whole numbers.  Vectors take no part if they are null,
    zero, of another length than most, or hold a null or a value that is not finite; nor do rows without an id.

    Lists are fitted on a bounded sample, but every vector lies in one.  A list longer than
    ``BLOCK_ROWS`` is dealt out over several blocks, so equal or crowded vectors do not meet in one task.
    Queries are dealt out in the same way, so a task holds a bounded number of either.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        sound = (F.col(id_column).isNotNull() & F.exists(vector, lambda x: x != 0)
                 & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        return df.where(F.coalesce(sound, F.lit(False))).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))

    rows, asked = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    total, top_norm, length = rows.agg(F.count("*"), F.max(norm), F.mode(F.size("vector"), deterministic=True)).first()
    result = "query_id long, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("vector") == length) for df in (rows, asked))
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    sample = rows.where(chance < SAMPLE / total).orderBy("id").toPandas()
    if len(sample) < 2:
        sample = rows.limit(SAMPLE).toPandas()
    # Equal vectors in the sample would only draw several centres to one place.
    index = ListIndex(np.unique(np.stack(sample["vector"].to_numpy()), axis=0), top_norm)

    def listed(probes: int, query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    order = index.order(index.lift(np.stack(batch["vector"].to_numpy()), query))[:, :probes]
                    yield batch.assign(list=list(order.astype(np.int32))).explode("list").astype({"list": "int32"})
        return run

    placed = reliable(rows.mapInPandas(listed(1, False), "id long, vector array<double>, list int"))
    blocks = reliable(placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    parts = max(1, -(-asked.count() // QUERY_ROWS))
    dealt = (placed.join(F.broadcast(blocks), "list")  # a row for each list, so never more than MAX_LISTS
             .selectExpr("id", "vector", "list", "cast(pmod(xxhash64(id), blocks) as int) as block",
                         f"explode(sequence(0, {parts - 1})) as part"))
    probed = (asked.mapInPandas(listed(index.probes, True), "id long, vector array<double>, list int")
              .join(F.broadcast(blocks), "list")
              .selectExpr("id", "vector", "list", "explode(sequence(0, blocks - 1)) as block",
                          f"cast(pmod(xxhash64(id, 'part'), {parts}) as int) as part"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_block(index, queries, rows, count)

    found = (probed.groupBy("list", "block", "part").cogroup(dealt.groupBy("list", "block", "part"))
             .applyInPandas(search, result))
    nearer = F.struct((-F.col("score")).alias("far"), "vec_id")
    return (found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(nearer)), 1, count).alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all the others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
