"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Several tables hash every vector by the cells that random projections fall into. A query visits
its own bucket and those of neighbouring cells, in the order in which they are likely to hold near
vectors: by the squared distances from the query's projections to the crossed cell borders. All
vectors met are scored exactly. Equal vectors are indexed once and carry their least ids, so a very
common vector costs no more than another. Large buckets are searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telco_lake.session import cut_lineage

ROUNDING = 1e-12   # more than a matrix product of double precision errs by, for vectors of length one


@dataclass(frozen=True)
class HashTables:
    """Raise ``probes`` or ``tables`` for recall, ``projections`` for fewer vectors a bucket.

    The defaults reach a recall of 0.9 for the nearest 20 even where vectors have no clusters, at
    the price of scoring most of them; clustered vectors need far fewer probes.
    """

    tables: int = 6
    projections: int = 3
    cell: float = 1.5     # width of a cell for vectors of length one
    probes: int = 10      # buckets visited in each table
    seed: int = 7
    block: int = 4096     # vectors of a bucket scored at once


def _projections(params: HashTables, table: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([params.seed, table])
    return rng.standard_normal((dims, params.projections)), rng.random(params.projections)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _bucket(table: int, cells: np.ndarray) -> np.ndarray:
    """A bucket's number from its table and cells; cells are wrapped into 20 bits each."""
    key = np.full(cells.shape[:-1], table, np.int64)
    for k in range(cells.shape[-1]):
        key = key * np.int64(1_000_003) + (cells[..., k].astype(np.int64) & 0xFFFFF)
    return key


def valid_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """id and vec (array<double>) of the rows whose vector is whole, finite and not zero."""
    vec = F.col(embedding).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select(F.col(vec_id).cast("long").alias("id"), vec.alias("vec")).where(
        F.col("vec").isNotNull() & ~F.exists("vec", bad) & F.exists("vec", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding", params: HashTables = HashTables()) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` largest inner products found.

    Rows of ``vectors`` with the query's own id are not its neighbours. Vectors that are null, zero
    or hold null or non-finite components take no part, on either side, nor do those of another
    length than the most common one; ties go to the smaller id. Vectors need not have length one: they are hashed with one more component that brings
    all to the greatest length, which makes the nearest vector the one of largest inner product.
    """
    # Equal vectors become one, with the k + 1 least ids of theirs (one may be the query's own).
    rows = valid_vectors(vectors, vec_id, embedding)
    usual = rows.groupBy(F.size("vec").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = usual["dims"] if usual else 0
    rows = rows.where(F.size("vec") == dims)
    least = Window.partitionBy("vec").orderBy("id")
    distinct = cut_lineage(rows.select("vec", "id").distinct().withColumn(
        "n", F.row_number().over(least)).where(F.col("n") <= k + 1).groupBy("vec").agg(
        F.array_sort(F.collect_list("id")).alias("ids")).withColumn("key", F.col("ids")[0]))
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x))
    top = distinct.agg(F.max(length)).first()[0]
    asked = valid_vectors(queries, vec_id, embedding).where(F.size("vec") == dims)
    if top is None:
        return asked.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"),
                            F.lit(0).cast("long").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    asked_once = cut_lineage(asked.groupBy("vec").agg(F.min("id").alias("query")))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vec")) / top
                more = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))
                x = np.hstack([x, more])
                for t in range(params.tables):
                    a, b = _projections(params, t, x.shape[1])
                    cells = np.floor(x @ a / params.cell + b)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_bucket(t, cells)), batch.column("key"), batch.column("vec")],
                        names=["bucket", "key", "vec"])

    steps = np.array(list(product((-1, 0, 1), repeat=params.projections)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vec"))
                x = np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros((len(x), 1))])
                for t in range(params.tables):
                    a, b = _projections(params, t, x.shape[1])
                    at = x @ a / params.cell + b
                    cells, inside = np.floor(at), (at - np.floor(at))[:, None]
                    crossed = np.where(steps < 0, inside, np.where(steps > 0, 1 - inside, 0)) ** 2
                    order = np.argsort(crossed.sum(axis=2), axis=1, kind="stable")[:, :params.probes]
                    buckets = _bucket(t, cells[:, None] + steps[order])
                    row = np.repeat(np.arange(len(x)), buckets.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets.ravel()), batch.column("query").take(pa.array(row)),
                         batch.column("vec").take(pa.array(row))], names=["bucket", "query", "vec"])

    indexed = distinct.select("key", "vec").mapInArrow(index, "bucket long, key long, vec array<double>")
    indexed = cut_lineage(indexed)
    blocks = indexed.groupBy("bucket").count().select(
        "bucket", F.ceil(F.col("count") / params.block).cast("int").alias("blocks"))
    filed = indexed.join(blocks, "bucket").withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    probes = asked_once.mapInArrow(probe, "bucket long, query long, vec array<double>").join(
        blocks, "bucket").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def score(held: pa.Table, asking: pa.Table) -> pa.Table:
        """The k + 1 best of a block for each query that visits it, ties to the smaller key.

        A matrix product finds all that may be among them despite its rounding; only these are scored
        component by component, as the final scores are.
        """
        found = {"query": [], "key": [], "score": []}
        if held.num_rows and asking.num_rows:
            keys, query = held["key"].to_numpy(), asking["query"].to_numpy()
            x, q = _matrix(held["vec"]), _matrix(asking["vec"])
            rough = q @ x.T
            last = max(0, len(keys) - k - 1)
            slack = ROUNDING * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
            row, col = np.nonzero(rough >= (np.partition(rough, last, axis=1)[:, last] - slack)[:, None])
            exact = np.zeros(len(row))
            for d in range(x.shape[1]):
                exact += q[row, d] * x[col, d]
            order = np.lexsort((keys[col], -exact, row))
            row, col, exact = row[order], col[order], exact[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) <= k
            found = {"query": query[row[best]], "key": keys[col[best]], "score": exact[best]}
        return pa.table({"query": pa.array(found["query"], pa.int64()),
                         "key": pa.array(found["key"], pa.int64()),
                         "score": pa.array(found["score"], pa.float64())})

    met = filed.select("bucket", "block", "key", "vec").groupBy("bucket", "block").cogroup(
        probes.select("bucket", "block", "query", "vec").groupBy("bucket", "block")).applyInArrow(
        score, "query long, key long, score double")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    merged = met.groupBy("query", "key").agg(F.max("score").alias("score")).withColumn(
        "n", F.row_number().over(by_score)).where(F.col("n") <= k + 1).select("query", "key")
    # Exact scores, always summed in the same order; then every equal query and vector is named.
    product_sum = F.aggregate(F.zip_with("vec", "q", lambda a, b: a * b), F.lit(0.0),
                              lambda total, x: total + x)
    ranked = merged.join(distinct, "key").join(
        asked_once.select("query", F.col("vec").alias("q")), "query").select(
        "q", F.explode("ids").alias("vec_id"), product_sum.alias("score"))
    first = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    short = ranked.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.select(F.col("id").alias("query_id"), F.col("vec").alias("q")).join(short, "q").where(
        "vec_id != query_id").withColumn("rank", F.row_number().over(own)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
