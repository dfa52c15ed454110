"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Entries are stored in shards of bounded size, each holding consecutive small cells or part of one
large cell. Each query probes its nearest cells and is routed to the shards that hold them, where
every entry in those cells is reranked by exact distance.

A row is ignored if its id is null, or if its vector is null, is all zeros, has a null or non-finite
component, or does not have the most common dimension.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from paysieve.functions.draws import DEFAULT_SEED, Draws
from paysieve.llm.arrays import sizes_to_bounds, concat_ranges, find_run_bounds
from paysieve.llm.codebooks import Codebooks, squared_distances, squared_norms
from paysieve.operators.keys import deduplicate_by_key, get_top_n_per_key
from paysieve.workspace import materialize

_ENTRIES_PER_CELL = 8
_MAX_CENTROIDS = 1024
_CALIBRATION_QUERIES = 300

# Bounds the relative error of a dot product of up to a million doubles.
_ROUNDING_TOLERANCE = 1e-9

_PROBE_SCHEMA = "shard long, id long, vector array<double>, cells array<long>"
_MATCH_SCHEMA = "query_id long, neighbour_id long, distance double"


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over all valid vectors in a table. Ids are integers."""

    codebooks: Codebooks
    sample: np.ndarray  # Training sample for the codebooks.
    entries: DataFrame  # shard, cell, id, vector
    cell_sizes: np.ndarray
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        sample_rows: int = 30_000,
        shard_rows: int = 8_192,
        seed: int = DEFAULT_SEED,
    ) -> MultiIndex:
        """Fit the codebooks on at most `sample_rows` vectors and assign every row to a cell."""
        rows = _filter_valid_vectors(vectors, id_column, vector_column)
        dim_counts = rows.groupBy(size("vector").alias("length")).count()
        dim, count = dim_counts.orderBy(desc("count"), "length").first() or (2, 0)
        rows = rows.filter(size("vector") == dim)

        sample = (
            _sample_vectors(rows, count, sample_rows, seed)
            if count
            else np.ones((1, dim))
        )
        n_centroids = min(_MAX_CENTROIDS, math.isqrt(count // _ENTRIES_PER_CELL) + 1)
        codebooks = Codebooks.fit(sample, n_centroids, seed)

        @arrow_udf("long")
        def assign_cell(vector: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells_of(_to_matrix(vector)))

        # Materialize so that row ids stay stable; they spread even exact duplicates across shards.
        row_id = monotonically_increasing_id()
        assigned = materialize(
            rows.withColumns({"cell": assign_cell("vector"), "serial": row_id})
        )
        cells, sizes = (
            c.to_numpy() for c in assigned.groupBy("cell").count().toArrow().columns
        )
        cell_sizes = np.zeros(codebooks.cell_count, np.int64)
        cell_sizes[cells] = sizes

        first_shards, shard_counts = _assign_cells_to_shards(cell_sizes, shard_rows)
        layout = pa.table(
            {"cell": cells, "first": first_shards[cells], "parts": shard_counts[cells]}
        )
        shard = col("first") + pmod(xxhash64("serial"), "parts")
        entries = assigned.join(
            broadcast(vectors.sparkSession.createDataFrame(layout)), "cell"
        )
        entries = entries.select(shard.alias("shard"), "cell", "id", "vector")
        return cls(codebooks, sample, entries, cell_sizes, shard_rows)

    def cells_for_recall(self, k: int, recall: float) -> int:
        """Estimate how many cells a query must probe to reach the target recall@k.

        Calibrated by brute force on the sample. Neighbours are closer in a larger table than in
        its sample, so the estimate is conservative there.
        """
        points = np.unique(self.sample, axis=0)
        cells = self.codebooks.cells_of(points)
        probe_counts = [np.ones(1)]
        for query in points[:: len(points) // _CALIBRATION_QUERIES + 1]:
            nearest = np.argsort(squared_distances(query[None], points)[0])[1 : k + 1]
            probe_counts.append(self.codebooks.steps_to(query, cells[nearest]))
        return math.ceil(np.quantile(np.concatenate(probe_counts), recall))

    def search(
        self,
        queries: DataFrame,
        k: int,
        cells: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's top `k` matches as `query_id`, `rank`, `neighbour_id`, `distance`.

        A query probes `cells` whole cells, then continues until it has more than `k` candidates.
        Entries with the query's own id are skipped. Distances are exact doubles, with ties broken
        by the smaller id. Duplicate entries count as separate neighbours. Queries are deduplicated
        by id, keeping the vector that sorts first.
        """
        valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
        valid_queries = valid_queries.filter(size("vector") == self.sample.shape[1])
        route = partial(
            _route_queries, self.codebooks, self.cell_sizes, self.shard_rows, k, cells
        )
        probes = deduplicate_by_key(valid_queries, ["id"], [asc("vector")]).mapInArrow(
            route, _PROBE_SCHEMA
        )
        n_shards = int(self.cell_sizes.sum()) // self.shard_rows + 1
        matches = (
            self.entries.unionByName(probes, allowMissingColumns=True)
            .repartitionById(n_shards, col("shard").cast("int"))
            .sortWithinPartitions("shard", asc_nulls_last("cell"))
            .mapInArrow(partial(_search_shards, k=k), _MATCH_SCHEMA)
        )
        nearest_first = [asc("distance"), asc("neighbour_id")]
        ranked = get_top_n_per_key(matches, ["query_id"], nearest_first, k, "rank")
        return ranked.select("query_id", "rank", "neighbour_id", "distance")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` results (e.g. from probing all cells) that were retrieved."""
    join_keys = ["query_id", "neighbour_id"]
    hits = retrieved.select(*join_keys, lit(1).alias("hit")).distinct()
    (recall,) = (
        exact.join(hits, join_keys, "left").agg(avg(coalesce("hit", lit(0)))).first()
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda c: c != 0)
    )


def _sample_vectors(
    df: DataFrame, row_count: int, sample_size: int, seed: int
) -> np.ndarray:
    """Sample up to `sample_size` vectors, falling back to an arbitrary row if none is selected.

    Duplicate rows are sampled together, so a table of mostly duplicates can give an empty sample.
    """
    rand = Draws("id", "vector", seed=seed).uniform("codebooks")
    sample = (
        df.filter(rand * row_count < sample_size)
        .orderBy(rand)
        .limit(sample_size)
        .toArrow()
    )
    return _to_matrix((sample or df.limit(1).toArrow())["vector"].combine_chunks())


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign_cells_to_shards(
    cell_sizes: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first shard and shard count. Shards hold up to about 2 * `shard_rows`."""
    return sizes_to_bounds(cell_sizes)[:-1] // shard_rows, -(-cell_sizes // shard_rows)


def _route_queries(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    shard_rows: int,
    k: int,
    cells: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, listing the cells to probe in that shard."""
    first_shards, shard_counts = _assign_cells_to_shards(cell_sizes, shard_rows)
    for batch in batches:
        for row_index, query in enumerate(_to_matrix(batch["vector"])):
            nearest_cells = codebooks.walk(query)
            visited = list(itertools.islice(nearest_cells, cells))
            n_candidates = cell_sizes[visited].sum()
            while n_candidates <= k and (cell := next(nearest_cells, None)) is not None:
                visited.append(cell)
                n_candidates += cell_sizes[cell]

            visited = np.sort(visited)
            shards = concat_ranges(first_shards[visited], shard_counts[visited])
            bounds = find_run_bounds(shards)
            copies = batch.take(np.full(len(bounds) - 1, row_index))
            probe_cells = pa.ListArray.from_arrays(
                bounds, np.repeat(visited, shard_counts[visited])
            )
            yield pa.record_batch(
                [shards[bounds[:-1]], *copies.columns, probe_cells],
                ["shard", "id", "vector", "cells"],
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search one shard at a time, buffering its cell-sorted entries and streaming its probes."""
    for (_, is_probe), runs in itertools.groupby(
        _iter_shard_runs(batches), key=lambda run: run[0]
    ):
        run_batches = (batch for _, batch in runs)
        if not is_probe:
            entries = pa.concat_batches(run_batches)
        else:
            yield from (_rerank(entries, probes, k) for probes in run_batches)


def _iter_shard_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    for batch in batches:
        shard = batch["shard"].to_numpy()
        is_probe = np.asarray(batch["cell"].is_null())
        for start, end in itertools.pairwise(find_run_bounds(shard, is_probe)):
            yield (shard[start], is_probe[start]), batch[start:end]


def _rerank(entries: pa.RecordBatch, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return the `k` nearest entries within each probe's cells."""
    cells = entries["cell"].to_numpy()
    ids = entries["id"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    matches = []
    norms = squared_norms(vectors)
    queries = zip(
        probes["id"].to_numpy(), _to_matrix(probes["vector"]), probes["cells"]
    )
    for query_id, query, probe_cells in queries:
        starts, ends = (
            cells.searchsorted(probe_cells.values, side) for side in ("left", "right")
        )
        rows = concat_ranges(starts, ends - starts)
        rows = rows[ids[rows] != query_id]
        if len(rows) > k:
            # Prune with dot products, keeping the top k and any within rounding error of them.
            scores = norms[rows] - 2 * (vectors.take(rows, axis=0) @ query)
            tolerance = _ROUNDING_TOLERANCE * (norms[rows] + query @ query)
            rows = rows[
                scores - tolerance <= np.partition(scores + tolerance, k - 1)[k - 1]
            ]
        distances = np.sqrt(squared_norms(vectors[rows] - query))
        top_k = np.lexsort((ids[rows], distances))[:k]
        matches.append(
            (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
        )
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.record_batch(columns, ["query_id", "neighbour_id", "distance"])
