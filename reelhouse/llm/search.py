"""Exact top-k search by inner product, with MaxScore pruning.

Each vector dimension is a *term*. A shard holds one posting list of candidate impacts per term. A list's minimum and
maximum give an upper bound on that term's contribution to any score. Once a query has k results, the terms with the
lowest bounds, whose sum is below the k-th score, are *non-essential*. Only essential posting lists are traversed;
non-essential ones are probed for a candidate only while it can still reach the top k.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, and each task searches one
shard for one block. Nothing is broadcast or collected. A window function then merges the per-shard results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.texts import concat_ranges
from reelhouse.operators.ranking import top_k
from reelhouse.storage import stage

# Shards are searched in segments that start small, to establish a pruning threshold early, and grow to this size.
_MAX_SEGMENT_SIZE = 2048
_QUERY_BATCH_SIZE = 128
_NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: float) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ChunkedArray, n_terms: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), n_terms), np.int64)
    matrix.flat[concat_ranges(np.arange(len(lengths)) * n_terms, lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def max_score_candidates(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run MaxScore on one segment and return (query, candidate, score) for scores at or above the query's threshold.

    ``weights`` has one row per query and ``postings`` one row per term. Upper bounds are clamped to at least zero,
    the contribution of a term that is absent from a candidate.
    """
    upper_bounds = np.maximum(
        np.maximum(weights * postings.max(axis=1), weights * postings.min(axis=1)), 0
    )
    term_order = np.argsort(upper_bounds, axis=1)
    # cumulative_bounds[q, n] is the maximum total contribution of the n lowest-bound terms of query q.
    cumulative_bounds = np.pad(
        np.cumsum(np.take_along_axis(upper_bounds, term_order, axis=1), axis=1),
        ((0, 0), (1, 0)),
    )
    n_non_essential = (cumulative_bounds[:, 1:] < thresholds[:, None]).sum(axis=1)
    is_essential = np.argsort(term_order, axis=1) >= n_non_essential[:, None]

    partial_scores = (weights * is_essential) @ postings
    min_partial_scores = (
        thresholds - cumulative_bounds[np.arange(len(weights)), n_non_essential]
    )
    query, candidate = np.nonzero(partial_scores >= min_partial_scores[:, None])
    score = partial_scores[query, candidate]
    n_remaining = n_non_essential[query]
    results = []
    while True:
        done = n_remaining == 0
        results.append((query[done], candidate[done], score[done]))
        if done.all():
            return tuple(np.concatenate(column) for column in zip(*results))
        n_remaining -= 1
        term = term_order[query, n_remaining]
        score += weights[query, term] * postings[term, candidate]
        active = np.flatnonzero(
            ~done & (score + cumulative_bounds[query, n_remaining] >= thresholds[query])
        )
        query = query[active]
        candidate = candidate[active]
        score = score[active]
        n_remaining = n_remaining[active]


def _search_top_k(
    weights: np.ndarray, self_indices: np.ndarray, postings: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top k as (query, candidate, score), excluding ``self_indices``. Ties go to the lower index."""
    best = np.empty((3, 0), np.int64)
    thresholds = np.full(len(weights), _NO_SCORE, weights.dtype)
    start = 0
    while start < postings.shape[1]:
        stop = start + min(max(start, 4 * k), _MAX_SEGMENT_SIZE)
        query, candidate, score = max_score_candidates(
            weights, postings[:, start:stop], thresholds
        )
        hits = np.stack([query, candidate + start, score.astype(np.int64)])
        best = np.concatenate([best, hits[:, hits[1] != self_indices[query]]], axis=1)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0]) + 1
        thresholds[best[0, rank == k]] = best[2, rank == k]
        best, start = best[:, rank <= k], stop
    return best[0], best[1], best[2]


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    n_terms = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (queries, shard)
    )
    weights = _to_matrix(queries["vector"], n_terms)
    postings = _to_matrix(shard["vector"], n_terms).T
    score_bound = (
        np.abs(weights.astype(float))
        @ np.abs(postings.astype(float)).max(axis=1, initial=0)
    ).max(initial=0)
    if score_bound >= 2**62:
        raise OverflowError(
            "Scores may not fit 64 bits; quantise the vectors with a smaller scale"
        )
    # Floating-point multiplication is much faster, and is exact as long as all sums fit in the mantissa.
    exact_dtype = (
        np.float32
        if score_bound < 2**22
        else np.float64 if score_bound < 2**51 else np.int64
    )
    weights = weights.astype(exact_dtype)
    postings = np.ascontiguousarray(postings, exact_dtype)
    self_indices = np.where(
        np.isin(query_ids, candidate_ids) & exclude_self,
        np.searchsorted(candidate_ids, query_ids),
        -1,
    )

    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(weights), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query, candidate, score = _search_top_k(
            weights[batch], self_indices[batch], postings, k
        )
        results.append(
            np.stack([query_ids[batch][query], candidate_ids[candidate], score])
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _prepare_vectors(vectors: DataFrame, label: str) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = typed.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return stage(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")), label)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 8192,
    shard_rows: int = 32768,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the lower id. With ``exclude_self``, a query
    skips the candidate with the same id. Rows with a null id, vector or component are dropped, shorter vectors are
    zero-padded, and duplicate ids keep the smallest vector. Each task holds about ``block_rows`` queries and
    ``shard_rows`` candidates; neither setting affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries, "queries")
    candidates = _prepare_vectors(candidates, "candidates")
    n_queries = queries.count()
    n_shards = candidates.count() // shard_rows + 1
    # Use spare cores for more query blocks rather than more shards, because larger shards prune better.
    cores_per_shard = queries.sparkSession.sparkContext.defaultParallelism // n_shards
    n_blocks = max(
        n_queries // block_rows + 1,
        min(cores_per_shard, n_queries // _QUERY_BATCH_SIZE),
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
        return df.withColumn(partition_col, partition_id).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    cogrouped = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            partition_and_replicate(
                candidates, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
    )
    shard_results = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    merged = top_k(shard_results, k, [F.desc("score"), "vec_id"], by=["query_id"])
    return merged.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
