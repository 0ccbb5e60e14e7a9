"""Exact top-k nearest neighbour search between two vector tables, without scoring all pairs.

Up to ``spark.tastemap.indexRows`` items are indexed once and broadcast. Larger tables are partitioned into
cells and stay distributed. Each query probes its most promising cell first, then only the few cells whose
direction and norm bounds show they could improve its top k. Item categories (``shelf``) that fit in one
task are bin-packed instead of split. All strategies return the same rows.
"""

import math
from collections import Counter
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import squared_norm, normalize_vectors, get_vector_size
from tastemap.kernels import BroadcastWrapper, search_tasks
from tastemap.kernels.arrays import to_matrix
from tastemap.kernels.cells import CellTree, to_index_points
from tastemap.kernels.matching import TopKConfig
from tastemap.limits import INDEX_ROWS
from tastemap.operators.ranking import top_k_per_group
from tastemap.operators.skew import skew_aware_join, estimate_size_bytes, sample_by_hash
from tastemap.sources.scratch import materialize

SIMILARITY_DECIMALS = 6

# Size limits for the cell tree, which is built from a sample and broadcast.
_MAX_CELLS = 32_768
_MAX_SHELVES = 4_096
_SAMPLES_PER_CELL = 32

# Replicating and indexing a cell is only worthwhile if the task has at least one query per this many items.
_ITEMS_PER_QUERY = 8
_QUERY_BYTES_PER_TASK = 128 * 1024
_MATCHES_PER_TASK = 2_000_000

_MATCH_SCHEMA = "query_id bigint, shelf string, rank int, item_id bigint, score double"


class VectorSearch:
    """A reusable search index over ``items`` (``id_column``, ``vector``).

    Matches are ranked by cosine ``similarity`` rounded to six decimals; zero vectors are dropped from both items
    and queries. With ``inner_product``, they are ranked by ``score``, the raw inner product. Ties are broken by
    ascending id. If ``shelf`` names a non-null string column of categories, results are ranked per category.
    """

    def __init__(
        self,
        items: DataFrame,
        id_column: str,
        *,
        shelf: str | None = None,
        inner_product: bool = False,
    ):
        self._id_column = id_column
        self._shelf = shelf
        self._inner_product = inner_product
        category = F.col(shelf) if shelf else F.lit("")
        items = self._prepare(
            items.select(
                F.col(id_column).alias("item_id"), category.alias("shelf"), "vector"
            )
        )
        head = items.limit(INDEX_ROWS.of(items) + 1).toArrow()
        self._parts = (
            [_BroadcastIndex(items, head)]
            if len(head) <= INDEX_ROWS.of(items)
            else _partition_items(items)
        )

    def top(
        self,
        queries: DataFrame,
        id_column: str,
        k: int,
        *,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``k`` items for each row of ``queries`` (``id_column``, ``vector``), with a 1-based ``rank``.

        ``excluded`` holds the query and item id pairs to omit from the results.
        """
        if k < 1:
            raise ValueError(f"A list needs a positive length, not k={k}")
        config = TopKConfig(k, None if self._inner_product else SIMILARITY_DECIMALS)
        queries = self._prepare(
            queries.select(F.col(id_column).alias("query_id"), "vector")
        )
        if excluded is not None:
            excluded = excluded.select(
                F.col(id_column).alias("query_id"),
                F.col(self._id_column).alias("item_id"),
            )

        matches = reduce(
            DataFrame.unionByName,
            (index.top(queries, config, excluded) for index in self._parts),
        )
        category_columns = [F.col("shelf").alias(self._shelf)] if self._shelf else []
        score = F.col("score").alias("score" if self._inner_product else "similarity")
        return matches.select(
            F.col("query_id").alias(id_column),
            *category_columns,
            "rank",
            F.col("item_id").alias(self._id_column),
            score,
        )

    def _prepare(self, table: DataFrame) -> DataFrame:
        table = table.withColumn("vector", F.col("vector").cast("array<double>"))
        return table if self._inner_product else normalize_vectors(table)


def find_nearest_neighbours(table: DataFrame, id_column: str, k: int) -> DataFrame:
    """Return the ``k`` nearest other rows (``rank``, ``similar_id``, ``similarity``) for each nonzero vector."""
    candidates = table.select(id_column, F.col(id_column).alias("similar_id"), "vector")
    return VectorSearch(candidates, "similar_id").top(
        table, id_column, k, excluded=candidates
    )


class _BroadcastIndex:
    """An index that broadcasts all items to every task."""

    def __init__(self, items: DataFrame, rows: pa.Table):
        self._item_ids = items.select("item_id")
        indexes = {
            category: search_tasks.build_index(group)
            for category, group in search_tasks.group_by_shelf(rows).items()
        }
        self._indexes = items.sparkSession.sparkContext.broadcast(
            BroadcastWrapper(indexes)
        )

    def top(
        self, queries: DataFrame, config: TopKConfig, excluded: DataFrame | None
    ) -> DataFrame:
        if excluded is not None:
            excluded = excluded.join(
                F.broadcast(self._item_ids), "item_id", "left_semi"
            )
        queries = _with_exclusions(queries, excluded, ["query_id"]).repartition(
            _estimate_task_count(queries), F.xxhash64("query_id")
        )
        return queries.mapInArrow(
            partial(search_tasks.search_indexes, self._indexes, config), _MATCH_SCHEMA
        )


class _BinPackedIndex:
    """An index that bin-packs whole categories into task-sized cells.

    Each query probes every cell once, and the results need no merging.
    """

    def __init__(self, items: DataFrame, sizes: dict[str, int]):
        cells = []
        cell = 0
        cell_size = 0
        capacity = INDEX_ROWS.of(items)
        for size in sizes.values():
            cell, cell_size = (
                (cell, cell_size + size)
                if cell_size + size <= capacity
                else (cell + 1, size)
            )
            cells.append(cell)
        assignments = items.sparkSession.createDataFrame(
            pa.table({"shelf": list(sizes), "cell": cells})
        )
        self._items = items.join(F.broadcast(assignments), "shelf")
        self._shelves = Counter(cells)

    def top(
        self, queries: DataFrame, config: TopKConfig, excluded: DataFrame | None
    ) -> DataFrame:
        queries, max_rows = materialize(queries), INDEX_ROWS.of(queries)
        max_probes = {
            cell: min(_MATCHES_PER_TASK // (count * config.k) + 1, max_rows)
            for cell, count in self._shelves.items()
        }
        replica_counts = _compute_replica_counts(
            queries, dict.fromkeys(max_probes, queries.count() or 1), max_probes
        )
        probes = queries.withColumn(
            "cell", F.expr(f"explode(sequence(0L, {len(max_probes) - 1}L))")
        )
        probes = _with_exclusions(
            probes, _with_cells(excluded, self._items), ["query_id", "cell"]
        )
        search_fn = partial(
            search_tasks.search_tile, search_tasks.search_shelves, config
        )
        return _search_replicated_cells(
            probes, self._items, replica_counts, search_fn, _MATCH_SCHEMA
        )


class _PartitionedIndex:
    """An index that materializes items with their cell ids and broadcasts only the cell layout."""

    def __init__(self, items: DataFrame, categories: list[str], count: int):
        sc = items.sparkSession.sparkContext
        stride = math.ceil(
            max(INDEX_ROWS.of(items), count / _MAX_CELLS) / _SAMPLES_PER_CELL
        )
        self._cell_rows = stride * _SAMPLES_PER_CELL
        sample = search_tasks.group_by_shelf(sample_by_hash(items, stride).toArrow())
        groups = dict.fromkeys(categories, (np.empty(0), np.empty(0)))
        for category, rows in sample.items():
            groups[category] = rows["item_id"].to_numpy(), to_index_points(
                to_matrix(rows["vector"])
            )
        tree = CellTree(list(groups.values()), _SAMPLES_PER_CELL)

        assign_cells = partial(
            search_tasks.place_items, sc.broadcast(BroadcastWrapper((tree, categories)))
        )
        self._items = materialize(
            items.mapInArrow(assign_cells, f"{items.schema.toDDL()}, cell bigint")
        )
        tree.enclose(*_compute_cell_bounds(self._items))
        self._layout = sc.broadcast(BroadcastWrapper((tree, categories)))

    def top(
        self, queries: DataFrame, config: TopKConfig, excluded: DataFrame | None
    ) -> DataFrame:
        excluded = _with_cells(excluded, self._items)
        assign_cells = partial(search_tasks.place_queries, self._layout)
        initial_probes = materialize(
            queries.mapInArrow(
                assign_cells, "query_id bigint, vector array<double>, cell bigint"
            )
        )

        search_fn = partial(search_tasks.search_first_cell, self._layout)
        schema = f"{_MATCH_SCHEMA}, is_final boolean, vector array<double>, cell bigint"
        initial_matches = materialize(
            self._probe(initial_probes, excluded, search_fn, config, schema)
        )
        thresholds = initial_matches.where(F.col("cell").isNotNull()).drop(
            "rank", "is_final"
        )
        probes = thresholds.mapInArrow(
            partial(search_tasks.further_probes, self._layout, config),
            thresholds.drop("shelf").schema,
        )
        extra_matches = self._probe(
            probes, excluded, search_tasks.search_further_cell, config, _MATCH_SCHEMA
        )

        final_matches, partial_matches = (
            initial_matches.where(condition).select(*extra_matches.columns)
            for condition in ("is_final", "NOT is_final")
        )
        candidates = partial_matches.unionByName(extra_matches).drop("rank")
        return final_matches.unionByName(
            top_k_per_group(
                candidates,
                ["query_id", "shelf"],
                [F.desc("score"), "item_id"],
                config.k,
            )
        )

    def _probe(
        self,
        probes: DataFrame,
        excluded: DataFrame | None,
        search_fn,
        config: TopKConfig,
        schema: str,
    ) -> DataFrame:
        probe_counts = dict(probes.groupBy("cell").count().collect())
        replica_counts = _compute_replica_counts(
            probes, probe_counts, dict.fromkeys(probe_counts, self._cell_rows)
        )
        probes = _with_exclusions(probes, excluded, ["query_id", "cell"])
        return _search_replicated_cells(
            probes,
            self._items,
            replica_counts,
            partial(search_tasks.search_tile, search_fn, config),
            schema,
        )


def _compute_replica_counts(
    probes: DataFrame, probe_counts: dict[int, int], max_probes: dict[int, int]
) -> dict[int, int]:
    """Return the replicas needed per cell to keep each within ``max_probes`` and let large searches use every core."""
    probes_per_core = (
        sum(probe_counts.values()) / probes.sparkSession.sparkContext.defaultParallelism
    )
    return {
        cell: max(
            math.ceil(count / max_probes[cell]),
            round(count / max(probes_per_core, max_probes[cell] / _ITEMS_PER_QUERY)),
        )
        for cell, count in probe_counts.items()
    }


def _search_replicated_cells(
    probes: DataFrame, items: DataFrame, copies: dict[int, int], search_fn, schema: str
) -> DataFrame:
    """Cogroup probes and items by cell, splitting each cell's probes across ``copies`` replicas, one task each."""
    cells, counts = (
        np.fromiter(values, np.int64) for values in (copies, copies.values())
    )
    replicas = pa.table(
        {"cell": cells, "copies": counts, "first": counts.cumsum() - counts}
    )
    replicas = F.broadcast(probes.sparkSession.createDataFrame(replicas))
    probes = probes.join(replicas, "cell").withColumn(
        "tile", F.expr("int(first + pmod(xxhash64(query_id), copies))")
    )
    items = items.join(replicas, "cell").selectExpr(
        "*", "explode(sequence(int(first), int(first + copies - 1))) AS tile"
    )
    # Both sides share lineage; toDF re-aliases the columns so that cogroup can resolve them unambiguously.
    probes, items = (
        df.toDF(*df.columns)
        .drop("copies", "first")
        .repartitionById(int(counts.sum()) or 1, "tile")
        .groupBy("tile")
        for df in (probes, items)
    )
    return probes.cogroup(items).applyInArrow(
        lambda left, right: search_fn(left, right), schema
    )


def _partition_items(items: DataFrame) -> list[_BinPackedIndex | _PartitionedIndex]:
    """Partition the items into cells, sharding by category if there are too many categories for one tree."""
    items = materialize(items)
    num_shards = math.ceil(items.select("shelf").distinct().count() / _MAX_SHELVES)
    indexes = []
    for shard_id in range(num_shards):
        shard = items.where(F.pmod(F.xxhash64("shelf"), F.lit(num_shards)) == shard_id)
        sizes, capacity = sorted(
            shard.groupBy("shelf").count().collect()
        ), INDEX_ROWS.of(items)
        if small := {category: size for category, size in sizes if size <= capacity}:
            indexes.append(_BinPackedIndex(shard, small))
        if large := {category: size for category, size in sizes if size > capacity}:
            indexes.append(
                _PartitionedIndex(
                    shard.where(F.col("shelf").isin(*large)),
                    list(large),
                    sum(large.values()),
                )
            )
    return indexes


def _estimate_task_count(queries: DataFrame) -> int:
    """Size tasks much smaller than Spark would, because searching costs far more than shuffling a vector."""
    spark = queries.sparkSession
    max_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return min(estimate_size_bytes(queries) // _QUERY_BYTES_PER_TASK + 1, max_tasks)


def _compute_cell_bounds(items: DataFrame) -> tuple[np.ndarray, ...]:
    """Return the cell ids, the lower and upper bounds of their index points, and their minimum item ids."""
    dim = get_vector_size(items)
    with_norms = items.withColumn("length", F.sqrt(squared_norm("vector", dim)))
    point = [
        *(F.expr(f"coalesce(try_divide(vector[{i}], length), 0)") for i in range(dim)),
        "length",
    ]
    bounds = (F.array(*map(agg_fn, point)) for agg_fn in (F.min, F.max))
    cells, lower, upper, min_ids = (
        with_norms.groupBy("cell").agg(*bounds, F.min("item_id")).toArrow().columns
    )
    return cells.to_numpy(), to_matrix(lower), to_matrix(upper), min_ids.to_numpy()


def _with_cells(excluded: DataFrame | None, items: DataFrame) -> DataFrame | None:
    if excluded is None:
        return None
    return materialize(
        skew_aware_join(
            excluded.distinct(), items.select("item_id", "cell"), ["item_id"]
        )
    )


def _with_exclusions(
    queries: DataFrame, excluded: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Add an array of excluded item ids. Its size is bounded by the number of items in one task."""
    if excluded is None:
        return queries.withColumn("banned", F.lit(None).cast("array<bigint>"))
    return queries.join(
        excluded.groupBy(*keys).agg(F.collect_set("item_id").alias("banned")),
        keys,
        "left",
    )
