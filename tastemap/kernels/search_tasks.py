"""What the tasks of a vector search do with their Arrow batches. ``operators.search`` lays out the job."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemap.kernels.arrays import flatten, to_matrix
from tastemap.kernels.cells import to_index_points
from tastemap.kernels.matching import Bar, ItemIndex, TopKConfig, positions_by_value

# A search needs several times the memory of its result, so it is run for this many matches at a time.
_BATCH_MATCHES = 250_000


def build_index(items: pa.Table) -> ItemIndex:
    return ItemIndex(items["item_id"].to_numpy(), to_matrix(items["vector"]))


def group_by_shelf(rows: pa.Table) -> dict[str, pa.Table]:
    shelves, rows = pc.unique(rows["shelf"]), rows.combine_chunks()
    positions = positions_by_value(pc.index_in(rows["shelf"], shelves).to_numpy())
    return {shelves[number].as_py(): rows.take(at) for number, at in positions.items()}


def search_indexes(
    indexes, wanted: TopKConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Answer queries from a broadcast index per shelf."""
    for queries in filter(len, batches):
        for shelf, index in indexes.value.items():
            yield _search_batch(queries, index, shelf, Bar.lowest(wanted, len(queries)))


def place_items(layout, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each item's cell."""
    tree, shelves = layout.value
    for items in filter(len, batches):
        cells = tree.locate(
            items["item_id"].to_numpy(),
            to_index_points(to_matrix(items["vector"])),
            _get_root_nodes(items, shelves),
        )
        yield items.append_column("cell", pa.array(cells))


def place_queries(
    layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each query to its most promising cell on every shelf."""
    tree, shelves = layout.value
    for queries in filter(len, batches):
        for root in range(len(shelves)):
            yield queries.append_column(
                "cell",
                pa.array(tree.most_promising(to_matrix(queries["vector"]), root)),
            )


def search_tile(
    search: Callable, wanted: TopKConfig, queries: pa.Table, items: pa.Table
) -> pa.Table:
    """All that ``search`` finds for the queries that meet one copy of a cell."""
    if not len(queries):
        return pa.table({})
    batches = queries.combine_chunks().to_batches(max(_BATCH_MATCHES // wanted.k, 1))
    return pa.concat_tables(
        map(pa.table, search(wanted, batches, items)), promote_options="default"
    )


def search_shelves(
    wanted: TopKConfig, batches: list[pa.RecordBatch], items: pa.Table
) -> Iterator:
    """The lists of every query on each of the whole shelves in ``items``."""
    for shelf, part in group_by_shelf(items).items():
        index = build_index(part)
        for queries in batches:
            yield _search_batch(queries, index, shelf, Bar.lowest(wanted, len(queries)))


def search_first_cell(
    layout, wanted: TopKConfig, batches: list[pa.RecordBatch], items: pa.Table
) -> Iterator:
    """A cell's matches, and whether their list ``is_final`` because no other cell can improve it.

    Each other query also gets a row with its vector, this cell and the match to beat.
    """
    (tree, shelves), index = layout.value, build_index(items)
    shelf = items["shelf"][0].as_py()
    home = items["cell"][0].as_py()
    for queries in batches:
        bar = Bar.lowest(wanted, len(queries))
        is_open = np.zeros(len(queries), bool)
        matches = _search_batch(queries, index, shelf, bar)
        for cell, rivals in tree.contenders(
            to_matrix(queries["vector"]), shelves.index(shelf), bar.is_beaten
        ):
            is_open[rivals] |= cell != home
        bars = {
            "shelf": pa.repeat(shelf, len(queries)),
            "item_id": bar.ids,
            "score": bar.scores,
        }
        bars = pa.record_batch(
            bars | {name: queries[name] for name in ("query_id", "vector", "cell")}
        ).filter(is_open)
        yield matches.append_column(
            "is_final", pc.invert(pc.is_in(matches["query_id"], bars["query_id"]))
        )
        yield bars


def further_probes(
    layout, wanted: TopKConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each query on to the other cells that might beat its bar. No batch is longer than the one it came from."""
    tree, shelves = layout.value
    for batch in filter(len, batches):
        for root, rows in positions_by_value(_get_root_nodes(batch, shelves)).items():
            bars = batch.take(rows)
            bar = Bar(wanted, bars["score"].to_numpy(), bars["item_id"].to_numpy())
            searched = bars["cell"].to_numpy()
            for cell, rivals in tree.contenders(
                to_matrix(bars["vector"]), root, bar.is_beaten
            ):
                probes = bars.drop_columns(["shelf", "cell"]).take(
                    rivals[searched[rivals] != cell]
                )
                yield probes.append_column("cell", pa.repeat(cell, len(probes)))


def search_further_cell(
    wanted: TopKConfig, batches: list[pa.RecordBatch], items: pa.Table
) -> Iterator:
    index = build_index(items)
    shelf = items["shelf"][0].as_py()
    for probes in batches:
        yield _search_batch(
            probes,
            index,
            shelf,
            Bar(wanted, probes["score"].to_numpy(), probes["item_id"].to_numpy()),
        )


def _search_batch(
    queries: pa.Table | pa.RecordBatch, index: ItemIndex, shelf: str, bar: Bar
) -> pa.RecordBatch:
    matches = index.search(
        to_matrix(queries["vector"]), bar, *flatten(queries["banned"])
    )
    return pa.record_batch(
        {
            "query_id": queries["query_id"].to_numpy()[matches.rows],
            "shelf": pa.repeat(shelf, len(matches.rows)),
            "rank": matches.ranks,
            "item_id": matches.ids,
            "score": matches.scores,
        }
    )


def _get_root_nodes(rows: pa.RecordBatch, shelves: list[str]) -> np.ndarray:
    return pc.index_in(rows["shelf"], pa.array(shelves, rows["shelf"].type)).to_numpy()
