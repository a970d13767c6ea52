"""Distributed suffix array over many symbol sequences, used to find repeated substrings.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993): each pass ranks every suffix by a
pair of ranks from the previous pass. Only distinct pairs are sorted, so a run with a million copies
adds just one row per symbol to the sort. The rank tables are then used to compute the longest
common prefix (LCP) of adjacent suffixes, and the LCP intervals are merged bottom-up.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.relational import skew_join, union_all
from pitwall.runtime.scratch import stage, stage_with_metrics

_END_SENTINEL = -(2**63)
# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_SERIAL_BITS = 33


def find_longest_previous_matches(
    symbols: DataFrame, block_suffixes: int = 1 << 16
) -> DataFrame:
    """Find each suffix's longest prefix that also starts at an earlier (sequence, place).

    `symbols` has the columns `sequence`, `place`, `symbol` and `room`, the number of symbols from
    this one to the end of its contiguous run. The result has `sequence`, `place` and `matched`, and
    omits suffixes with no match. `block_suffixes` limits the block size that one task merges.
    """
    suffixes, rank_tables = _rank_suffixes(symbols)
    start = F.struct("sequence", "place")
    distinct_suffixes, metrics = stage_with_metrics(
        suffixes.groupBy("name", "symbol").agg(F.min(start).alias("start")),
        F.count("*").alias("suffixes"),
    )
    duplicates = suffixes.join(distinct_suffixes, "name").filter(start > F.col("start"))
    array = _with_lcp(_indexed(distinct_suffixes), rank_tables)
    return union_all(
        [
            duplicates.selectExpr("sequence", "place", "bigint(room) AS matched"),
            *_fold_intervals(array, metrics["suffixes"], block_suffixes),
        ]
    )


def _rank_suffixes(symbols: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the suffixes with their sort rank in `name`, and the rank table for each level.

    Equal suffixes share a rank. Level k ranks prefixes of 2^(k+1) symbols.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("place")
    ranked = symbols.withColumn("name", F.col("symbol"))
    rank_tables = []
    prev_rank_count = None
    while True:
        span = 1 << len(rank_tables)
        tail_rank = F.when(
            F.col("room") > span, F.lead("name", span).over(sequence_window)
        ).otherwise(_END_SENTINEL)
        pairs, pair_metrics = stage_with_metrics(
            ranked.withColumn("tail", tail_rank).withColumnRenamed("name", "head"),
            F.max("room").alias("room"),
        )
        ranks, rank_metrics = stage_with_metrics(
            pairs.select("head", "tail")
            .distinct()
            .orderBy("head", "tail")
            .withColumn("name", F.monotonically_increasing_id()),
            F.count("*").alias("names"),
        )
        if rank_metrics["names"] == prev_rank_count:
            return pairs.withColumnRenamed("head", "name").drop("tail"), rank_tables
        prev_rank_count = rank_metrics["names"]
        rank_tables.append(ranks)
        ranked = pairs.join(ranks, ["head", "tail"]).drop("head", "tail")
        if 2 * span >= (pair_metrics["room"] or 0):
            return stage(ranked), rank_tables


def _indexed(suffixes: DataFrame) -> DataFrame:
    """Convert sparse ranks to a contiguous index. The window sees one row per sort partition."""
    suffixes = suffixes.withColumn("part", F.shiftright("name", _SERIAL_BITS))
    partition_sizes = suffixes.groupBy("part").agg(F.count("*").alias("size"))
    offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return stage(
        skew_join(
            suffixes, partition_sizes.withColumn("before", offset), ["part"]
        ).select(
            (F.col("before") + F.col("name") % (1 << _SERIAL_BITS)).alias("index"),
            "name",
            "symbol",
            "start.*",
        )
    )


def _with_lcp(array: DataFrame, rank_tables: list[DataFrame]) -> DataFrame:
    """Add `lcp`, the LCP length with the previous suffix, by expanding ranks level by level."""
    previous = array.selectExpr("index + 1 AS index", "symbol", "name AS a")
    pairs = array.selectExpr("index", "symbol", "name AS b", "0L AS lcp")
    pairs = pairs.join(previous, ["index", "symbol"])
    for level, ranks in reversed(list(enumerate(rank_tables))):
        # Force a sort-merge join. Rank tables are small on disk, but broadcasting them would make
        # each task hold all of them in memory at once.
        ranks = ranks.hint("merge")
        for side in "ab":
            # An exhausted suffix has no rank to expand and matches nothing at later levels.
            pairs = pairs.join(
                ranks.toDF(f"{side}_head", f"{side}_tail", side), side, "left"
            )
        pairs = pairs.selectExpr(
            "index",
            "if(a_head = b_head, a_tail, a_head) AS a",
            "if(a_head = b_head, b_tail, b_head) AS b",
            f"if(a_head = b_head, lcp + {1 << level}, lcp) AS lcp",
        )
    return array.join(pairs, "index", "left").selectExpr(
        "index", "coalesce(lcp, 0) AS lcp", "sequence", "bigint(place) AS place"
    )


def _fold_intervals(
    array: DataFrame, suffixes: int, block_suffixes: int
) -> list[DataFrame]:
    """Merge LCP intervals per block, then use wider blocks for the few that cross a boundary."""
    schema = "index bigint, lcp bigint, sequence bigint, place bigint, matched bigint"
    matches, block_size = [], 1
    while block_size <= suffixes:
        block_size *= block_suffixes
        blocks = array.withColumn("block", F.expr(f"index div {block_size}")).groupBy(
            "block"
        )
        is_last_pass = block_size > suffixes
        merged = stage(
            blocks.applyInArrow(
                lambda block: _merge_lcp_intervals(block, is_last_pass), schema
            )
        )
        matches.append(
            merged.filter("matched > 0").select("sequence", "place", "matched")
        )
        array = merged.filter("matched IS NULL").drop("matched")
    return matches


def _merge_lcp_intervals(block: pa.Table, is_whole_array: bool) -> pa.Table:
    """Merge adjacent intervals wherever their LCP is a local maximum.

    Each interval is represented by its earliest suffix. When two merge, the later suffix is emitted
    with the length of its longest previous match. Intervals that reach a block boundary, at most
    two per depth, remain unresolved and are returned with a null `matched`.
    """
    block = block.sort_by("index")
    entries = list(
        zip(*block.select(["index", "lcp", "sequence", "place"]).to_pydict().values())
    )
    if is_whole_array:
        entries.append((None, 0, None, None))
    stack, rows = [], []
    for entry in entries:
        while len(stack) > 1 and stack[-1][1] >= max(entry[1], stack[-2][1]):
            inner, outer = stack.pop(), stack.pop()
            earlier, later = sorted([inner[2:], outer[2:]])
            rows.append((None, None, *later, inner[1]))
            stack.append(outer[:2] + earlier)
        stack.append(entry)
    rows += [(*entry, None) for entry in stack]
    columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
    return pa.table(columns, names=["index", "lcp", "sequence", "place", "matched"])
