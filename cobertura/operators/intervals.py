"""Set operations on run tables: rows (keys, row, col_start, col_end, ...), ``col_end`` exclusive.

Work follows the number of runs, never the number of cells, and is partitioned by grid
row (and column block, where runs of different areas may crowd one place).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COLUMNS = 1024
_NOTHING = -1


def align_runs(left: DataFrame, right: DataFrame, keys: Iterable[str] = ("target",)) -> DataFrame:
    """Cut two maps where either changes: keys, row, col_start, col_end, left_value, right_value.

    A value is null where its map has none; where both have none there is no row. Runs
    of one map must not overlap, and values must not be negative.

    Each run becomes two changes, to its value and to nothing. One window per grid row
    carries the last change of either map forward.
    """
    keys = list(keys)

    def changes(runs: DataFrame, name: str, other: str) -> DataFrame:
        ends = F.array(F.struct(F.col("col_start").alias("col"), F.col("value").cast("long").alias("now")),
                       F.struct(F.col("col_end").alias("col"), F.lit(_NOTHING).cast("long").alias("now")))
        return runs.select(*keys, "row", F.explode(ends).alias("c")).select(
            *keys, "row", "c.col", F.col("c.now").alias(name), F.lit(None).cast("long").alias(other))

    both = changes(left, "l", "r").unionByName(changes(right, "r", "l"))
    # At one column, runs end before others start.
    in_order = Window.partitionBy(*keys, "row").orderBy("col", F.coalesce("l", "r"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def state(name: str):
        last = F.last(name, ignorenulls=True).over(so_far)
        return F.when(last != _NOTHING, last)

    return both.select(
        *keys, "row", F.col("col").alias("col_start"), F.lead("col").over(in_order).alias("col_end"),
        state("l").alias("left_value"), state("r").alias("right_value"),
    ).filter("col_start < col_end and (left_value is not null or right_value is not null)")


def join_runs(runs: DataFrame, keys: Iterable[str]) -> DataFrame:
    """The cells that any run of the same keys covers, as runs that neither overlap nor touch."""
    keys = list(keys)
    in_order = Window.partitionBy(*keys, "row").orderBy("col_start", "col_end")
    reach = F.max("col_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.select(*keys, "row", "col_start", "col_end", (reach >= F.col("col_start")).alias("joined"))
    island = F.sum(F.when(F.col("joined"), 0).otherwise(1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("island", island).groupBy(*keys, "row", "island").agg(
        F.min("col_start").alias("col_start"), F.max("col_end").alias("col_end")).drop("island")


def _by_block(runs: DataFrame, block: int) -> DataFrame:
    """Runs cut at every ``block``-th column."""
    blocks = F.sequence(F.floor(F.col("col_start") / block), F.floor((F.col("col_end") - 1) / block))
    cut = runs.filter("col_start < col_end").withColumn("block", F.explode(blocks))
    return cut.withColumn("col_start", F.greatest("col_start", F.col("block") * block).cast("int")).withColumn(
        "col_end", F.least("col_end", (F.col("block") + 1) * block).cast("int"))


def intersect_runs(left: DataFrame, right: DataFrame, keys: Iterable[str] = ("target",),
                   block: int = BLOCK_COLUMNS) -> DataFrame:
    """Cells covered by a run of both tables, with the other columns of both.

    Runs are cut at column blocks and meet within (keys, row, block), so that a row with
    many runs isn't compared with itself as a whole. A run pair may come back in several
    pieces; the cells are the same for any ``block``.
    """
    keys = list(keys)
    other = _by_block(right, block).withColumnsRenamed({"col_start": "other_start", "col_end": "other_end"})
    met = _by_block(left, block).join(other, [*keys, "row", "block"]).filter(
        "col_start < other_end and other_start < col_end")
    return met.withColumn("col_start", F.greatest("col_start", "other_start")).withColumn(
        "col_end", F.least("col_end", "other_end")).drop("other_start", "other_end", "block")
