"""Join IP addresses to the CIDR blocks that contain them.

Containment is a range condition, which Spark could only run as a nested loop join. Bucketing the address space
into two grids, a coarse one for wide blocks and a fine one for narrow blocks, turns it into an equi-join.
Each block is indexed by the cells it overlaps, and each address probes only its own cell in each grid:

- an address yields two join keys, regardless of how many prefix lengths are in use;
- a cell holds at most 141 distinct networks, so few candidates fail the final range check;
- a cell spans at most 2^18 addresses, so even ``0.0.0.0/0`` doesn't send all addresses to one task.

Blocks must have the columns ``first_address`` (host bits cleared) and ``network_size``. Their other columns
are passed through to the output. The rows to be matched must have an ``address`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, coalesce, count, desc, expr, lit, struct

from tillflow.operators.evaluation import materialize
from tillflow.operators.joins import Lookup

# A cell is 64 times as wide as its grid's narrowest block: /32 for the fine grid, /20 for the coarse grid.
_LONGEST_COARSE_PREFIX = 20
_SLOT_BITS = 6
_FINE_BITS = _SLOT_BITS
_COARSE_BITS = _SLOT_BITS + 32 - _LONGEST_COARSE_PREFIX

_CELL = "_cell"
_GRID_BITS_SQL = (
    f"IF(network_size <= {_LONGEST_COARSE_PREFIX}, {_COARSE_BITS}, {_FINE_BITS})"
)
_LAST_ADDRESS_SQL = "first_address + shiftleft(1L, 32 - network_size) - 1"


class BlockIndex:
    """Index for finding all CIDR blocks that contain an address."""

    def __init__(self, blocks: DataFrame):
        self._cells = Lookup(_explode_to_cells(blocks), [_CELL])

    def match_addresses(self, addresses: DataFrame) -> DataFrame:
        """Join each row to every block that contains its address. Intended for input with few rows per address."""
        cells_sql = f"explode(array({_cell_sql('address', _COARSE_BITS)}, {_cell_sql('address', _FINE_BITS)})) AS {_CELL}"
        probes = addresses.filter("address IS NOT NULL").selectExpr("*", cells_sql)
        in_range = expr(f"first_address <= address AND address <= {_LAST_ADDRESS_SQL}")
        return self._cells.join(probes, condition=in_range, skewed=False).drop(_CELL)

    def match_rows(self, df: DataFrame) -> DataFrame:
        """Like ``match_addresses``, but for input that may be heavily skewed by address.

        If the index is too large to broadcast, it is joined to the distinct addresses first, so the
        input is read twice and shuffled once.
        """
        if self._cells.is_broadcast:
            return self.match_addresses(df)
        return _join_by_address(df, self.match_addresses, "inner")


class NarrowestBlockIndex:
    """Index for longest-prefix matching of addresses to CIDR blocks. Requires at most one block per network.

    A cell has 64 slots, each the size of its grid's narrowest block. Every block stores a bitmask of the slots
    that it covers and no narrower block does, so an address matches at most one block per grid.
    """

    def __init__(self, blocks: DataFrame):
        first_slot = _slot_sql("first_address", _GRID_BITS_SQL)
        last_slot = _slot_sql(_LAST_ADDRESS_SQL, _GRID_BITS_SQL)
        block_masks = _explode_to_cells(blocks).select(
            _CELL,
            struct(*blocks.columns).alias("_block"),
            expr(
                f"shiftleft(-1L, {first_slot}) & shiftrightunsigned(-1L, 63 - {last_slot}) AS _slots"
            ),
        )
        cell_window = Window.partitionBy(_CELL).orderBy(desc("_block.network_size"))
        narrower_mask = bit_or("_slots").over(
            cell_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exclusive_masks = block_masks.withColumn("taken", narrower_mask).withColumn(
            "_slots", expr("_slots & ~coalesce(taken, 0)")
        )
        self._cells = Lookup(
            exclusive_masks.filter("_slots <> 0").drop("taken"), [_CELL]
        )

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return each row exactly once, with its narrowest block in the struct ``output_col`` (null if unmatched).

        The input is not shuffled if the index can be broadcast, and is shuffled only once otherwise.
        """
        if self._cells.is_broadcast:
            return self._look_up(df, output_col)
        return _join_by_address(
            df, lambda addresses: self._look_up(addresses, output_col), "left"
        )

    def _look_up(self, df: DataFrame, output_col: str) -> DataFrame:
        df = df.withColumn(output_col, lit(None))
        for bits in (_FINE_BITS, _COARSE_BITS):
            probes = df.withColumn(_CELL, expr(_cell_sql("address", bits)))
            in_mask = expr(f"getbit(_slots, {_slot_sql('address', bits)}) = 1")
            joined = self._cells.join(probes, "left", in_mask, skewed=False)
            df = joined.withColumn(output_col, coalesce(output_col, "_block")).drop(
                _CELL, "_block", "_slots"
            )
        return df


def _join_by_address(
    df: DataFrame, lookup_fn: Callable[[DataFrame], DataFrame], how: str
) -> DataFrame:
    """Look up each distinct address once and join back. One aggregation both deduplicates and finds hot keys."""
    address_counts = materialize(df.groupBy("address").agg(count("*").alias("size")))
    return Lookup(lookup_fn(address_counts.select("address")), ["address"]).join(
        df, how, sizes=address_counts
    )


def _explode_to_cells(blocks: DataFrame) -> DataFrame:
    first_cell = _cell_sql("first_address", _GRID_BITS_SQL)
    last_cell = _cell_sql(_LAST_ADDRESS_SQL, _GRID_BITS_SQL)
    return blocks.selectExpr(
        "*", f"explode(sequence({first_cell}, {last_cell})) AS {_CELL}"
    )


def _cell_sql(address: str, bits: int | str) -> str:
    """Return SQL for the cell id: the address without its low ``bits``, prefixed by a 1 bit so grids don't collide."""
    return f"shiftright({address} + shiftleft(1L, 32), {bits})"


def _slot_sql(address: str, bits: int | str) -> str:
    """Return SQL for an address's slot index (0-63) within its cell."""
    return f"int(shiftright({address}, {bits} - {_SLOT_BITS}) & 63)"
