"""Join a sparse lookup table to a large corpus, using a Bloom filter to avoid shuffling unmatched rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from holdfast.operators.skew import SkewAwareLookup
from holdfast.sources.scratch import materialize

# The Bloom filter is a table of indexed 64-bit cells, so this caps its broadcast at 16 MB of values.
MAX_CELLS = 1 << 20

# The false positive rate is about 1% at the target number of keys per cell, and about a third at the maximum.
_KEYS_PER_CELL = 4
_MAX_KEYS_PER_CELL = 24
# The low bits of a key's hash select three bit positions within a cell, and the remaining bits select the cell.
_BIT_POSITION_SHIFTS = (0, 6, 12)
_CELL_SHIFT = 18


class SparseLookup(SkewAwareLookup):
    """A `SkewAwareLookup` for rows that are expensive to shuffle and mostly unmatched. Returns the same results.

    If the table is too large to broadcast, a Bloom filter of its join keys is broadcast instead, and only rows that
    pass it are shuffled. A left join reads the other rows in a second scan. Beyond 25 million keys the filter is too
    saturated to be worthwhile, so all rows are shuffled.
    """

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup table's columns to `rows` with an `inner` or `left` join."""
        if (
            self.is_small
            or (n_keys := self.table.count()) > MAX_CELLS * _MAX_KEYS_PER_CELL
        ):
            return super().join(rows, how)
        cell_idx, mask = self._probe(min(MAX_CELLS, n_keys // _KEYS_PER_CELL + 1))
        bloom_filter = materialize(
            self.table.groupBy(cell_idx.alias("_cell")).agg(bit_or(mask).alias("_bits"))
        )
        probed = rows.join(broadcast(bloom_filter), cell_idx == col("_cell"), "left")
        might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = super().join(
            probed.filter(might_match).drop(*bloom_filter.columns), how
        )
        if how == "inner":
            return joined
        return joined.unionByName(
            probed.filter(~might_match).drop(*bloom_filter.columns),
            allowMissingColumns=True,
        )

    def _probe(self, cells: int) -> tuple[Column, Column]:
        """Return the join key's cell index and bitmask. Hashes depend on type, so cast to the table's key type."""
        key_hash = xxhash64(
            col(self.key).try_cast(self.table.schema[self.key].dataType)
        )
        positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_POSITION_SHIFTS
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        return shiftrightunsigned(key_hash, _CELL_SHIFT) % cells, reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )
