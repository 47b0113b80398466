"""Assign row numbers to a table of any size without shuffling it into a single partition.

Rows are range-partitioned by sort key. Only the row count of each range is collected; a row's
number is its range's offset plus its position within the range.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
)

from lumagrade.functions.randomness import seeded_hash
from lumagrade.runtime import collect_at_most, materialise, task_count

_HASH_BITS = 63
_RANGES_PER_TASK = 8
_MAX_RANGE_BITS = 14
_MAX_RANGES = 1 << 20
# A range with more rows than this is split into 2 ** _REFINE_BITS subranges rather than sorted.
_SORTABLE_ROWS = 20_000
_REFINE_BITS = 12
# monotonically_increasing_id stores the row index in its low bits and the partition ID in its high bits.
_POSITION_BITS = 33


def with_position(rows: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row number ordered by ``order_cols``, which must not have ties."""
    partitioned_df = rows.repartitionByRange(*order_cols).sortWithinPartitions(
        *order_cols
    )
    # Range boundaries are sampled, so materialise to keep them stable before counting.
    partitioned_df = materialise(
        partitioned_df.withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _POSITION_BITS)
    sizes = dict(
        collect_at_most(
            partitioned_df.groupBy(partition_id).count(), _MAX_RANGES, "partitions"
        )
    )
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    return partitioned_df.withColumn(
        name,
        _literal_array_get(offsets, partition_id) + col(name) % (1 << _POSITION_BITS),
    )


def top_n_per_group(
    rows: DataFrame, order_col: str, n: int, by: Sequence[str] = (), offset: int = 0
) -> DataFrame:
    """Return the first ``n`` rows of each group after ``offset``, with their zero-based rank in ``slot``.

    Each task applies the limit locally before the shuffle, so large groups add no shuffle cost.
    """
    ranked_df = rows.withColumn(
        "slot", row_number().over(Window.partitionBy(*by).orderBy(order_col))
    )
    return ranked_df.filter(f"slot <= {offset + n} AND slot > {offset}").withColumn(
        "slot", col("slot") - 1
    )


class RandomOrder:
    """A seeded random ordering of rows, either global or within a few groups, such as classes.

    Rows are ordered by a hash of the seed, the salt and their unique ``key``, so the order is
    independent of partitioning, and the hash's leading bits split it into evenly sized ranges. The
    order matches that of ``uniform`` called with the same arguments.

    ``sizes`` holds the number of rows per group, and ``total`` their sum.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        seed: int,
        salt: str,
        group: str | None = None,
    ):
        self._rows = rows
        self._key = key
        self._group = col(group) if group else lit("all")
        self._hash = shiftrightunsigned(seeded_hash(seed, salt, *key), 64 - _HASH_BITS)
        self._bits = min(
            _MAX_RANGE_BITS,
            (_RANGES_PER_TASK * task_count(rows.sparkSession)).bit_length(),
        )
        self._range_sizes = self._count_ranges(rows, self._bits)
        if (
            len(self._range_sizes) * 2**self._bits > _MAX_RANGES
            or None in self._range_sizes
        ):
            raise ValueError(f"{group} must have few distinct values and no nulls")
        self.sizes = {
            group_value: self._range_sizes[group_value].total()
            for group_value in sorted(self._range_sizes)
        }
        self.total = sum(self.sizes.values())

    def numbered(self, name: str, restart: bool = True) -> DataFrame:
        """Add a zero-based row number. If ``restart`` is false, numbering continues across groups."""
        if not self.sizes:
            return self._rows.withColumn(name, lit(0).cast("bigint"))
        n_ranges = 2**self._bits
        offsets = []
        offset = 0
        for group_value in self.sizes:
            if restart:
                offset = 0
            for index in range(n_ranges):
                offsets.append(offset)
                offset += self._range_sizes[group_value][index]
        group_index = array_position(lit(list(self.sizes)), self._group) - 1
        range_index = group_index * n_ranges + self._range(self._bits)
        position_in_range = (
            row_number().over(
                Window.partitionBy(range_index).orderBy(self._hash, *self._key)
            )
            - 1
        )
        return self._rows.withColumn(
            name, _literal_array_get(offsets, range_index) + position_in_range
        )

    def among_first(self, n: int) -> Column:
        """Return a predicate that matches exactly the first ``n`` rows of an ungrouped ordering.

        It compares against the n-th row's hash, so filtering wide rows needs no join or shuffle.
        """
        if not 0 < n < self.total:
            return lit(n > 0)
        candidates_df, rank_in_range = self._range_around(
            n, self._bits, self._range_sizes
        )
        sort_key = struct(self._hash, *self._key)
        sort_keys_df = candidates_df.select(sort_key.alias("place"))
        cutoff = sort_keys_df.orderBy("place").offset(rank_in_range - 1).first().place
        return sort_key <= struct(*map(lit, cutoff)).cast(
            sort_keys_df.schema["place"].dataType
        )

    def _range_around(
        self, n: int, bits: int, range_sizes: dict[object, Counter]
    ) -> tuple[DataFrame, int]:
        """Return a range small enough to sort that contains the n-th row, and that row's one-based rank in it."""
        (sizes,) = range_sizes.values()
        for index in sorted(sizes):
            if n <= sizes[index]:
                break
            n -= sizes[index]
        range_df = self._rows.filter(self._range(bits) == index)
        refined_bits = bits + _REFINE_BITS
        if sizes[index] <= _SORTABLE_ROWS or refined_bits > _HASH_BITS:
            return range_df, n
        return self._range_around(
            n, refined_bits, self._count_ranges(range_df, refined_bits)
        )

    def _range(self, bits: int) -> Column:
        return shiftright(self._hash, _HASH_BITS - bits)

    def _count_ranges(self, rows: DataFrame, bits: int) -> dict[object, Counter]:
        """Count rows by group and hash range."""
        counts_df = rows.groupBy(self._group, self._range(bits)).count()
        sizes = {}
        for group_value, index, size in collect_at_most(
            counts_df, _MAX_RANGES, "ranges of a random order"
        ):
            sizes.setdefault(group_value, Counter())[index] = size
        return sizes


def _literal_array_get(values: Sequence[int], index: Column) -> Column:
    return get(
        expr(f"array({', '.join(f'{value}L' for value in values)})"), index.cast("int")
    )
