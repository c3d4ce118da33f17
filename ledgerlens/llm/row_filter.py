"""Telling apart the rows of a large table without shuffling it.

A bitmap of fixed size holds the keys of some rows. It is sent to where the table
is read. Rows that it does not hold are surely none of them; only the others have
to be joined to find out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import Workspace

#: Bits of the filter; 64 of them are one row.
FILTER_BITS = 2**24


def split_rows(rows: DataFrame, keys: DataFrame, space: Workspace, key: str = "row_key") -> tuple[DataFrame, DataFrame]:
    """Those of ``rows`` that may be among ``keys``, and those that surely are not. Both tables have a hash as ``key``."""
    word = F.shiftright(F.pmod(key, F.lit(FILTER_BITS)), 6)
    bit = F.expr(f"shiftleft(1L, cast(pmod({key}, {FILTER_BITS}) % 64 as int))")
    bitmap = space.write(f"filter_of_{key}", keys.groupBy(word.alias("filter_word")).agg(F.bit_or(bit).alias("filter_bits")))
    marked = rows.join(F.broadcast(bitmap), word == F.col("filter_word"), "left")
    held = F.coalesce(F.col("filter_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(held).select(*rows.columns), marked.where(~held).select(*rows.columns)
