"""Comparing the members of a group with each other, in blocks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def met_in_blocks(
    members: DataFrame, key: list[str], identity: str, own: str, most: int, weight: Column | None = None, few_own: bool = False
) -> DataFrame:
    """Deal each group's members into blocks, so that those marked ``own`` meet all others once.

    Returns the members with ``own_block``, ``met_block``, ``own`` and ``met``:
    each group and pair of blocks is one task, whose own rows are to be
    compared with its met rows; a row may be both. However large a group is, a
    task holds about twice ``most`` rows, or twice that sum of their ``weight``.
    With ``few_own``, own rows are dealt into as few blocks as hold them, so that
    a group with few of them sends its other members to few tasks.
    """
    size = F.lit(1) if weight is None else weight
    all_blocks = F.ceil(F.sum(size) / most)
    own_blocks = F.greatest(F.ceil(F.sum(F.when(F.col(own), size).otherwise(0)) / most), F.lit(1)) if few_own else all_blocks
    blocks = members.groupBy(key).agg(own_blocks.cast("int").alias("own_blocks"), all_blocks.cast("int").alias("met_blocks"))
    dealt = members.withColumnRenamed(own, "is_own").join(blocks, key)

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64(identity), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    # An own row meets itself where its two blocks cross; there it is one row that is both.
    left = dealt.where("is_own").select("*", block("own_blocks").alias("own_block"), every("met_blocks").alias("met_block"))
    left = left.withColumns({"own": F.lit(True), "met": F.col("met_block") == block("met_blocks")})
    right = dealt.select("*", every("own_blocks").alias("own_block"), block("met_blocks").alias("met_block"))
    right = right.where(~F.col("is_own") | (F.col("own_block") != block("own_blocks"))).withColumns({"own": F.lit(False), "met": F.lit(True)})
    return left.unionByName(right).drop("own_blocks", "met_blocks", "is_own")
