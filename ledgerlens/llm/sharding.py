"""Shards of near-equal size through fixed virtual slots.

A record's slot follows from its key and text alone and never changes. Shards
own slots: a stored, versioned map says which shard holds which slot, and
balancing edits the map instead of rehashing records. The map has one row for
each slot, so planning works on a table whose size does not depend on the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import Workspace

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16

MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes bigint, records bigint"


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for null, plus the fixed part of a record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + F.lit(RECORD_BYTES)


def virtual_slot(key: Column, checksum: Column, slots: int = SLOTS) -> Column:
    """The slot of a record. The text's checksum keeps records without a key, or with one key, apart."""
    return F.pmod(F.xxhash64(key, checksum), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and records of each slot of ``records(virtual_slot, size)``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))


def first_map(totals: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Shard of each slot: the largest slot left goes to the shard that holds least."""
    load = [(0, shard) for shard in range(shards)]
    owner = {}
    for slot in sorted(range(slots), key=lambda s: (-totals.get(s, 0), s)):
        held, shard = heapq.heappop(load)
        owner[slot] = shard
        heapq.heappush(load, (held + totals.get(slot, 0), shard))
    return owner


def rebalanced_map(owner: dict[int, int], totals: dict[int, int], shards: int) -> dict[int, int]:
    """``owner`` edited for new totals or another number of shards, moving few slots.

    Slots of removed shards are handed out first. Then the fullest shard gives
    the emptiest one the slot that brings the two closest, as long as that
    narrows the gap between them.
    """
    held = {shard: 0 for shard in range(shards)}
    owned: dict[int, set[int]] = {shard: set() for shard in range(shards)}
    homeless = []
    for slot, shard in owner.items():
        if shard in held:
            held[shard] += totals.get(slot, 0)
            owned[shard].add(slot)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-totals.get(s, 0), s)):
        shard = min(held, key=lambda k: (held[k], k))
        held[shard] += totals.get(slot, 0)
        owned[shard].add(slot)
    while True:
        full = max(held, key=lambda k: (held[k], -k))
        empty = min(held, key=lambda k: (held[k], k))
        gap = held[full] - held[empty]
        movable = [s for s in owned[full] if 0 < totals.get(s, 0) < gap]
        if not movable:
            return {slot: shard for shard, own in owned.items() for slot in own}
        slot = min(movable, key=lambda s: (abs(gap - 2 * totals[s]), s))
        owned[full].remove(slot)
        owned[empty].add(slot)
        held[full] -= totals[slot]
        held[empty] += totals[slot]


def stored_versions(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number of the latest whole map in a folder, and of the latest that was begun; 0 for none."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    begun = {}
    for entry in files.listStatus(root) if files.exists(root) else []:
        name, _, number = entry.getPath().getName().partition("=")
        if name == "version" and number.isdigit():
            begun[int(number)] = entry.getPath()
    # A map is one file, which appears when it is whole.
    whole = (v for v in sorted(begun, reverse=True) if any(f.getPath().getName().startswith("part-") for f in files.listStatus(begun[v])))
    return next(whole, 0), max(begun, default=0)


def next_map(spark: SparkSession, folder: str, totals: DataFrame, shards: int, slots: int) -> DataFrame:
    """Edit the latest map in a folder for new totals, or plan the first, and store the result as the next version."""
    loads = {r["virtual_slot"]: r["bytes"] for r in totals.collect()}
    latest, begun = stored_versions(spark, folder)
    if not latest:
        return stored_map(spark, folder, begun + 1, first_map(loads, shards, slots), totals)
    rows = spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={latest}").collect()
    if len(rows) != slots:
        raise ValueError(f"the map in {folder} has {len(rows)} slots, not {slots}")
    owner = {r["virtual_slot"]: r["shard"] for r in rows}
    return stored_map(spark, folder, begun + 1, rebalanced_map(owner, loads, shards), totals)


def stored_map(spark: SparkSession, folder: str, version: int, owner: dict[int, int], totals: DataFrame) -> DataFrame:
    """Store one version of the slot map with what each slot held when it was made."""
    rows = spark.createDataFrame(sorted(owner.items()), "virtual_slot int, shard int")
    full = rows.join(totals, "virtual_slot", "left").select(
        F.lit(version).alias("version"),
        "virtual_slot",
        "shard",
        F.coalesce("bytes", F.lit(0)).alias("bytes"),
        F.coalesce("records", F.lit(0)).alias("records"),
    )
    path = f"{folder}/version={version}"
    full.coalesce(1).write.parquet(path)
    return spark.read.schema(MAP_SCHEMA).parquet(path)


def shard_documents(documents: DataFrame, shards: int, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards with near-equal bytes.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, size, text_crc32, virtual_slot, shard, slot``: the record's
    bytes, the unsigned CRC-32 of its UTF-8 text, its fixed virtual slot, and
    its shard with the place there, counted from 0 without gaps.

    ``map_folder`` is a lasting folder for the slot map. Its latest version is
    edited for the documents and shards given and stored as the next, so most
    documents keep their shard when the table or the number of shards changes.
    Without it every call plans anew, and most documents can change shard.

    A null text counts as empty, with checksum 0. Rows that repeat
    are records of their own and share a virtual slot. An empty table gives
    no rows.
    """
    space = Workspace(documents.sparkSession, "shards")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    records = space.write(
        "records",
        documents.select("doc_id", text_size(F.col("text")).alias("size"), crc.alias("text_crc32")).withColumn(
            "virtual_slot", virtual_slot(F.col("doc_id"), F.col("text_crc32"), slots)
        ),
    )
    totals = space.write("totals", slot_totals(records).coalesce(1))
    owner = next_map(space.spark, map_folder or f"{space.folder}/slot_map", totals, shards, slots)

    # A record's place is its place in its slot after the slots before it in the
    # shard; only slots are put in order across the shard.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = owner.select(
        "virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first_place")
    )
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("place", F.row_number().over(inside))
        .join(F.broadcast(placed), "virtual_slot")  # one row for each of the fixed number of slots
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "virtual_slot",
            "shard",
            (F.col("first_place") + F.col("place") - F.lit(1)).cast("bigint").alias("slot"),
        )
    )
