"""Groups of documents that share most of their wording.

A document is the set of its runs of five words. One pass of hashing gives each
set a short signature: the hash range is cut into bins, a bin keeps its least
hash, and an empty bin borrows from a bin that a fixed random walk finds
(one-permutation hashing with optimal densification). Sets that agree on all
rows of a band of the signature share a bucket.

Within a bucket every set is compared with one hub only, so the number of pairs
grows with the number of sets and not with its square: first with the hub that it
meets most often, and with its other hubs only if they are not joined by then. That
joins nearly all groups. Where a bucket still holds several, the sets outside its
largest group are compared with all others there, in blocks of bounded size. A
first round compares one byte for each bin of the signatures, so that full sets are
only sent where a link is likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.links import smallest_reachable
from ledgerlens.llm.blocks import met_in_blocks
from ledgerlens.llm.row_filter import split_rows
from ledgerlens.session import Workspace

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent.
LEAST_SIMILARITY = 75
#: Two sets at the least similarity share none of these bands once in 4 million times.
BANDS, BAND_ROWS = 40, 4
#: Shingles that a block holds about, each set counting as LEAST_WEIGHT at least.
BLOCK_SHINGLES, LEAST_WEIGHT = 2_000_000, 1_000
#: Linked sets agree on fewer of their signatures' bins once in millions; smaller sets are always compared in full.
LIKELY_SHARE, SMALL_SET = 0.58, 200
#: Rows of small buckets that one call compares, about, and pairs that it looks at together.
ROWS_TOGETHER, PAIRS_AT_ONCE = 5_000, 100_000
#: Of one bit for each bin, linked sets differ in about 20 of 160, and in more than this as rarely.
MOST_BITS_APART = 44
#: Leading bits of a shingle that sets are first compared by.
SHORT_BITS = 32

SIGNATURE_SCHEMA = "doc_id bigint, row_key bigint, n_shingles bigint, set_id binary, bands array<bigint>, sketch binary"
SET_SCHEMA = "set_id binary, shingles array<bigint>"
LINK_SCHEMA = "a binary, b binary"

ODD = np.uint64(0x9E3779B97F4A7C15)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the hash range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of words, A-Z in lower case.

    Words lie between ASCII blanks. Fewer words than a run has are one run;
    no word gives the empty set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = scrambled(runs * ODD + hashes[k : k + len(runs)])
    return np.unique(runs)


def band_walks(seed: int = 1) -> np.ndarray:
    """For each bin, a fixed random order of all bins in which an empty one looks for a value."""
    bins = BANDS * BAND_ROWS
    return np.random.default_rng(seed).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1).T


def band_keys(shingles: np.ndarray, walks: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bucket of each band of a set that is not empty, and the last byte of each bin."""
    bins = len(walks)
    edges = np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins)
    first = np.searchsorted(shingles, edges)
    filled = np.diff(np.append(first, len(shingles))) > 0
    source = np.arange(bins)
    empty = np.flatnonzero(~filled)
    source[empty] = walks[np.argmax(filled[walks[:, empty]], axis=0), empty]
    rows = shingles[first[source]].reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = scrambled(keys * ODD + rows[:, k])
    return keys.view(np.int64), rows.astype(np.uint8).tobytes()


def signatures(documents: DataFrame) -> DataFrame:
    """Size, fingerprint and buckets of every document's set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walks = band_walks()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text)
                if len(found):
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), *band_keys(found, walks)))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "sketch"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            out.insert(1, "row_key", batch["row_key"])
            yield out

    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInPandas(
        sign, SIGNATURE_SCHEMA
    )


def shingle_sets(documents: DataFrame, signed: DataFrame, wanted: DataFrame, space: Workspace) -> DataFrame:
    """The full sets named by ``wanted(set_id)``, each from one document that has it."""
    rows = signed.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    rows = space.write("set_rows", rows.select("row_key").distinct())

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text) for text in batch["text"]]
            ids = [xxhash.xxh3_128_digest(x.tobytes()) for x in found]
            yield pd.DataFrame({"set_id": ids, "shingles": [x.view(np.int64) for x in found]})

    texts = documents.select("text", F.xxhash64("doc_id", "text").alias("row_key"))
    texts = split_rows(texts, rows, space)[0].join(rows, "row_key", "left_semi")
    return texts.select("text").mapInPandas(build, SET_SCHEMA).dropDuplicates(["set_id"])


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * LEAST_SIMILARITY).select("a", "b")


def similar_size(one: str, other: str):
    """Sets whose sizes are too far apart cannot be similar enough."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * LEAST_SIMILARITY


def open_pairs(own: pd.DataFrame, met: pd.DataFrame) -> np.ndarray:
    """Which sets of two blocks of a bucket are of different groups and similar sizes."""
    groups = pd.factorize(pd.concat([own["component"], met["component"]]))[0]
    own_sizes, sizes = own["n_shingles"].to_numpy(), met["n_shingles"].to_numpy()
    todo = groups[: len(own), None] != groups[len(own) :]
    return todo & (np.minimum.outer(own_sizes, sizes) * 100 >= np.maximum.outer(own_sizes, sizes) * LEAST_SIMILARITY)


def met_before(own: pd.DataFrame, met: pd.DataFrame, todo: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``todo`` whose first common bucket is this one, as places in both blocks."""
    one, other = np.stack(own["bands"].to_numpy()), np.stack(met["bands"].to_numpy())
    a, b = np.nonzero(todo)
    for band in range(int(np.argmax(one[0] == own["bucket"].iloc[0]))):
        new = one[a, band] != other[b, band]
        a, b = a[new], b[new]
    return a, b


def likely_members(members: DataFrame) -> DataFrame:
    """The members of each bucket that may be linked to another group there: ``bucket, set_id``.

    Most buckets are small, so a task compares many of them at once.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "own_block", "met_block"], ignore_index=True)
        names = rows[["bucket", "own_block", "met_block"]].to_numpy(np.int64)
        block = np.append(0, np.cumsum((names[1:] != names[:-1]).any(axis=1)))
        own, met = np.flatnonzero(rows["own"]), np.flatnonzero(rows["met"])
        first, last = (np.searchsorted(block[met], block[own], side) for side in ("left", "right"))
        groups, sizes = pd.factorize(rows["component"])[0], rows["n_shingles"].to_numpy()
        bands, sketches = np.stack(rows["bands"].to_numpy()), np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
        place = (bands == rows["bucket"].to_numpy()[:, None]).argmax(axis=1)
        last_bits = np.packbits(np.pad(sketches & 1, ((0, 0), (0, -sketches.shape[1] % 64))), axis=1).view(np.uint64)
        likely, totals = np.zeros(len(rows), bool), np.cumsum(last - first)
        start = 0
        while start < len(own):
            # As many own rows as make PAIRS_AT_ONCE pairs, or one.
            done = totals[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(totals, done + PAIRS_AT_ONCE, side="right")))
            number = (last - first)[start:end]
            a = np.repeat(own[start:end], number)
            b = met[np.arange(len(a)) + np.repeat(first[start:end] - (totals[start:end] - number - done), number)]
            start = end
            near = np.minimum(sizes[a], sizes[b]) * 100 >= np.maximum(sizes[a], sizes[b]) * LEAST_SIMILARITY
            a, b = (side[near & (groups[a] != groups[b])] for side in (a, b))
            # The last bits alone rule out most: sets that agree in few bins differ in about half of the others' bits.
            apart = np.bitwise_count(last_bits[a] ^ last_bits[b]).sum(axis=1)
            a, b = (side[(apart <= MOST_BITS_APART) | (sizes[b] < SMALL_SET)] for side in (a, b))
            # Two sets that share several buckets are compared in the first.
            here = (bands[a] == bands[b]).argmax(axis=1) == place[a]
            a, b = a[here], b[here]
            agreed = np.count_nonzero(sketches[a] == sketches[b], axis=1) >= LIKELY_SHARE * sketches.shape[1]
            agreed |= sizes[b] < SMALL_SET
            likely[a[agreed]] = likely[b[agreed]] = True
        return rows.loc[likely, ["bucket", "set_id"]].drop_duplicates()

    light = members.select("bucket", "set_id", "component", "stray", "bands", "sketch", "n_shingles")
    pairs = met_in_blocks(light, ["bucket"], "set_id", "stray", BLOCK_SHINGLES // LEAST_WEIGHT)
    tasks = -(-members.count() // ROWS_TOGETHER) or 1
    task = F.pmod(F.xxhash64("bucket", "own_block", "met_block"), F.lit(tasks)).alias("task")
    return pairs.groupBy(task).applyInPandas(compare, "bucket bigint, set_id binary").distinct()


def links_between_groups(members: DataFrame, every: bool = False) -> DataFrame:
    """The closest link from each ``stray`` set to each other group in its bucket, or ``every`` link.

    ``members`` has ``bucket, set_id, component, bands, n_shingles, shingles,
    stray``. Two sets that share several buckets are compared in the first of them.
    The shingles are cut short to halve what is shuffled. Chance matches can only
    add to what two sets share, so a true link is always among those over the
    threshold, but may not be the closest: all are to be confirmed on the full sets.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, met = rows[rows["own"]], rows[rows["met"]]
        found: list[tuple[bytes, bytes]] = []
        if own.empty or met.empty:
            return pd.DataFrame(found, columns=["a", "b"])
        pairs = met_before(own, met, open_pairs(own, met))
        todo = np.zeros((len(own), len(met)), bool)
        todo[pairs] = True
        own_rows, met_rows = np.flatnonzero(todo.any(axis=1)), np.flatnonzero(todo.any(axis=0))
        if not len(own_rows):
            return pd.DataFrame(found, columns=["a", "b"])
        todo, own, met = todo[np.ix_(own_rows, met_rows)], own.iloc[own_rows], met.iloc[met_rows]
        of_met = pd.factorize(met["component"])[0]
        own_sizes, sizes = own["n_shingles"].to_numpy(), met["n_shingles"].to_numpy()
        numbers = np.unique(np.concatenate([*own["shingles"], *met["shingles"]]), return_inverse=True)[1]
        parts = np.split(numbers, np.cumsum([*own_sizes, *sizes])[:-1])
        own_parts, met_parts = parts[: len(own)], parts[len(own) :]
        held = np.zeros(numbers.max() + 1, bool)
        own_ids, met_ids = own["set_id"].to_numpy(), met["set_id"].to_numpy()
        for i in range(len(own)):
            others = np.flatnonzero(todo[i])
            held[own_parts[i]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            common = np.add.reduceat(held[np.concatenate([met_parts[k] for k in others])], starts, dtype=np.int64)
            held[own_parts[i]] = False
            share = common / (own_sizes[i] + sizes[others] - common)
            best_first = np.argsort(-share, kind="stable")
            linked = others[best_first[share[best_first] * 100 >= LEAST_SIMILARITY - 1e-9]]
            if not every:
                linked = linked[np.unique(of_met[linked], return_index=True)[1]]
            found += [(own_ids[i], met_ids[k]) for k in linked]
        return pd.DataFrame(found, columns=["a", "b"])

    weight = F.greatest("n_shingles", F.lit(LEAST_WEIGHT))
    pairs = met_in_blocks(members, ["bucket"], "set_id", "stray", BLOCK_SHINGLES, weight)
    return pairs.groupBy("bucket", "own_block", "met_block").applyInPandas(compare, LINK_SCHEMA)


def linked_sets(documents: DataFrame, signed: DataFrame, space: Workspace) -> DataFrame:
    """Component of every set that is linked to another: ``node, component``."""
    sets = signed.where(F.col("set_id").isNotNull()).dropDuplicates(["set_id"])
    in_buckets = space.write("buckets", sets.select("set_id", "n_shingles", F.explode("bands").alias("bucket")))
    shared = in_buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    members = space.write("members", in_buckets.join(shared, "bucket"))
    space.drop("buckets")
    full = space.write("sets", shingle_sets(documents, signed, members.select("set_id").distinct(), space))

    # Sets in many full buckets lie in the middle of their group, so they link most of it at once.
    middle = members.groupBy("set_id").agg(F.sum("held").alias("weight"))
    hubs = members.join(middle, "set_id").groupBy("bucket").agg(F.max(F.struct("weight", "set_id", "n_shingles")).alias("hub"))
    pairs = members.join(hubs, "bucket").where(F.col("set_id") != F.col("hub.set_id"))
    pairs = pairs.where(similar_size("n_shingles", "hub.n_shingles"))
    pairs = space.write(
        "hub_pairs", pairs.groupBy(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).agg(F.count(F.lit(1)).alias("met"))
    )
    closest = pairs.groupBy("a").agg(F.max(F.struct("met", "b")).alias("best")).select("a", "best.b")
    links = space.write("closest_links", confirmed(closest, full))
    named = space.write("closest_components", smallest_reachable(links, space))
    apart = pairs.join(named.toDF("a", "of_a"), "a", "left").join(named.toDF("b", "of_b"), "b", "left")
    apart = apart.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    links = links.unionByName(space.write("hub_links", confirmed(space.write("apart", apart), full)))
    components = space.write("hub_components", smallest_reachable(links, space))

    grouped = members.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = space.write("grouped", grouped.withColumn("component", F.coalesce("component", "set_id")))
    sizes = grouped.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("number"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("number", "component")).alias("main"), F.count(F.lit(1)).alias("groups"))
    mixed = mixed.where("groups > 1").select("bucket", F.col("main.component").alias("main"))
    open_members = (
        grouped.join(mixed, "bucket")
        .withColumn("stray", F.col("component") != F.col("main"))
        .select("bucket", "set_id", "component", "stray", "n_shingles")
        .join(sets.select("set_id", "bands", "sketch"), "set_id")
    )
    open_members = space.write("open_members", open_members)
    likely = space.write("likely", likely_members(open_members))
    short = F.transform("shingles", lambda x: F.shiftright(x, 64 - SHORT_BITS).cast("int")).alias("shingles")
    open_members = open_members.drop("sketch").join(likely, ["bucket", "set_id"], "left_semi").join(full.select("set_id", short), "set_id")
    found = space.write("found", links_between_groups(open_members).distinct())
    rest = space.write("other_links", confirmed(found, full))
    # Where chance gave a set its closest link, its other links count as well. That is rare.
    refused = space.write("refused", found.join(rest, ["a", "b"], "left_anti").select(F.col("a").alias("set_id")).distinct())
    if not refused.isEmpty():
        retried = open_members.join(refused.withColumn("again", F.lit(True)), "set_id", "left")
        retried = retried.withColumn("stray", F.col("stray") & F.col("again").isNotNull()).drop("again")
        rest = rest.unionByName(confirmed(links_between_groups(retried, every=True).distinct(), full))
    return space.write("components", smallest_reachable(links.unionByName(rest), space))


def grouped_documents(documents: DataFrame, space: Workspace) -> DataFrame:
    """Every document with its group: ``doc_id, row_key, n_shingles, component``, the last null without words."""
    signed = space.write("signatures", signatures(documents))
    components = linked_sets(documents, signed, space).withColumnRenamed("node", "set_id")
    named = signed.select("doc_id", "row_key", "n_shingles", "set_id").join(components, "set_id", "left")
    return space.write("named", named.withColumn("component", F.coalesce("component", "set_id")).drop("set_id"))


def near_copies(documents: DataFrame) -> DataFrame:
    """Group documents that are linked by at least three quarters of shared wording.

    Takes ``doc_id`` and ``text``; other columns are ignored. Documents whose
    sets of five-word runs have a similarity (common runs by all runs) of 0.75
    or more are linked. Returns ``doc_id, n_shingles, component_id, kept``: the
    size of the set, the smallest doc_id that links lead to, and whether that
    is the document's own.

    Equal sets are one node, so copies cost no pairs. Texts without words are
    linked with nothing. A null doc_id never names a group that has another
    id. Repeated rows get equal results. An empty table gives no rows.
    """
    grouped = grouped_documents(documents, Workspace(documents.sparkSession, "near_copies"))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("copies")
    )
    return (
        grouped.join(smallest.where("copies > 1"), "component", "left")
        .withColumn("component_id", F.coalesce("smallest", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group that :func:`near_copies` finds, columns as they were.

    The smallest doc_id stays, a null one only if the group has no other. Rows
    that repeat both doc_id and text are one document.
    """
    grouped = grouped_documents(documents, Workspace(documents.sparkSession, "near_copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    chosen = grouped.where("component IS NOT NULL").groupBy("component").agg(first).select("first.row_key")
    chosen = chosen.unionByName(grouped.where("component IS NULL").select("row_key"))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row_key"))
    kept = rows.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.select(*[F.col("document")[c].alias(c) for c in documents.columns])
