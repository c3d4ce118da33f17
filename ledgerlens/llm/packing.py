"""Packing documents into training sequences with little padding.

Only the number of pieces of each length matters for a good packing, so the
plan is made by best fit over that histogram, which has at most one entry for
each length up to a sequence's. The plan is a list of runs: pieces ranked a to b
among those of their length fill certain sequences from a certain offset. Runs
are unrolled into slots, and pieces take their slots by length and rank.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import Workspace

SEQUENCE_TOKENS = 2048
#: Follows every document.
SEPARATOR = 0
#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Marks that are one token wherever they stand in a text, numbered after the vocabulary.
SPECIAL_MARKS = ["<|endoftext|>"]
#: Parts into which the pieces of one length are dealt to be ranked.
RANK_PARTS = 256
#: Slots that one row of the plan unrolls to at most.
RUN_SLOTS = 100_000

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
RUN_SCHEMA = "length bigint, first_rank bigint, slots bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """An encoder from the lines of a rank file."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {mark: len(merges) + i for i, mark in enumerate(SPECIAL_MARKS)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)


def piece_bounds(tokens: int, most: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all are full but the first."""
    first = (tokens - 1) % most + 1
    return [(0, first), *((start, most) for start in range(first, tokens, most))]


def tokenized_pieces(documents: DataFrame, vocabulary: str, most: int) -> DataFrame:
    """Tokenize every document and cut what is longer than a sequence."""
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, under 1 MB

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks.value).encode_to_numpy
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or "", allowed_special="all"), SEPARATOR).astype("<u4")
                for piece, (start, length) in enumerate(piece_bounds(len(ids), most)):
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append((doc_id, piece, start, length, crc))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


def best_fit_runs(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length, longest first, each where least room stays.

    Sequences with equal room left are kept as ranges of numbers, so the work
    depends on the number of lengths and not on that of pieces. Returns rows of
    RUN_SCHEMA: from ``first_sequence`` on, each sequence takes
    ``per_sequence`` pieces side by side from ``first_offset`` on.
    """
    open_ranges: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    runs, sequences = [], 0

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in open_ranges:
                open_ranges[room] = []
                insort(rooms, room)
            open_ranges[room].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = open_ranges[room].pop()
                if not open_ranges[room]:
                    del open_ranges[room], rooms[at]
            else:
                room, first, number = most, sequences, -(-left // (most // length))
                sequences += number
            fit = room // length
            full = min(number, left // fit)
            if full:
                runs.append((length, rank, full * fit, fit, first, most - room))
                put(room - fit * length, first, full)
                rank, left = rank + full * fit, left - full * fit
            if full < number and left:
                runs.append((length, rank, left, left, first + full, most - room))
                put(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            put(room, first + full, number - full)
    return runs


def ranked_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, each piece's place among those of its length, from 0.

    A length that a large share of the pieces has is ranked in parts, each
    after the parts before it.
    """
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        pieces.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("number"))
        .select("length", "part", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("earlier"))
    )
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (
        pieces.withColumn("place", F.row_number().over(inside))
        .join(parts, ["length", "part"])
        .withColumn("rank", F.col("earlier") + F.col("place") - F.lit(1))
        .drop("part", "place", "earlier")
    )


def unrolled_slots(runs: DataFrame) -> DataFrame:
    """One row for each slot of the plan: ``length, rank, sequence_id, offset``."""
    chunks = runs.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.lit(RUN_SLOTS))))
    last = F.least(F.col("chunk") + RUN_SLOTS, F.col("slots")) - 1
    return chunks.repartition("length", "first_rank", "chunk").select(
        "*", F.explode(F.sequence("chunk", last)).alias("at")
    ).select(
        "length",
        (F.col("first_rank") + F.col("at")).alias("rank"),
        (F.col("first_sequence") + F.expr("at div per_sequence")).alias("sequence_id"),
        (F.col("first_offset") + F.col("at") % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(documents: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of at most ``most`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. A document is its
    token ids and a separator. Only documents longer than a sequence are cut;
    of their pieces all but the first are full. Returns for each piece
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where it
    starts in its document, the CRC-32 of its ids as little-endian unsigned
    32-bit numbers, and its place. Sequences are filled from 0 without gaps.

    A null or empty text is a lone separator. Repeated rows are packed each,
    and a null doc_id is kept. An empty table gives no rows.
    """
    space = Workspace(documents.sparkSession, "packing")
    pieces = space.write("pieces", tokenized_pieces(documents, vocabulary, most))
    lengths = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("pieces"))
    counts = {r["length"]: r["pieces"] for r in lengths.collect()}  # at most one row for each length
    runs = documents.sparkSession.createDataFrame(best_fit_runs(counts, most), RUN_SCHEMA)
    return (
        ranked_pieces(pieces)
        .join(unrolled_slots(runs), ["length", "rank"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    )
