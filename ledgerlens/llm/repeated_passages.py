"""Removing passages that stand in the collection more than once.

Every run of consecutive sentences that reaches a number of words is hashed, from
each sentence on and up to each sentence. Runs found again anywhere in the
collection are repeats; the first stays, and the sentences of all others go.
Marks alone would leave long or unmarked text whole, so sentences are also cut at
words that the text around them chooses, which are the same wherever it stands.
Only hashes and positions are shuffled, and of those only repeated ones are
looked at further. Then texts with repeats are shuffled once, and no others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_copies import ODD, scrambled
from ledgerlens.llm.row_filter import split_rows
from ledgerlens.session import Workspace

#: A run ends with the sentence that brings it to this many words.
RUN_WORDS = 20
#: A sentence ends after these marks if a blank follows, after full-width marks, and with its line.
MARKS, WIDE_MARKS = ".!?", "。！？"
#: A sentence ends at least once in so many words, a power of two. Whatever surrounds
#: them, two equal stretches of 4 * CUT_WORDS + RUN_WORDS words or more share a run.
CUT_WORDS = 8

#: A repeated stretch within one sentence is only removed from this many words on, so that common phrases stay.
LONE_WORDS = 30

#: Runs, and texts, that a task hands back to Spark together.
RUNS_AT_ONCE, TEXTS_AT_ONCE = 20_000, 500

#: 96 bits name a run: among ten trillion runs, two different ones share a name once in a thousand times.
RUN_SCHEMA = "row_key bigint, doc_id bigint, first int, last int, run bigint, check int"


def over_stretches(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (least or greatest) of every CUT_WORDS values in a row."""
    width = 1
    while width < CUT_WORDS:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def cut_after(ranks: np.ndarray) -> np.ndarray:
    """Places of the words that have the least rank in some stretch of CUT_WORDS words, and of all with rank 0."""
    if len(ranks) < CUT_WORDS:
        return np.flatnonzero(ranks == 0)
    least = np.pad(over_stretches(ranks, np.minimum), CUT_WORDS - 1)
    return np.flatnonzero(ranks == over_stretches(least, np.maximum))


@cache
def letter_kinds() -> np.ndarray:
    """Kind of each character up to U+FFFF: 0 a letter, 1 a full-width mark, 2 a blank, 3 another mark that can end a sentence."""
    kinds = np.array([2 if chr(c).isspace() else 0 for c in range(2**16)], np.uint8)
    kinds[[ord(mark) for mark in WIDE_MARKS]] = 1
    kinds[[ord(mark) for mark in MARKS]] = 3
    return kinds


@cache
def powers(base: int, at_least: int) -> np.ndarray:
    """Powers of an odd number modulo 2^64, from the zeroth on."""
    return np.cumprod(np.append(np.uint64(1), np.full(at_least, base, np.uint64)))


def powers_up_to(base: int, most: int) -> np.ndarray:
    """At least ``most`` + 1 powers; few different lengths are ever worked out."""
    return powers(base, 1 << max(12, int(most).bit_length()))


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts, a hash of it, and whether a sentence ends with it.

    Blanks and full-width marks part words. Blanks before the first word have the hash 0.
    """
    letters = np.frombuffer(text.encode("utf-32-" + sys.byteorder[0] + "e", "surrogatepass"), np.uint32)
    kinds = letter_kinds()[np.minimum(letters, 0xFFFF)]
    before, here = kinds[:-1], kinds[1:]
    starts = np.flatnonzero(np.append(True, ((before == 2) & (here != 2)) | ((before == 1) & (here % 3 == 0))))
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    values = (letters + np.uint64(1)) * powers_up_to(int(ODD), lengths.max())[place]
    values[kinds == 2] = 0
    last = np.flatnonzero(np.append((before == 3) & (here == 2), False) | (kinds == 1) | (letters == ord("\n")))
    ends = np.zeros(len(starts), bool)
    ends[np.searchsorted(starts, last, side="right") - 1] = True
    return starts, scrambled(np.add.reduceat(values, starts)), ends


class Sentences:
    """A text cut into sentences: part ``i`` goes from ``bounds[i]`` to ``bounds[i + 1]`` and has ``words[i]`` up to ``words[i + 1]``.

    Long sentences are cut further; ``sentence`` numbers the one that each part lies in.
    """

    def __init__(self, text: str):
        if not text:
            self.bounds, self.words, self.sentence, self.hashes = *np.zeros((3, 1), np.int64), np.empty(0, np.uint64)
            return
        starts, hashes, ends = words_of(text)
        ranks = np.where(ends, np.uint64(0), hashes)
        ranks[-1] = 0
        cuts = np.append(0, cut_after(ranks) + 1)
        is_word = hashes != 0
        self.bounds = np.append(starts, len(text))[cuts]
        self.words, self.sentence = (np.append(0, np.cumsum(some))[cuts] for some in (is_word, ends))
        self.hashes = hashes[is_word]

    def names(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Two hashes of the words of each run of parts, one column each."""
        start, end = self.words[first], self.words[last + 1]
        names = []
        for base in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F):
            sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers_up_to(base, len(self.hashes))[: len(self.hashes)]))
            # Moving each run to the front makes its hash the same wherever it stands.
            back = powers_up_to(pow(base, -1, 2**64), len(self.hashes))[start]
            names.append(scrambled((sums[end] - sums[start]) * back + (end - start).astype(np.uint64)).view(np.int64))
        return np.stack(names, axis=1)


def sentence_runs(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last part of the shortest runs of ``least`` words from and up to each part.

    ``words`` counts the words before each part, and then all.
    """
    parts = np.flatnonzero(np.diff(words))
    last = np.searchsorted(words, words[parts] + least) - 1
    first = np.searchsorted(words, words[parts + 1] - least, side="right") - 1
    whole, enough = last < len(words) - 1, words[parts + 1] >= least
    runs = np.unique(np.append(parts[whole], first[enough]) * len(words) + np.append(last[whole], parts[enough]))
    return runs // len(words), runs % len(words)


def hashed_runs(documents: DataFrame, least: int) -> DataFrame:
    """Hash of every sentence run of every document."""
    names = [part.split()[0] for part in RUN_SCHEMA.split(", ")]

    def table(found: list[tuple]) -> pa.RecordBatch:
        keys, ids, first, last, runs = zip(*found)
        numbers = [len(f) for f in first]
        runs, owner = np.concatenate(runs), np.repeat(np.arange(len(found)), numbers)
        places = [np.concatenate(p).astype(np.int32) for p in (first, last)]
        arrays = [pa.array(keys, pa.int64()).take(owner), pa.array(ids, pa.int64()).take(owner), *map(pa.array, places)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(runs[:, 0]), pa.array(runs[:, 1].astype(np.int32))], names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, number = [], 0
        for batch in batches:
            for key, doc_id, text in zip(*batch.columns):
                parts = Sentences(text.as_py())
                first, last = sentence_runs(parts.words, least)
                if len(first):
                    found.append((key.as_py(), doc_id.as_py(), first, last, parts.names(first, last)))
                    number += len(first)
                if number >= RUNS_AT_ONCE:
                    yield table(found)
                    found, number = [], 0
        if found:
            yield table(found)

    return documents.where("text IS NOT NULL").select("row_key", "doc_id", "text").mapInArrow(find, RUN_SCHEMA)


def without_repeats(text: str, runs: list[dict[str, int]]) -> tuple[str, int]:
    """A text without the passages that repeated ``runs`` cover, and how many of the runs lie in them.

    A passage is several sentences, or LONE_WORDS words.
    """
    parts = Sentences(text)
    covered = np.zeros(len(parts.bounds) + 1, bool)
    for run in runs:
        covered[run["first"] + 1 : run["last"] + 2] = True
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    keep, kept, done = np.ones(len(parts.bounds), bool), [], 0
    for start, end in zip(edges[::2], edges[1::2]):
        if parts.sentence[start] != parts.sentence[end - 1] or parts.words[end] - parts.words[start] >= LONE_WORDS:
            keep[start:end] = False
            kept.append(text[done : parts.bounds[start]])
            done = parts.bounds[end]
    return "".join([*kept, text[done:]]), sum(not keep[run["first"]] for run in runs)


def cleaned(rows: DataFrame, text_column: str) -> DataFrame:
    """``rows`` without the passages that their last column, ``runs``, covers; it becomes the number of removed runs."""
    at, columns = rows.columns.index(text_column), [f"c{i}" for i in range(len(rows.columns))]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = []
                for text, runs in zip(part.column(at), part.column(part.num_columns - 1)):
                    text, runs = text.as_py(), runs.as_py()
                    found.append(without_repeats(text, runs) if runs else (text, 0))
                arrays = [*part.columns[:-1], pa.array([n for _, n in found], pa.int32())]
                arrays[at] = pa.array([t for t, _ in found], part.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(arrays, columns)

    # Numbered names, since columns of the caller may be called anything.
    schema = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(rows.schema.fields[:-1]))
    out = rows.toDF(*columns).mapInArrow(clean, f"{schema}, {columns[-1]} int")
    return out.toDF(*rows.columns)


def remove_repeated_passages(documents: DataFrame, least: int = RUN_WORDS) -> DataFrame:
    """Remove every passage that stands earlier in the collection, found by repeated runs of ``least`` words or more.

    Takes any table with ``doc_id`` and ``text`` and returns all its rows and
    columns, ``text`` cleaned, and ``repeated_runs``, the number of runs found
    in it that stand earlier in the collection: in a smaller doc_id, or before
    in the same text. A clashing column ``repeated_runs`` is replaced.

    Sentences also end inside long or unmarked text (see CUT_WORDS), so a passage
    is found wherever it starts; a few words at its edges may stay. A single short
    sentence, or a part of one, stays however common it is.

    Null texts stay null, and texts without a run of that length stay as they
    are. A text may end up empty. A null doc_id comes before all others. Rows
    that repeat both doc_id and text are one document and get one result.
    """
    space = Workspace(documents.sparkSession, "passages")
    key = F.xxhash64("doc_id", "text")
    runs = space.write("runs", hashed_runs(documents.select("doc_id", "text", key.alias("row_key")), least))
    name = ["run", "check"]
    repeated = runs.groupBy(*name).agg(F.count(F.lit(1)).alias("found")).where("found > 1").select(*name)
    repeated = space.write("repeated", repeated)
    # Most runs stand once, and most of those need not be shuffled again to find that out.
    again = space.write("again", split_rows(runs, repeated, space, "run")[0].join(repeated, name))
    space.drop("runs")
    place = F.struct("doc_id", "row_key", "first")
    first = space.write("first", again.groupBy(*name).agg(F.min(place).alias("kept")))
    later = again.join(first, name).where(~place.eqNullSafe(F.col("kept")))
    covered = space.write(
        "covered", later.groupBy("row_key", "doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    )
    kept = [c for c in documents.columns if c != "repeated_runs"]
    rows = documents.select(F.struct(*kept).alias("document"), key.alias("row_key"))
    held, others = split_rows(rows, covered.select("row_key"), space)
    covered = covered.withColumnsRenamed({"row_key": "of_row", "doc_id": "of_document"})
    same = (F.col("row_key") == F.col("of_row")) & F.col("document.doc_id").eqNullSafe(F.col("of_document"))
    columns = [F.col("document")[c].alias(c) for c in kept]
    held = cleaned(held.join(covered, same, "left").select(*columns, F.col("runs").alias("repeated_runs")), "text")
    return held.unionByName(others.select(*columns, F.lit(0).alias("repeated_runs")))
