"""Finding secrets in all versions of all documents, scanning nothing twice.

A text is a blob, named by its SHA-256 digest. A ledger in a lasting folder holds,
for each blob, which versions of which rules it was scanned with and what they
found. A run scans only what the ledger lacks: new blobs with all rules, and known
ones with rules that are new or have changed. The findings then go to every row
that has the blob. Copies of a text are scanned once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.row_filter import split_rows
from ledgerlens.session import Workspace


class Rule(NamedTuple):
    """What a kind of secret looks like. Change ``version`` with anything else here."""

    kind: str
    version: int
    pattern: re.Pattern
    #: Least length of group ``group``; shorter matches are passed over and not searched again.
    least: int = 0
    group: int = 0
    #: Something that any text with such a secret holds and that is faster to look for.
    hint: re.Pattern | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


VALUE = "[A-Za-z0-9+/_.=-]"
RULES = [
    Rule(
        "assign",
        1,
        re.compile(rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)""", re.ASCII | re.IGNORECASE),
        least=12,
        group=2,
        hint=re.compile(rf"""[:=]\x20*["']?{VALUE}{{12}}"""),
    ),
    # A run of one kind of character has no match inside, so its least length can be part of the pattern.
    Rule("access", 1, re.compile(r"AKIA[A-Z0-9]{14,}")),
    Rule("hex", 1, re.compile(r"[0-9a-f]{16,}")),
    Rule("private_key", 1, re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----")),
    Rule("web_token", 1, re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}")),
    Rule("code_host", 1, re.compile(r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})")),
    Rule("url_login", 1, re.compile(r"(?<=://)[^\s:/@]{1,64}:[^\s:/@]{6,128}(?=@)")),
]

#: Tasks over which the rows of one text are spread.
SPREAD = 32

LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<start int, end int, rule string>>"


def spans_in(text: str, rules: list[Rule]) -> list[tuple[int, int, str]]:
    """Start, end and rule of every secret, in characters."""
    found = []
    for rule in rules:
        if rule.hint is None or rule.hint.search(text):
            matches = (m for m in rule.pattern.finditer(text) if len(m[rule.group]) >= rule.least)
            found += [(m.start(), m.end(), rule.name) for m in matches]
    return found


def scanned(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Ledger rows for ``texts(blob, text, missing)``, each scanned with the rules named in ``missing``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = []
            for text, missing in zip(batch["text"], batch["missing"]):
                found = spans_in(text, [r for r in rules if r.name in missing])
                spans.append([dict(zip(("start", "end", "rule"), f)) for f in found])
            yield pd.DataFrame({"blob": batch["blob"], "rules": batch["missing"], "spans": spans})

    return texts.select("blob", "text", "missing").mapInPandas(scan, LEDGER_SCHEMA)


def unscanned(documents: DataFrame, rows: DataFrame, ledger: DataFrame, names: Column, space: Workspace) -> DataFrame:
    """One text of every blob that some rules have not seen: ``blob, text, missing``."""
    known = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
    blobs = rows.groupBy("blob").agg(F.min("row_key").alias("row_key")).join(known, "blob", "left")
    missing = F.when(F.col("known").isNull(), names).otherwise(F.array_except(names, "known"))
    blobs = space.write("blobs", blobs.select("blob", "row_key", missing.alias("missing"), F.col("known").isNull().alias("new")))

    # Texts are large, so most rows that need a scan get it where they are read; copies and known texts are joined.
    # Rule names and digests are small where they are stored and large in memory, so no such table is broadcast.
    others = rows.join(blobs.where("new").select("row_key").hint("merge"), "row_key", "left_anti").select("row_key")
    others = others.unionByName(rows.groupBy("row_key").count().where("count > 1").select("row_key"))
    held, direct = split_rows(documents, others, space)
    todo = blobs.where(F.size("missing") > 0).select("row_key", "missing").hint("merge")
    joined = held.join(todo, "row_key").dropDuplicates(["row_key"])
    return direct.select("blob", "text", names.alias("missing")).unionByName(joined.select("blob", "text", "missing"))


def find_secrets(documents: DataFrame, ledger_folder: str | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """Find all secrets in all rows of a table with ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id, blob, spans``: the digest of the text, and for each secret
    ``start, kind, end`` in characters, ``end`` exclusive, ordered by start and
    then as ``rules`` are. Secrets of different kinds may overlap.

    With a ``ledger_folder``, scans are kept there for later runs, of this table
    or others. A run that is repeated or broken off adds nothing twice to the
    result. A null text counts as empty, and repeated rows get equal results. An
    empty table gives no rows.
    """
    spark = documents.sparkSession
    space = Workspace(spark, "secrets")
    folder = (ledger_folder or f"{space.folder}/ledger").rstrip("/")
    text = F.coalesce("text", F.lit("")).alias("text")
    documents = documents.select("doc_id", text).withColumn("blob", F.unhex(F.sha2("text", 256)))
    documents = documents.withColumn("row_key", F.xxhash64("doc_id", "blob"))
    rows = space.write("rows", documents.select("doc_id", "blob", "row_key"))

    names = F.array(*[F.lit(rule.name) for rule in rules])
    new = unscanned(documents, rows, read_ledger(spark, folder), names, space)
    scanned(new, rules).write.mode("append").parquet(folder)

    spans = read_ledger(spark, folder).select("blob", F.explode("spans").alias("span"))
    place = F.array_position(names, F.col("span.rule")).cast("int")
    kind = F.substring_index("span.rule", "/", 1)
    span = F.struct(F.col("span.start").alias("start"), place.alias("place"), kind.alias("kind"), F.col("span.end").alias("end"))
    found = spans.where(place > 0).groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    found = space.write("found", found.join(rows.select("blob").distinct(), "blob", "left_semi"))

    # Copies of one text may be a large share of all rows.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("part")
    every = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    # Stored, the spans are few enough to be broadcast; repeated for every part, they are not.
    joined = rows.select("doc_id", "blob", part).join(every.hint("merge"), ["blob", "part"], "left")
    return joined.select("doc_id", F.lower(F.hex("blob")).alias("blob"), F.coalesce(spans, F.array()).alias("spans"))


def read_ledger(spark, folder: str) -> DataFrame:
    """All scans in ``folder``, none if it does not exist yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def span_list(kinds: list[str] | None = None) -> Column:
    """The column ``spans`` as text, ``kind:start:end`` joined by commas; only of some ``kinds`` if given."""
    spans = F.col("spans") if kinds is None else F.filter("spans", lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def kind_count(kind: str) -> Column:
    """Number of ``spans`` of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
