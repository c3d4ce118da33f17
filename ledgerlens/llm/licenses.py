"""Finding the licenses that documents state.

A license text compresses to almost nothing for someone who already holds it.
Blocks of text that mention licensing are compressed with each known wording as
a raw dictionary, and wordings are ranked by how much they save. Texts of one
family save about the same, and short names save little, so all that save anything
or whose telling words are there are then compared word by word: a difference in a
telling word, like a version or a clause, rules a license out. The words of a
license that is found are set aside and the rest is searched again, so a block can
state several.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
GNU_NOTICE = "This work is licensed under the GNU {kind} License, version {version}."
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement: This "
    "product includes software developed by the organization."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
MIT_PERSONS = ", and to permit persons to whom the Software is furnished to do so"
MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software."
)

#: Usual notices and text parts of common licenses, by SPDX identifier.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ),
    ("0BSD", "Released under the Zero-Clause BSD License."),
    ("0BSD", "Licensed under the 0BSD License."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("BSD-2-Clause", BSD_START),
    ("BSD-3-Clause", BSD_START + BSD_NAMES),
    ("BSD-4-Clause", BSD_START + BSD_ADVERTISING + BSD_NAMES),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "CC0"),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    ("EPL-2.0", "Licensed under the Eclipse Public License 2.0."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    ("EPL-2.0", "EPL-2.0"),
    ("GPL-2.0", "GPLv2"),
    ("GPL-3.0", "GPLv3"),
    ("LGPL-2.1", "LGPLv2.1"),
    ("LGPL-3.0", "LGPLv3"),
    ("AGPL-3.0", "AGPLv3"),
    *(
        (name, wording.format(work=work, kind=kind, version=version))
        for name, work, kind, version in [
            ("GPL-2.0", "program", "General Public", "2"),
            ("GPL-3.0", "program", "General Public", "3"),
            ("LGPL-2.1", "library", "Lesser General Public", "2.1"),
            ("LGPL-3.0", "library", "Lesser General Public", "3"),
            ("AGPL-3.0", "program", "Affero General Public", "3"),
        ]
        for wording in (GNU_NOTICE, GNU_HEADER)
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation.",
    ),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT + MIT_PERSONS + MIT_CONDITION),
    ("MIT-0", MIT_GRANT + MIT_PERSONS + "."),
    ("MIT-0", "Released under the MIT No Attribution License."),
    ("MIT-0", "Released under the MIT-0 License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: Words that tell licenses of one family apart, besides everything with a digit.
TELLING = set(
    "advertising affero apache attribution attribution-noncommercial attribution-noderivatives attribution-sharealike bsd by by-nc by-nd "
    "by-sa by-nc-nd by-nc-sa eclipse endorse gnu isc lesser mit mozilla zero-clause".split()
)
#: Lines that may belong to a license text.
MENTION = (
    r"(?i)licen[cs]e|copyright|creative commons|warrant|permission is hereby|redistribution|free software|permission to use, copy"
    r"|is hereby granted|prior written permission|endorse or promote|list of conditions|materials provided"
    r"|advertising materials|following acknowledge?ment|gplv[23]|\bcc0\b|\bepl-2|no copyright|waived all"
)
MENTIONED = re.compile(MENTION)
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
WORDING_WORDS = [WORD.findall(wording.lower()) for _, wording in WORDINGS]
#: Words that turn a notice into its opposite, if they stand in it or closely before it.
DENIALS, DENIAL_REACH = {"not", "never", "neither", "nor", "cannot", "without"}, 3
#: Longest notice that can be denied; longer wordings are license texts.
NOTICE_WORDS = 20
#: A line that names licenses by identifier, alone or joined by AND, OR and brackets; WITH adds an exception.
SPDX_PART = r"\(*[a-z0-9](?:[\w.-]*\w)?\+?\)*"
SPDX_LINE = re.compile(rf"(?i)SPDX-License-Identifier:[ \t]*({SPDX_PART}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_PART})*)")
SPDX_NAME = re.compile(r"(?i)\bWITH\s+\S+|\b(?:AND|OR)\b(?![\w.-])|([a-z0-9][\w.-]*)")
#: What follows the license's own name where later versions are allowed or not.
SPDX_VERSIONS = re.compile(r"(?i)-only$|-or-later$")
#: Lines without a mention that a block may span.
GAP_LINES = 2
#: Characters around a mention that belong to it, where its line is longer; more than the longest wording.
ROOM = 1_500
#: Length at which a block ends and another begins.
MOST_CHARACTERS = 6 * ROOM
#: Share of a wording's words that must be there.
LEAST_WORDS = 0.8

FOUND_SCHEMA = (
    "doc_id bigint, block int, text string, license string, nearest string, saved double, missing array<string>, added array<string>"
)


def surroundings(text: str, start: int, end: int) -> tuple[int, int]:
    """The line around a mention, or whole words up to ``ROOM`` characters away where the line is longer."""
    low, high = max(0, start - ROOM), min(len(text), end + ROOM)
    before, after = text.rfind("\n", low, start), text.find("\n", end, high)
    if before < 0 and low:
        before = text.find(" ", low, start)
    if after < 0 and high < len(text):
        after = text.rfind(" ", end, high)
    return (before + 1 if before >= 0 else low), (after if after >= 0 else high)


def mentioning_blocks(text: str) -> list[str]:
    """Lines that mention licensing, with short gaps between them filled.

    Of very long lines only the surroundings of mentions count. A block that
    grows far beyond any wording ends, and the next one overlaps it by more than
    the longest wording, so none is cut in two.
    """
    blocks: list[list[int]] = []
    for mention in MENTIONED.finditer(text):
        start, end = surroundings(text, *mention.span())
        first, last = blocks[-1] if blocks else (0, 0)
        if blocks and (start <= last or (start - last <= ROOM and 0 < text.count("\n", last, start) <= GAP_LINES + 1)):
            if end - first <= MOST_CHARACTERS:
                blocks[-1][1] = max(last, end)
                continue
            overlap = text.find(" ", max(0, mention.start() - ROOM), mention.start())
            start = min(start, overlap + 1) if overlap >= 0 else start
        blocks.append([start, end])
    return [text[start:end] for start, end in blocks]


def plain_words(text: str) -> bytes:
    """A text's words in lower case, without marks, comment signs and line breaks."""
    return " ".join(WORD.findall(text.lower())).encode()


def compressors() -> list[zstandard.ZstdCompressor]:
    """One compressor without, then one with each wording as its dictionary."""
    books = [zstandard.ZstdCompressionDict(plain_words(w), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, w in WORDINGS]
    options = {"level": 9, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    return [zstandard.ZstdCompressor(**options)] + [zstandard.ZstdCompressor(dict_data=b, **options) for b in books]


def word_differences(wanted: list[str], given: list[str]) -> tuple[int, list[str], list[str], slice]:
    """How many words of a wording a block has in order, those it lacks, what it has between them, and where.

    Only the surroundings of the longest common run count, so that other
    statements in the block do not mix with this one.
    """
    run = SequenceMatcher(None, wanted, given, autojunk=False).find_longest_match()
    room = len(wanted) // 4
    start = max(0, run.b - run.a - room)
    near = given[start : run.b - run.a + len(wanted) + room]
    same = [m for m in SequenceMatcher(None, wanted, near, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return 0, wanted, [], slice(0, 0)
    kept = {i for m in same for i in range(m.a, m.a + m.size)}
    seen = {i for m in same for i in range(m.b, m.b + m.size)}
    first, end = same[0].b, same[-1].b + same[-1].size
    added = [near[i] for i in range(first, end) if i not in seen]
    return len(kept), [w for i, w in enumerate(wanted) if i not in kept], added, slice(start + first, start + end)


def telling(words: list[str]) -> bool:
    return any(w in TELLING or any(c.isdigit() for c in w) for w in words)


#: The telling words of every wording.
TELLING_WORDS = [{w for w in words if telling([w])} for words in WORDING_WORDS]


def telling_added(wanted: list[str], added: list[str]) -> bool:
    """Whether words between those of a wording change the license. "By" does not, nor do item numbers in a text without any."""
    numbered = any(c.isdigit() for w in wanted for c in w)
    return telling([w for w in added if w != "by" and (numbered or not (len(w) == 1 and w.isdigit()))])


def spdx_names(block: str) -> tuple[list[str], str]:
    """Licenses that a block names by SPDX identifier, and the block without those lines."""
    names = [n for line in SPDX_LINE.findall(block) for n in SPDX_NAME.findall(line) if n]
    return [SPDX_VERSIONS.sub("", n) for n in names], SPDX_LINE.sub("\n", block)


def denied(wanted: list[str], given: list[str], added: list[str], place: slice) -> bool:
    """Whether a notice says that the license does not apply."""
    before = given[max(0, place.start - DENIAL_REACH) : place.start]
    return len(wanted) <= NOTICE_WORDS and not DENIALS.isdisjoint(before + added)


def closest(given: list[str], tools: list[zstandard.ZstdCompressor]) -> tuple[tuple, slice, bool]:
    """The result of :func:`identify` for a block's words, where the license stands in them, and whether it is denied."""
    sizes = [len(tool.compress(" ".join(given).encode())) for tool in tools]
    ranked = sorted(range(len(WORDINGS)), key=lambda i: (sizes[i + 1], i))
    held = set(given)
    likely = [i for i in ranked if i == ranked[0] or sizes[i + 1] < sizes[0] or (TELLING_WORDS[i] and TELLING_WORDS[i] <= held)]
    compared = [(i, *word_differences(WORDING_WORDS[i], given)) for i in likely]
    confirmed = [
        c for c in compared if c[1] >= LEAST_WORDS * len(WORDING_WORDS[c[0]]) and not telling(c[2]) and not telling_added(WORDING_WORDS[c[0]], c[3])
    ]
    best = max(confirmed, key=lambda c: (c[1], -len(c[2]))) if confirmed else compared[0]
    name, saved = WORDINGS[best[0]][0], 1 - sizes[best[0] + 1] / sizes[0]
    refused = bool(confirmed) and denied(WORDING_WORDS[best[0]], given, best[3], best[4])
    return (name if confirmed else None, name, saved, best[2], best[3]), best[4], refused


def identify(block: str, tools: list[zstandard.ZstdCompressor]) -> tuple:
    """License of a block or None, the nearest wording's license, what it saves, and the differences."""
    return identify_all(block, tools)[0]


def identify_all(block: str, tools: list[zstandard.ZstdCompressor]) -> list[tuple]:
    """A result for each license that a block states, the longest statement first; one without a license if none."""
    names, rest = spdx_names(block)
    given, found = WORD.findall(rest.lower()), {name: (name, name, None, [], []) for name in names}
    if found and not given:
        return list(found.values())
    unnamed = None
    while True:
        result, place, refused = closest(given, tools)
        if result[0] is None:
            return list(found.values()) or [unnamed or result]
        if refused:
            unnamed = unnamed or (None, *result[1:])
        else:
            found.setdefault(result[0], result)
        given[place] = [""]  # keeps the words on both sides apart
        if not any(given):
            return list(found.values()) or [unnamed]


def find_licenses(documents: DataFrame) -> DataFrame:
    """Find every passage that speaks of licensing, and which license it names.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row
    for each license that a passage states, or one if it states none that is
    known: ``doc_id``, the passage's number and text, the confirmed
    ``license`` or null, the ``nearest`` known license, the share of bytes that
    its wording ``saved``, and the words ``missing`` and ``added``. SPDX
    identifiers are taken as they stand, without "-only" or "-or-later", and save null. A
    notice that denies a license names none. Very long lines give a passage for
    each place that speaks of licensing. Null and
    empty texts and those that mention no licensing give no row. Repeated rows
    give their passages each.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = compressors()
        for batch in batches:
            rows = [
                (doc_id, number, block, *result)
                for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                for number, block in enumerate(mentioning_blocks(text))
                for result in identify_all(block, tools)
            ]
            names = ["doc_id", "block", "text", "license", "nearest", "saved", "missing", "added"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").where(F.col("text").rlike(MENTION)).mapInPandas(scan, FOUND_SCHEMA)
