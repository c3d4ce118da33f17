from ledgerlens.llm import licenses


def test_every_wording_names_its_own_license():
    tools = licenses.compressors()
    for name, wording in licenses.WORDINGS:
        assert licenses.identify(wording, tools)[0] == name
        wrapped = wording.upper().replace(" THE ", "\n * THE ")
        assert licenses.identify(f"(c) Example\n{wrapped}\nThanks for reading.", tools)[0] == name


def test_other_versions_and_licenses_are_not_confirmed():
    tools = licenses.compressors()
    for text, nearest in [
        ("Licensed under the Apache License, Version 1.1.", "Apache-2.0"),
        ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-4.0"),
        ("This work is licensed under the GNU Affero General Public License, version 4.", "AGPL-3.0"),
    ]:
        found = licenses.identify(text, tools)
        assert found[0] is None and found[1] == nearest
    assert licenses.identify("He renewed his driving license at the office.", tools)[0] is None


GNU = """This {0} is free software{3} you can redistribute it and/or modify
it under the terms of the GNU {1} License as published by
the Free Software Foundation{4} either version {2} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {1} License for more details."""
BSD = """Copyright (c) 2020, Example

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
   This product includes software developed by the organization.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""
ISC = """Copyright (c) 2020, Example

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE."""


def test_published_texts():
    tools = licenses.compressors()
    for text, names in [
        (GNU.format("program", "General Public", "2", ";", ";"), {"GPL-2.0"}),
        (GNU.format("program", "General Public", "3", ":", ","), {"GPL-3.0"}),
        (GNU.format("library", "Lesser General Public", "2.1", ";", ";"), {"LGPL-2.1"}),
        (GNU.format("program", "Lesser General Public", "3", ":", ","), {"LGPL-3.0"}),
        (GNU.format("program", "Affero General Public", "3", ":", ","), {"AGPL-3.0"}),
        (BSD + BSD_END, {"BSD-2-Clause"}),
        (BSD + BSD_NAMES + BSD_END, {"BSD-3-Clause"}),
        (BSD + BSD_ADVERTISING + BSD_NAMES.replace("3.", "4.") + BSD_END, {"BSD-4-Clause"}),
        (ISC, {"ISC"}),
        ("This work is licensed under the GNU Affero General Public License, version 3.", {"AGPL-3.0"}),
        ("# SPDX-License-Identifier: MIT", {"MIT"}),
        ("SPDX-License-Identifier: Apache-2.0 Copyright 2020 Example", {"Apache-2.0"}),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */", {"GPL-2.0", "BSD-3-Clause"}),
    ]:
        blocks = licenses.mentioning_blocks(text)
        assert {r[0] for b in blocks for r in licenses.identify_all(b, tools)} - {None} == names, text


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
MIT_CONDITION = """, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
MIT_END = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY."""
NO_CONDITION = ISC.replace(", provided that the above\ncopyright notice and this permission notice appear in all copies", "")


def stated(text, tools):
    return {r[0] for b in licenses.mentioning_blocks(text) for r in licenses.identify_all(b, tools)} - {None}


def test_short_names_near_relatives_and_denials():
    tools = licenses.compressors()
    for text, names in [
        (MIT + MIT_CONDITION + MIT_END, {"MIT"}),
        (MIT + "." + MIT_END, {"MIT-0"}),
        (NO_CONDITION, {"0BSD"}),
        ("Licensed under the BSD 3-Clause License.", {"BSD-3-Clause"}),
        ("Licensed under the Mozilla Public License 2.0.", {"MPL-2.0"}),
        ("GPLv3", {"GPL-3.0"}),
        ("License: LGPLv3", {"LGPL-3.0"}),
        ("Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/", {"Apache-2.0"}),
        ("The data is released under CC0.", {"CC0-1.0"}),
        ("Licensed under the Eclipse Public License 2.0.", {"EPL-2.0"}),
        ("This software is not released under the MIT License.", set()),
        ("This work is not licensed under the GNU General Public License, version 3.", set()),
        ("Not released under the MIT License. Licensed under the Apache License, Version 2.0.", {"Apache-2.0"}),
    ]:
        assert stated(text, tools) == names, text


def test_very_long_lines():
    tools = licenses.compressors()
    prose = " ".join(f"word{i % 977} goes{i % 89} on" for i in range(30_000))
    text = f"{prose} Released under the MIT License. {prose} {' '.join(BSD.split())} {' '.join(BSD_NAMES.split())} {prose}"
    assert stated(text, tools) == {"MIT", "BSD-3-Clause"}
    assert all(len(b) <= licenses.MOST_CHARACTERS for b in licenses.mentioning_blocks(text))
    pages = "\n".join(f"{i} copyright {i % 7}" for i in range(3_000))
    for cut in range(0, 400, 80):
        assert stated(f"{pages[cut:8_700 + cut]}\n{MIT}{MIT_CONDITION}\n{pages}", tools) == {"MIT"}
    often = "your license counts here and now " * 2_000
    assert stated(f"{often}Licensed under CC BY 4.0. {often}", tools) == {"CC-BY-4.0"}
    assert all(len(b) <= licenses.MOST_CHARACTERS for b in licenses.mentioning_blocks(often))


def test_a_block_can_state_several_licenses():
    tools = licenses.compressors()
    names = ["MIT", "Apache-2.0", "CC-BY-4.0", "GPL-2.0", "GPL-3.0", "MPL-2.0"]
    lines = [next(w for n, w in licenses.WORDINGS if n == name) for name in names]
    for count in range(1, len(names) + 1):
        found = licenses.identify_all("\n".join(lines[:count]), tools)
        assert sorted(r[0] for r in found) == sorted(names[:count])


def test_documents(spark):
    rows = [
        (1, "Some prose.\nReleased under the MIT License.\nMore prose.\n\n\n\nLicensed under CC BY 4.0."),
        (1, "Some prose.\nReleased under the MIT License."),
        (2, None),
        (3, ""),
        (4, "Nothing of the kind."),
        (None, "x " * 100_000 + "\nLicensed under the Apache License, Version 2.0."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = [(r["doc_id"], r["block"], r["license"]) for r in licenses.find_licenses(docs).collect()]
    assert sorted(got, key=str) == [(1, 0, "MIT"), (1, 0, "MIT"), (1, 1, "CC-BY-4.0"), (None, 0, "Apache-2.0")]
    assert licenses.find_licenses(docs.limit(0)).collect() == []
