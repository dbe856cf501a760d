"""Find license notices in texts: short notices, file headers, permission texts, headings and SPDX tags.

Pairs of words that a text shares with a notice template show where the notice
may stand, over line ends and comment marks.  The passage is compressed once by
itself and once with each such template as a raw zstandard dictionary.  From
the template that saves most bytes down, the exact wording confirms a notice if
it differs little; what overlaps a confirmed notice is no other one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from difflib import SequenceMatcher

from pyspark.sql import DataFrame

from obsflow.llm.text import map_texts

#: A text must hold one of these, in either case, to be searched.  Templates without any add their longest word.
HINTS = ("licen", "rights reserved", "redistribut", "public domain", "cc by", "cc0")

WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE.")
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software. ")
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
ENDORSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.")
GNU = (("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"),
       ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3"))
CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
      "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu(short: str, kind: str, version: str) -> list[tuple[str, str]]:
    name = f"{short}-{version if '.' in version else version + '.0'}"
    terms = f"GNU {kind} Public License"
    program = ("This program is free software; you can redistribute it and/or modify it under the terms of the "
               f"{terms} as published by the Free Software Foundation; ")
    return [(name, text) for text in (
        f"This work is licensed under the {terms}, version {version}.", f"{terms} version {version}",
        f"{terms} v{version}", f"{program}either version {version} of the License, or (at your option) any later version.",
        f"{program}version {version} of the License.")]


#: License identifiers and the wording of their usual notices.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", MIT),
    ("MIT", MIT + WARRANTY),
    ("ISC", "ISC License"),
    ("ISC", ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", BSD + DISCLAIMER),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", BSD + ENDORSE),
    ("BSD-3-Clause", BSD + ENDORSE + DISCLAIMER),
    *(notice for names in GNU for notice in _gnu(*names)),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{short}-4.0", text) for short, name in CC.items() for text in (
        f"Licensed under CC {short} 4.0.", f"CC {short} 4.0", f"Creative Commons {name} 4.0 International")),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
)

NOTICES = "array<struct<license:string,start:int,end:int,saved:int,differences:int>>"

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)", re.IGNORECASE)

#: Words that tell one license from another.
DECISIVE = set(
    "mit isc apache bsd gnu general lesser affero mozilla cc by sa nc nd cc0 attribution sharealike noncommercial "
    "noderivatives rights reserved 2 3 v2 v3 v2.1 2.1 1.0 2.0 4.0 granted redistribution neither endorse".split())
#: "All rights reserved." this near to a license, in code points, belongs to its copyright line.
NEAR = 200


def allowed(template: list[str]) -> int:
    """Differences from a template that still make a notice."""
    return max(1, len(template) // 8) if len(template) > 4 else 0


def differences(words: list[str], template: list[str]) -> tuple[int, int, int] | None:
    """Differences, first word and end of a template in a passage; None if a number or name differs.

    Template words that are missing count, and words put between them.
    """
    blocks = [b for b in SequenceMatcher(None, words, template, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return None
    covered = {i for b in blocks for i in range(b.b, b.b + b.size)}
    missing = [w for i, w in enumerate(template) if i not in covered]
    start, end = blocks[0].a, blocks[-1].a + blocks[-1].size
    inside = [w for b, c in zip(blocks, blocks[1:]) for w in words[b.a + b.size : c.a]]
    names = {w for w in inside if w in DECISIVE and not w[0].isdigit()}
    if names or any(w in DECISIVE for w in missing):
        return None
    return len(missing) + len(inside), start, end


def tagged(expression: str) -> list[str]:
    """License identifiers of an SPDX expression, without exceptions and version ranges."""
    names, before = [], "OR"
    for part in re.findall(r"[\w.+-]+|[^\s()]", expression):
        if before in ("AND", "OR") and part[0].isalnum():
            names.append(re.sub(r"(-only|-or-later|\+)$", "", part))
        elif before != "WITH" and part.upper() not in ("AND", "OR", "WITH"):
            break
        before = part.upper()
    return names


class Scanner:
    def __init__(self, templates=TEMPLATES, level: int = 3) -> None:
        import zstandard

        self.plain = zstandard.ZstdCompressor(level=level)
        self.templates = [
            (name, WORD.findall(text.lower()), zstandard.ZstdCompressor(level=level, dict_data=(
                zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))))
            for name, text in templates]
        self.hints = (*HINTS, *{max(words, key=len) for (_, text), (_, words, _) in zip(templates, self.templates)
                                if not any(hint in text.lower() for hint in HINTS)})
        self.pairs: dict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        for i, (_, words, _) in enumerate(self.templates):
            for at, pair in enumerate(zip(words, words[1:])):
                self.pairs[pair].append((i, at))

    def places(self, words: list[str]) -> list[tuple[int, int]]:
        """(template, first word) of the places that share enough pairs of words with a template."""
        starts: dict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            for i, offset in self.pairs.get(pair, ()):
                starts[i].append(at - offset)
        found = []
        for i, places in starts.items():
            size = len(self.templates[i][1])
            slack = allowed(self.templates[i][1])
            least = max(1, size - 1 - 2 * slack)
            places.sort()
            at = 0
            while at + least <= len(places):
                if places[at + least - 1] - places[at] <= 2 * slack:
                    found.append((i, places[at]))
                    last = places[at] + 2 * slack
                    while at < len(places) and places[at] <= last:
                        at += 1
                else:
                    at += 1
        return found

    def scan(self, text: str) -> list[dict]:
        """Notices of a text in order, with their spans in code points."""
        lower = text.lower()
        if not any(hint in lower for hint in self.hints):
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        ranked = []
        for i, first in self.places(words):
            first = max(0, first)
            last = min(first + len(self.templates[i][1]), len(words)) - 1
            data = text[spans[first][0] : spans[last][1]].lower().encode()
            ranked.append((len(self.plain.compress(data)) - len(self.templates[i][2].compress(data)), -i, -first))
        found = self.confirmed(text, words, spans, sorted(ranked, reverse=True))
        tags = [{"license": name, "start": tag.start(), "end": tag.end(), "saved": 0, "differences": 0}
                for tag in SPDX.finditer(text) for name in tagged(tag[1])]
        notices = sorted(found + tags, key=lambda x: x["start"])
        return [x for x, before, after in zip(notices, [None, *notices], [*notices[1:], None])
                if x["license"] != "proprietary" or not self._has_license_near(text, x, before, after)]

    def confirmed(self, text: str, words: list[str], spans: list[tuple[int, int]],
                  ranked: list[tuple[int, int, int]]) -> list[dict]:
        """The notices of the ranked (saved, -template, -first word) whose wording fits, none over a better one."""
        starts: list[int] = []
        kept: list[dict] = []

        def taken(start: int, end: int) -> bool:
            at = bisect_left(starts, end)
            return at > 0 and kept[at - 1]["end"] > start

        for saved, i, first in ranked:
            name, template, _ = self.templates[-i]
            slack = allowed(template)
            begin = max(0, -first - slack)
            middle = spans[min(-first + len(template) // 2, len(words) - 1)]
            if taken(*middle):
                continue
            match = differences(words[begin : -first + len(template) + 3 * slack], template)
            if match and match[0] <= slack:
                start, end = spans[begin + match[1]][0], spans[begin + match[2] - 1][1]
                end += text[end : end + 1] == "."
                if not taken(start, end):
                    at = bisect_left(starts, end)
                    starts.insert(at, start)
                    kept.insert(at, {"license": name, "start": start, "end": end, "saved": saved, "differences": match[0]})
        return kept

    @staticmethod
    def _has_license_near(text: str, notice: dict, before: dict | None, after: dict | None) -> bool:
        """Whether "All rights reserved." ends the copyright line of a license."""
        line = text[text.rfind("\n", 0, notice["start"]) + 1 : notice["start"]].lower()
        return ("copyright" in line or "(c)" in line or "\u00a9" in line) and any(
            x and x["license"] != "proprietary" and max(x["start"] - notice["end"], notice["start"] - x["end"]) <= NEAR
            for x in (before, after))


def with_licenses(df: DataFrame, text: str = "text", output: str = "licenses",
                  keep_text: bool = True) -> DataFrame:
    """Add the license notices of each whole text; null and empty texts have none."""

    def prepare():
        scanner = Scanner()
        return lambda texts: [[scanner.scan(t) for t in texts]]

    return map_texts(df, text, f"`{output}` {NOTICES}", prepare, keep_text)
