"""License notices found by conditional compression.

A passage that states a known notice compresses far better when the compressor
may refer to that notice.  Words that notices hinge on, such as "license", mark
the blocks to look at.  Each block is compressed with every notice as a raw
zstandard dictionary; the notices that save most bytes are tried in that order.
One is confirmed only if no difference in wording changes what is permitted:
a missing or added clause, name, version, restriction or "not" rejects it.
Lines with an SPDX identifier are read as they stand.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame

from centroidal.llm.frames import add_text_results

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so"
)
_MIT = (
    f"{_MIT_GRANT}, subject to the following conditions: The above copyright "
    "notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by {the organization}."
)
_BSD_NAMES = (
    "Neither the name of {the copyright holder} nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Standard wording of common notices, by SPDX identifier where one exists.  Any name may stand in place of words in braces.
TEMPLATES = {
    "MIT": _MIT,
    "MIT-0": f"{_MIT_GRANT}.",
    "JSON": f"{_MIT} The Software shall be used for Good, not Evil.",
    "MIT-notice": "Released under the MIT License.",
    "MIT-0-notice": "Released under the MIT No Attribution License.",
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} {_BSD_NAMES}",
    "BSD-4-Clause": f"{_BSD} {_BSD_ADVERTISING} {_BSD_NAMES}",
    "BSD-notice": "Released under the BSD License.",
    "BSD-2-Clause-notice": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause-notice": "Released under the BSD 3-Clause License.",
    **{
        name: (
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        )
        for name, work, kind, version in (
            ("GPL-2.0", "program", "General", "2"),
            ("GPL-3.0", "program", "General", "3"),
            ("LGPL-2.1", "library", "Lesser General", "2.1"),
            ("LGPL-3.0", "library", "Lesser General", "3"),
            ("AGPL-3.0", "program", "Affero General", "3"),
        )
    },
    "GPL-notice": "This work is licensed under the GNU General Public License.",
    "GPL-2.0-notice": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1-notice": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0-notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0-notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "ISC": f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD": f"{_ISC_GRANT}.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    **{
        f"CC-BY{short}-{version}{form}": text.format(terms=terms, short=short, version=version)
        for short, terms in (
            ("", ""),
            ("-SA", "-ShareAlike"),
            ("-NC", "-NonCommercial"),
            ("-ND", "-NoDerivatives"),
            ("-NC-SA", "-NonCommercial-ShareAlike"),
            ("-NC-ND", "-NonCommercial-NoDerivatives"),
        )
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
        for form, text in (
            ("", f"This work is licensed under a Creative Commons Attribution{{terms}} {{version}} {scope} License."),
            ("-notice", "Licensed under CC BY{short} {version}."),
        )
    },
    "reserved": "All rights reserved.",
}

NOTICES = "notices array<struct<license: string, begin: int, end: int, saved: int, missing: array<string>, added: array<string>>>"

#: Share of what a notice saves on its own text that makes it a candidate.
LEAST_SHARE = 0.3
#: Compression level; from 16 on, zstandard looks for all matches, also in a few words.
LEVEL = 19
#: Words on either side of a hinge word that belong to its block, most words between two of a block, and most in one.
REACH, GAP, BLOCK = 24, 80, 480

_HINTS = ("licen", "copyright", "rights reserved", "permission", "redistribut")
#: Beginnings of the words that notices are found by; every notice has one.
_HINGES = re.compile("licen|copyright|reserved|permission|redistribut")
_SENTENCE_END = re.compile(r"[.!?;]\s|\n\s*\n")
_CLOSING = re.compile(r"""[.!?)"'\u201d]*""")
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)")

#: Words that mean the same in a notice.
_SAME = {
    **dict.fromkeys(("program", "work", "library", "code", "package", "project", "file"), "software"),
    **dict.fromkeys(("released", "distributed", "available", "published", "provided"), "licensed"),
    **{"licence": "license", "sub-license": "sublicense", "v": "version", "owner": "holder", "owners": "holder", "holders": "holder"},
}
#: Words that may be there or not, as may the numbers and letters of a list.
_IDLE = {"the", "a", "an", "this", "version", "terms", "of"}
_LIST_MARK = re.compile(r"[a-h1-9]|i{1,3}")
#: Before a notice, in its sentence, these deny it; after it, they go on with another version or a restriction.
_DENIALS = {"not", "no", "never", "neither", "nor", "without", "unless", "except", "cannot", "formerly", "previously"}
_RESTRICTIONS = _DENIALS | {
    "only", "but", "excluding", "however", "provided", "subject", "noncommercial", "non-commercial", "commercial", "nonprofit", "non-profit",
    "personal", "academic", "educational", "version", "v",
}
#: After a list of conditions, a further sentence with one of these is a further condition.
_FURTHER = {"must", "shall", "neither", "prohibited", "forbidden", "only", "may"}
_DISCLAIMER = re.compile(r"(?:this|the) \w+ is provided")


def _usual(words: Sequence[str]) -> list[str]:
    return [_SAME.get(word, word) for word in words]


def _plain(words: Sequence[str]) -> list[str]:
    """Words that matter, each in its usual form."""
    usual = [re.sub(r"(\.0)+$", "", word) for word in _usual(words)]
    return [w for w in usual if w not in _IDLE]


@dataclass(frozen=True)
class Notice:
    license: str
    saved: int
    missing: tuple[str, ...]
    added: tuple[str, ...]


class Template:
    """A notice's words, which of them are names, and a compressor that knows them."""

    def __init__(self, name: str, text: str, plain: zstandard.ZstdCompressor):
        self.name = name
        names = [m.span() for m in re.finditer(r"\{[^}]*\}", text)]
        found = list(_WORD.finditer(text))
        self.words = [m[0].lower() for m in found]
        self.is_name = [any(a < m.start() < b for a, b in names) for m in found]
        # What comes before "under" only leads to the notice.
        self.lead = self.words.index("under") if "under" in self.words[:6] else 0
        data = " ".join(_usual(self.words)).encode()
        known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known)
        self.most = len(plain.compress(data)) - len(self.compressor.compress(data))

    def find(self, words: Sequence[str]) -> tuple[int, int]:
        """The stretch of ``words`` most like the notice."""
        same = difflib.SequenceMatcher(None, _usual(self.words), _usual(words), autojunk=False).get_matching_blocks()[:-1]
        best = (0.0, 0, 0)
        for i, first in enumerate(same):
            common = 0
            for last in same[i:]:
                common += last.size
                end = last.b + last.size
                best = max(best, (2 * common / (len(self.words) + end - first.b), -first.b, end))
        return -best[1], best[2]

    def differences(self, words: Sequence[str]) -> tuple[tuple[str, ...], tuple[str, ...]] | None:
        """Words missing and added, or None if one of them changes what the notice says."""
        missing: list[str] = []
        added: list[str] = []
        for kind, a, b, c, d in difflib.SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes():
            if kind == "equal":
                continue
            missing += self.words[a:b]
            added += words[c:d]
            named = any(self.is_name[max(a - 1, 0) : b + 1]) and all(self.is_name[i] or self.words[i] in _IDLE for i in range(a, b))
            if named and d - c <= 12 and _DENIALS.isdisjoint(words[c:d]):
                continue
            theirs = [w for w in _plain(words[c:d]) if not _LIST_MARK.fullmatch(w)] if a == b else _plain(words[c:d])
            if theirs not in (_plain(self.words[a:b]), _plain(self.words[max(a, self.lead) : b])):
                return None
        return tuple(missing), tuple(added)


class Matcher:
    def __init__(self, templates: dict[str, str] = TEMPLATES):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.templates = [Template(name, text, self.plain) for name, text in templates.items()]

    def ranked(self, words: Sequence[str]) -> list[tuple[int, Template]]:
        """Notices that help to compress the words, by the bytes that they save."""
        data = " ".join(_usual(words)).encode()
        size = len(self.plain.compress(data))
        saved = [(size - len(t.compressor.compress(data)), t) for t in self.templates]
        return sorted([(s, t) for s, t in saved if s >= LEAST_SHARE * t.most], key=lambda r: (-r[0], len(r[1].words), r[1].name))

    def scan(self, text: str) -> list[dict]:
        lower = text.lower()
        if not any(hint in lower for hint in _HINTS):
            return []
        found = [{"license": m[1], "begin": m.start(), "end": m.end(), "saved": 0, "missing": (), "added": ()} for m in _SPDX.finditer(text)]
        places = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in places]
        for begin, end in self._blocks(words):
            for first, last, notice in self._notices(text, places, words, begin, end):
                found.append({**vars(notice), "begin": places[first][0], "end": _CLOSING.match(text, places[last - 1][1]).end()})
        kept: list[dict] = []
        for notice in sorted(found, key=lambda n: (n["begin"], -n["end"])):  # blocks of a long passage overlap
            if not kept or notice["begin"] >= kept[-1]["end"]:
                kept.append(notice)
        return kept

    @staticmethod
    def _blocks(words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Stretches around hinge words; long ones in parts that overlap by more than the longest notice."""
        hinges = [i for i, word in enumerate(words) if _HINGES.search(word)]
        start = 0
        for i, hinge in enumerate(hinges):
            if i + 1 < len(hinges) and hinges[i + 1] - hinge <= GAP:
                continue
            begin, end = max(0, hinges[start] - REACH), min(len(words), hinge + REACH + 1)
            while end - begin > BLOCK:
                yield begin, begin + BLOCK
                begin += BLOCK // 2
            yield begin, end
            start = i + 1

    def _notices(self, text: str, places: Sequence[tuple[int, int]], words: Sequence[str], begin: int, end: int) -> Iterator[tuple[int, int, Notice]]:
        """The best confirmed notice between two words, and those on either side of it."""
        open_parts = [(begin, end)]
        while open_parts:
            begin, end = open_parts.pop()
            if not any(_HINGES.search(word) for word in words[begin:end]):
                continue
            for saved, template in self.ranked(words[begin:end]):
                first, last = template.find(words[begin:end])
                first, last = begin + first, begin + last
                differences = template.differences(words[first:last]) if first < last else None
                if differences and self._stands(text, places, words, first, last):
                    yield first, last, Notice(template.name, saved, *differences)
                    open_parts += [(begin, first), (last, end)]
                    break

    @staticmethod
    def _stands(text: str, places: Sequence[tuple[int, int]], words: Sequence[str], first: int, last: int) -> bool:
        """Whether nothing around a notice denies or restricts it."""

        def sentence(i: int, step: int) -> list[str]:
            out: list[str] = []
            while 0 <= i < len(words) and len(out) < 40:
                a, b = (i - 1, i) if step > 0 else (i, i + 1)
                if a >= 0 and b < len(words) and _SENTENCE_END.search(text, places[a][1], places[b][0]):
                    break
                out.append(words[i])
                i += step
            return out

        if not _DENIALS.isdisjoint(sentence(first - 1, -1)):
            return False
        after = sentence(last, 1)
        if after:
            return _RESTRICTIONS.isdisjoint(after[:8])
        if last - first < 20 or last == len(words) or "\n\n" in text[places[last - 1][1] : places[last][0]] and not _LIST_MARK.fullmatch(words[last]):
            return True
        further = [words[last], *sentence(last + 1, 1)]
        return bool(_DISCLAIMER.match(" ".join(further))) or _FURTHER.isdisjoint(further)


def find_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``notices``: each license notice in the whole text, with place, bytes saved and differing words.

    Null and empty texts, and texts without a notice, get an empty array.
    ``begin`` and ``end`` count code points.  A column of that name is
    replaced; all others stay.
    """

    def make():
        matcher = Matcher()
        return lambda texts: [[matcher.scan(t) for t in texts]]

    return add_text_results(docs, NOTICES, make, text, keep)
