"""Licence notices in whole texts, recognised sentence by sentence.

Sentences are normalised and looked up among known licence sentences. The identifiers of
those found, in text order, are then matched against rules: a rule is the sequence of
sentences that makes up a notice. The longest rule wins at each place.

Headers of source files are read like other texts: a line of nothing but comment marks ends
a sentence as a blank one does, and copyright and SPDX lines are sentences of their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, as patterns over normalised text: lower case, with one
#: space for everything that isn't a letter or digit. "#" stands for a number.
SENTENCES = {
    "copyright": r"(portions )?copyright (c )?.*",
    "mit-name": r"(.{1,80} )?((released|licen[sc]ed|distributed|available)( under)?( the)?( terms of)?( the)? mit( licen[sc]e.*)?|(is|are) mit licen[sc]ed.*)",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy .*",
    "mit-notice": r"the above copyright notice and this permission notice( including the next paragraph)? shall be included in all copies .*",
    "mit-warranty": r"the software is provided as is without warranty of any kind .*",
    "liability": r"in no event shall .* be liable for any .*",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose .*",
    "isc-warranty": r"the software is provided as is and the author disclaims all warranties .*",
    "bsd-name": r"(this (work|software|project|code) is )?(released|licensed|distributed)( under)?( the)?( terms of)?( the| a)?( #| new| simplified| modified)?( clause)? bsd.*licen[sc]e.*",
    "bsd-grant": r"redistribution and use in source and binary forms .*",
    "bsd-source": r"(# )?redistributions of source code must retain .*",
    "bsd-binary": r"(# )?redistributions in binary form must reproduce .*",
    "bsd-names": r"(# )?neither the names? of .* may be used to endorse or promote .*",
    "bsd-warranty": r"this software is provided by the copyright holders and contributors as is .*",
    "apache-name": r"(.{1,80} )?(released|licen[sc]ed|distributed|available) under( the)?( terms of)?( the)? apache( licen[sc]e)?( version| v)?( v?#| v\d+)( .*)?",
    "apache-title": r"apache licen[sc]e version #( #)? january #.*",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at( .*)?",
    "apache-warranty": r"unless required by applicable law or agreed to in writing software .*",
    "gpl-name": r"(.{1,80} )?(released|licen[sc]ed|distributed|available) under( the)?( terms of)?( the)? (gnu general public licen[sc]e|(gnu )?gpl)( version #| v #| #| ?v\d+)( .*)?",
    "gpl-title": r"gnu general public licen[sc]e version #( #)? june #.*",
    "lgpl-title": r"gnu (lesser|library) general public licen[sc]e version #( #)? (june|february) #.*",
    "agpl-title": r"gnu affero general public licen[sc]e version #( #)? november #.*",
    "free-software": r".{1,80} is free software",
    "gpl-grant": r"(.{1,80} is free software )?you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e( .*)?",
    "lgpl-grant": r"(.{1,80} is free software )?you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[sc]e( .*)?",
    "agpl-grant": r"(.{1,80} is free software )?you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e( .*)?",
    "gnu-version": r"(either )?version #( #)? of the licen[sc]e( .*)?",
    "lgpl-name": r"(this (work|software|project|library|code) is )?(released|licensed|distributed) under( the)?( terms of)?( the)? (gnu lesser general public licen[sc]e|gnu lgpl|lgpl).*",
    "agpl-name": r"(this (work|software|project|program|code) is )?(released|licensed|distributed) under( the)?( terms of)?( the)? (gnu affero general public licen[sc]e|gnu agpl|agpl).*",
    "gnu-warranty": r".{1,80} is distributed in the hope that it will be useful but without any warranty( .*)?",
    "gnu-copy": r"you should have received a copy of the gnu (lesser |library |affero )?general public licen[sc]e( .*)?",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose .*",
    "epl-name": r"(.{1,120} )?(released|licen[sc]ed|distributed|available) under( the)?( terms of)?( the)? eclipse public licen[sc]e.*",
    "mpl-name": r"this source code form is subject to the terms of the mozilla public license v #.*",
    "cc-by-nc-nd": r"(this (work|text|article) is )?licensed under( a| the)? (cc by nc nd|creative commons attribution noncommercial noderiv(ative)?s).*",
    "cc-by-nd": r"(this (work|text|article) is )?licensed under( a| the)? (cc by nd|creative commons attribution noderiv(ative)?s).*",
    "cc-by-nc-sa": r"(this (work|text|article) is )?licensed under( a| the)? (cc by nc sa|creative commons attribution noncommercial sharealike).*",
    "cc-by-nc": r"(this (work|text|article) is )?licensed under( a| the)? (cc by nc|creative commons attribution noncommercial)( #.*| international.*| licen[sc]e.*)?",
    "cc-by-sa": r"(this (work|text|article) is )?licensed under( a| the)? (cc by sa|creative commons attribution sharealike).*",
    "cc-by": r"(this (work|text|article) is )?licensed under( a| the)? (cc by|creative commons attribution)( #.*| international.*| licen[sc]e.*)?",
    "cc0": r".*(cc0|public domain dedication).*licen[sc]e.*",
    "spdx": r"spdx license identifier .*",
    "reserved": r"all rights reserved.*copyright.*",
}


def _gnu(licence: str) -> list[tuple[str, tuple[str, ...]]]:
    """The notices of a GNU licence: its grant, with or without each of the other sentences."""
    parts = [("free-software",), (f"{licence.lower()}-grant",), ("gnu-version",), ("gnu-warranty",), ("gnu-copy",)]
    choices = [(part,) if k == 1 else (part, ()) for k, part in enumerate(parts)]
    return [(licence, sum(chosen, ())) for chosen in product(*choices)]


#: Ordered rules: a licence and the sentences that make up its notice.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty", "liability")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant", "isc-warranty", "liability")),
    ("ISC", ("isc-grant", "isc-warranty")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-name",)),
    ("Apache-2.0", ("apache-name", "apache-comply", "apache-copy", "apache-warranty")),
    ("Apache-2.0", ("apache-name", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-name",)),
    *_gnu("GPL"),
    *_gnu("LGPL"),
    *_gnu("AGPL"),
    ("GPL", ("gpl-name",)),
    ("LGPL", ("lgpl-name",)),
    ("AGPL", ("agpl-name",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL", ("gpl-title",)),
    ("LGPL", ("lgpl-title",)),
    ("AGPL", ("agpl-title",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("EPL", ("epl-name",)),
    ("MPL", ("mpl-name",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY", ("cc-by",)),
    ("CC0", ("cc0",)),
    ("SPDX", ("spdx",)),
)
#: Every known sentence holds one of these.
_ANCHOR = re.compile(r"licen[sc]e|copyright|permission|redistribut|warrant|software|event shall|general public", re.I | re.A)
#: The same for lowered text, in which a search is several times faster.
_LOWER_ANCHOR = re.compile(_ANCHOR.pattern)
#: The end of a sentence; the dot of "v. 2.0" is none.
_END = re.compile(r"(?<=[.!?;])(?<!\sv\.)\s+|\n(?:[^\w\n]*\n)+|\Z")
#: Marks before the text of a comment's line.
_MARKS = re.compile(r"\s*(?:(?:#+|//+|/?\*+|;+|--+|%+|<!--)\s+)?")
#: Lines that are sentences of their own. A wrapped sentence can also go on with "copyright
#: notice" or "copyright holders"; what a copyright line says of the licence isn't part of it.
_OWN_LINE = re.compile(
    r"""(?:^|(?<=[.!?;]\s))[^\w\n(©]*(?:
        (?:portions\ )?(?:copyright|\(c\)|©)(?!\s+(?:notices?|holders?|owners?|laws?|licen[sc]e|statements?|and|or)\b)
        (?:(?!\b(?:released|licen[sc]ed|distributed|available)\ under\b|\bspdx-)[^\n])*
        |spdx-license-identifier:[^\n]*
    )""",
    re.I | re.M | re.X,
)
_LINE = re.compile(r"[^\n]+")
#: Identifiers of sentences that can name a version.
_NAMING = re.compile(r"-name$|-title$|^gnu-version$|^cc|^spdx$")
_KNOWN = [(name, re.compile(p)) for name, p in SENTENCES.items()]
_FIRST: dict[str, list[tuple[str, tuple[str, ...]]]] = {}
for _rule in sorted(RULES, key=lambda r: -len(r[1])):
    _FIRST.setdefault(_rule[1][0], []).append(_rule)


def normalised(sentence: str) -> str:
    plain = re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()
    return re.sub(r"\b\d+\b", "#", plain)


def known_sentences(text: str) -> Iterator[tuple[str, int, int]]:
    """(identifier, start, end) of each known sentence. A sentence may run over the line
    ends of a wrapped notice; where it isn't known as a whole, its lines are tried."""
    if not _LOWER_ANCHOR.search(text.lower()):
        return
    at = 0
    for m in _END.finditer(text):
        start, end, at = at, m.start(), m.end()
        if not _ANCHOR.search(text, start, end):
            continue
        for own in _OWN_LINE.finditer(text, start, end):
            yield from _known_part(text, start, own.start())
            yield from _known_part(text, *own.span())
            start = own.end()
        yield from _known_part(text, start, end)


def _known_part(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    start = min(end, _MARKS.match(text, start, end).end())
    if not _ANCHOR.search(text, start, end):
        return
    if name := _identifier(text[start:end]):
        yield name, start, start + len(text[start:end].rstrip())
    elif "\n" in text[start:end]:
        for line in _LINE.finditer(text, start, end):
            if _ANCHOR.search(line[0]) and (name := _identifier(line[0])):
                yield name, _MARKS.match(text, *line.span()).end(), line.end()


def _identifier(sentence: str) -> str | None:
    plain = normalised(sentence)
    return next((name for name, known in _KNOWN if known.fullmatch(plain)), None)


def notices(text: str | None) -> list[tuple[str, str, int, int]]:
    """(licence, version, start, end) of each notice; the version is "" if it names none."""
    found = [s for s in known_sentences(text or "") if s[0] not in ("copyright", "reserved")]
    out, k = [], 0
    while k < len(found):
        for licence, names in _FIRST.get(found[k][0], ()):
            if tuple(s[0] for s in found[k : k + len(names)]) == names:
                start, end = found[k][1], found[k + len(names) - 1][2]
                naming = next((s for s in found[k : k + len(names)] if s[0] == "gnu-version"), found[k])
                # Numbers of a grant's list or of its clauses are no versions.
                version = re.search(r"\d+(?:\.\d+)*", text[naming[1] : naming[2]]) if _NAMING.search(naming[0]) else None
                if licence == "SPDX":
                    licence = text[start:end].partition(":")[2].strip(" \t\r*/->")
                out.append((licence, version[0] if version else "", start, end))
                k += len(names) - 1
                break
        k += 1
    return out


def scanner() -> Callable[[Column], Column]:
    """A column function: text to array<struct<license, version, start, end>>, in code
    points, end exclusive. Null and empty texts have none."""

    @F.arrow_udf("array<struct<license: string, version: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        keys = ("license", "version", "start", "end")
        kind = pa.list_(pa.struct([("license", pa.string()), ("version", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(keys, n)) for n in notices(t.as_py())] for t in texts], type=kind)

    return scan


def with_notices(docs: DataFrame, text: str = "text", notices: str = "notices") -> DataFrame:
    """All rows and columns of docs with the licence notices of each text; a column of that
    name is replaced."""
    return docs.withColumn(notices, scanner()(F.col(text)))
