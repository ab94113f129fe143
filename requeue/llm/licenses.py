"""Recognise license notices by conditional compression.

A block of text shrinks most when the compressor already knows the template it was
taken from. Candidate blocks are lines, and sentences that run over several lines or
stand inside a longer one. Each is compressed with the templates as raw Zstandard
dictionaries, then compared with them word by word, best first. A block counts only if
it keeps the words that tell its license from others and has none that name a relative.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Both licenses open alike; the conditions that follow tell them apart.
BSD = "BSD-2-Clause OR BSD-3-Clause"
#: SPDX identifier, the words that must stand in the block, and usual public notices.
TEMPLATES = (
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "mit", "Released under the MIT License. Licensed under the MIT License. This project is licensed under the terms of the MIT license."),
    ("MIT", "permission hereby granted free charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("GPL-2.0", "gnu general public 2", "This work is licensed under the GNU General Public License, version 2. This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "gnu general public 3", "This work is licensed under the GNU General Public License, version 3. This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.0", "gnu library general public 2", "This work is licensed under the GNU Library General Public License, version 2. This program is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "gnu lesser general public 2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1. This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "gnu lesser general public 3", "This work is licensed under the GNU Lesser General Public License, version 3. This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "gnu affero general public 3", "This work is licensed under the GNU Affero General Public License, version 3. This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    (BSD, "redistribution source binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "cc by 4.0", "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License (CC BY 4.0)."),
    ("CC-BY-SA-4.0", "cc by-sa 4.0", "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License (CC BY-SA 4.0)."),
    ("CC-BY-NC-4.0", "cc by-nc 4.0", "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License (CC BY-NC 4.0)."),
)
#: Lines worth comparing; every notice has one of these stems.
CANDIDATE = r"(?i)licen[sc]e|permission is|redistribut|public domain"
#: Share of a block's words that must stand in the template, in order.
KEPT_WORDS = 0.6
#: Inside a longer sentence, so many words in a row must be the template's.
RUN = 4
#: Words that name another license of the same family, unless the template has them.
RELATIVES = {"lesser", "library", "affero"}
_WORD = re.compile(r"[\w.-]*\w")
_STEM = re.compile(CANDIDATE[4:], re.I)
#: Where a sentence ends: at a full stop before a capital, or at a line without words.
_END = re.compile(r"[.!?:][\"')]*(?=\s[\W_]*[A-Z])|\n[^\w\n]*(?=\n)")
_THIRD_CLAUSE = re.compile(r"neither\W+the\W+names?\b|endorse\W+or\W+promote", re.I)
_DISCLAIMER = re.compile(r"this\W+software\W+is\W+provided", re.I)


def words(block: str) -> list[str]:
    return _WORD.findall(block.lower())


class Templates:
    """The templates as compression dictionaries."""

    def __init__(self):
        import zstandard

        raw = zstandard.DICT_TYPE_RAWCONTENT
        self.plain = zstandard.ZstdCompressor()
        self.known = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=raw))
            for _, _, text in TEMPLATES
        ]

    def match(self, block: str, inside: bool = False) -> tuple[str, str, float, str, str] | None:
        """The notice, its license, size reduction, words added to and dropped from the
        template's matching stretch, for the best template that the wording confirms.
        ``inside`` also finds a notice that is only a part of the block."""
        places = [m.span() for m in _WORD.finditer(block)]
        own = [block[a:b].lower() for a, b in places]
        held = set(own)
        fit = [
            i
            for i, (_, needed, _) in enumerate(TEMPLATES)
            if held.issuperset(needed.split()) and not (held & RELATIVES) - set(needed.split())
        ]
        if not fit:
            return None
        data = block.encode("utf-8", "replace")
        alone = len(self.plain.compress(data))
        saved = {i: 1 - len(self.known[i].compress(data)) / alone for i in fit}
        for at in sorted(fit, key=lambda i: -saved[i]):
            name, needed, text = TEMPLATES[at]
            theirs = words(text)
            same = [m for m in SequenceMatcher(None, own, theirs, autojunk=False).get_matching_blocks() if m.size]
            covered = {i for m in same for i in range(m.a, m.a + m.size)}
            first, last = 0, len(own)
            if len(covered) < KEPT_WORDS * len(own):
                if not inside or max((m.size for m in same), default=0) < RUN:
                    continue
                first, last = densest(covered, len(own))
                same = [m for m in same if first <= m.a < last]
                if max(m.size for m in same) < RUN:
                    continue
            if not set(needed.split()) <= {own[i] for i in covered if first <= i < last}:
                continue
            added = [own[i] for i in range(first, last) if i not in covered]
            dropped = [w for m, n in zip(same, same[1:], strict=False) for w in theirs[m.b + m.size : n.b]]
            notice = block if last - first == len(own) else block[places[first][0] : places[last - 1][1]]
            return notice, name, saved[at], " ".join(added), " ".join(dropped)
        return None


def densest(covered: set[int], n: int) -> tuple[int, int]:
    """The stretch of ``n`` words with the most covered ones, among those that are covered
    to ``KEPT_WORDS`` or more from either end."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i in range(n):
        if total <= 0:
            total, start = 0.0, i
        total += 1 - KEPT_WORDS if i in covered else -KEPT_WORDS
        if total > best:
            best, found = total, (start, i + 1)
    return found


def notices(body: str, match) -> Iterator[tuple]:
    """``(line, block, license, reduction, added, dropped)`` for each notice in a text:
    lines that are one, then sentences around the stems that are left."""
    at, taken, found = 0, [], []
    for line in body.split("\n"):
        if _STEM.search(line) and (m := match(line)):
            found.append((at, m))
            taken.append((at, at + len(line)))
        at += len(line) + 1
    ends = [0, *(m.end() for m in _END.finditer(body)), len(body)]
    for a, b in zip(ends, ends[1:], strict=False):
        # Lines that were recognised on their own are no part of a longer sentence.
        for begin, end in _gaps(a, b, taken):
            block = body[begin:end].strip()
            if _STEM.search(block) and (m := match(block, True)):
                found.append((body.index(m[0], begin), m))
    for start, (block, name, *rest) in sorted(found):
        if name == BSD:
            after = body[start:]
            close = _DISCLAIMER.search(after)
            if close:
                name = "BSD-3-Clause" if _THIRD_CLAUSE.search(after[: close.start()]) else "BSD-2-Clause"
        yield body.count("\n", 0, start), block, name, *rest


def _gaps(a: int, b: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    for begin, end in taken:
        if end > a and begin < b:
            if begin > a:
                yield a, begin
            a = end
    if a < b:
        yield a, b


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    match = lru_cache(100_000)(Templates().match)
    for batch in batches:
        rows = [(key, *x) for key, body in zip(batch["id"], batch["text"], strict=True) for x in notices(body, match)]
        yield pd.DataFrame(rows, columns=["id", "line", "block", "license", "reduction", "added", "dropped"])


def license_notices(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, line, block, license, reduction, added, dropped)`` for each known license
    notice in a text, with its exact differences from the template.

    Whole texts are searched; ``line`` is where the notice starts and counts from 0. A
    notice may be wrapped over several lines or stand inside a paragraph. NULL and empty
    texts have no notices; repeated rows give repeated rows.
    """
    source = docs.where(F.col("text").rlike(CANDIDATE)).select(F.col(id_column).alias("id"), "text")
    schema = StructType([source.schema["id"]]).add("line", "integer").add("block", "string").add("license", "string")
    schema = schema.add("reduction", "double").add("added", "string").add("dropped", "string")
    return source.mapInPandas(_find, schema).withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
