"""Finds licence notices in documents by how well known wordings help to compress them.

The words around a licence word are compressed alone, and with each known notice as dictionary.  The notices that
save bytes are ranked by how many, and each is then confirmed, or not, by how the wording differs word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

# Wordings by which works commonly state their licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain the above "
                     "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form "
                     "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                     "documentation and/or other materials provided with the distribution. "
                     "This software is provided by the copyright holders and contributors"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain the above "
                     "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form "
                     "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                     "documentation and/or other materials provided with the distribution. "
                     "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]
# Machine-readable lines, by the names of the licences; GNU licences also say whether later versions apply.
IDENTIFIERS = [(name, f"SPDX-License-Identifier: {name}{suffix}") for name in sorted({name for name, _ in NOTICES})
               for suffix in (["", "-only", "-or-later"] if "GPL" in name else [""])]
CUE = re.compile(r"licen[cs]e|copyright|permission is|redistribut|free software|permission to use|public domain|as-is", re.IGNORECASE)
MARGIN, MIN_AGREED = 240, 0.8
# Words that are compressed together; each window starts half a window after the one before.
WINDOW = 80
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Words that tell one licence from another of much the same wording.
NAMES = re.compile(r"mit|apache|gnu|lesser|affero|mozilla|eclipse|boost|isc|cc|commons|attribution.*|(?:by-)?(?:nc|sa|nd)(?:-(?:sa|nd))?"
                   r"|non-?commercial|share-?alike|no-?deriv.*")
VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*)")


def identity(words: list[str]) -> set[str]:
    """The names and versions of licences among the words; 3 and 3.0 are the same version."""
    found = set()
    for before, word in zip(["", *words], words):
        version = VERSION.fullmatch(word)
        if version and ("." in word or before in ("version", "v")):
            found.add(version[1].removesuffix(".0"))
        elif NAMES.fullmatch(word) or (before, word) == ("gnu", "library"):
            found.add(word)
    return found


def candidate_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around licence words; close ones are one stretch."""
    start = end = None
    for cue in CUE.finditer(text):
        if end is not None and cue.start() - MARGIN > end:
            yield start, end
            start = None
        start = max(0, cue.start() - MARGIN) if start is None else start
        end = min(len(text), cue.end() + MARGIN)
    if end is not None:
        yield start, end


class NoticeFinder:
    def __init__(self, notices: list[tuple[str, str]]):
        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.notices = []
        for name, wording in notices:
            words = [w.lower() for w in WORD.findall(wording)]
            known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.notices.append((name, words, zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)))

    def ranked(self, words: list[str]) -> list[tuple[int, str, list[str]]]:
        """(bytes saved, licence, wording) of every notice that helps to compress some window of the words, best first."""
        windows = [" ".join(words[at:at + WINDOW]).encode() for at in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2)]
        plain = [len(self.alone.compress(w)) for w in windows]
        gains = [(max(p - len(compressor.compress(w)) for p, w in zip(plain, windows)), name, wording)
                 for name, wording, compressor in self.notices]
        return sorted((g for g in gains if g[0] > 0), key=lambda g: -g[0])

    def find(self, text: str) -> Iterator[tuple[int, int, str, int, float, str]]:
        """(start, end, licence, bytes saved, share of its words found, differing words) of each notice."""
        for start, end in candidate_blocks(text):
            places = list(WORD.finditer(text, start, end))
            words = [m[0].lower() for m in places]
            taken: set[int] = set()
            confirmed = [(agreed, gain, name, at, differing) for gain, name, wording in self.ranked(words)
                         for agreed, at, differing in aligned(wording, words)]
            for agreed, gain, name, (a, b), differing in sorted(confirmed, key=lambda c: (-c[0] * (c[3][1] - c[3][0]), -c[1], c[2], c[3])):
                if taken.isdisjoint(range(a, b)):
                    taken.update(range(a, b))
                    yield places[a].start(), places[b - 1].end(), name, gain, agreed, " ".join(differing)


def aligned(wording: list[str], words: list[str]) -> Iterator[tuple[float, tuple[int, int], list[str]]]:
    """Where words follow a wording closely: share of it found, first and last word, and what differs."""
    open_parts = [(0, len(words))]
    while open_parts:
        begin, end = open_parts.pop()
        # Start from the longest run of words that both have; what stands before and after it is searched in turn.
        run = SequenceMatcher(None, wording, words[begin:end], autojunk=False).find_longest_match()
        if run.size < max(2, len(wording) // 5):
            continue
        at = begin + run.b
        open_parts += [(begin, at), (at + run.size, end)]
        lo = max(begin, at - run.a - 3)
        part = words[lo:min(end, at - run.a + len(wording) + 3)]
        blocks = [b for b in SequenceMatcher(None, wording, part, autojunk=False).get_matching_blocks() if b.size]
        first, last = blocks[0].b, blocks[-1].b + blocks[-1].size
        agreed = sum(b.size for b in blocks) / len(wording)
        found = {i for b in blocks for i in range(b.b, b.b + b.size)}
        known = {i for b in blocks for i in range(b.a, b.a + b.size)}
        differing = [f"-{w}" for i, w in enumerate(wording) if i not in known] + \
                    [f"+{part[i]}" for i in range(first, last) if i not in found]
        if agreed >= MIN_AGREED and len(differing) <= (1 - MIN_AGREED) * 2 * len(wording) \
                and identity(part[first:last]) == identity(wording):
            yield agreed, (lo + first, lo + last), differing


def licence_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES + IDENTIFIERS) -> DataFrame:
    """Every licence notice in the documents, with how its wording differs from the known one.

    Returns doc_id, start, end (code points, end exclusive), licence, bytes_saved, agreed (share of the
    wording found) and differences (missing words after -, additional ones after +).  Null and empty
    texts have none; a repeated row is reported again.  Where notices overlap, the one that explains most words counts,
    then the one that saves more bytes, then the first by name.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.string()]
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            rows = [(i, *found) for i, t in enumerate(texts) for found in finder.find(t.as_py())]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]],
                                             ["doc_id", "start", "end", "licence", "bytes_saved", "agreed", "differences"])

    return docs.select("doc_id", "text").mapInArrow(
        searched, "doc_id bigint, start bigint, end bigint, licence string, bytes_saved bigint, agreed double, differences string")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents state a licence, and which one, to sort out what may not be used."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
