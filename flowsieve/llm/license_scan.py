"""Licence notices and whole licences inside texts, found by MinHash bands over text windows.

Notices are grouped by length. For each group, overlapping windows run over the text,
so that any notice of the group lies wholly within one. A window retrieves a notice if
one of ``BANDS`` MinHash values is equal; a band is a single value, so a window that
holds ``CONTAINMENT`` of a notice fails to retrieve it less than once in 100,000 times.
What is retrieved is verified by the share of the notice's shingles that the window holds.
SPDX tags are too short for windows and are found by their exact form.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 64

WORD = re.compile(r"\w+")

# A tag with a licence expression, and the licences in it; what follows WITH is an exception.
SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?"
SPDX_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*{SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{SPDX_ID}\)*)*)")
SPDX_LICENSE = re.compile(rf"(?:WITH[ \t]+{SPDX_ID}|AND|OR)(?![^\s()])|({SPDX_ID})")

GNU_NOTICE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation")
ECLIPSE_NOTICE = "This program and the accompanying materials are made available under the terms of the Eclipse {} License"

# Notices that authors put into files, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", GNU_NOTICE.format("program", "General Public License")),
    ("AGPL", GNU_NOTICE.format("program", "Affero General Public License")),
    *(("LGPL", GNU_NOTICE.format(work, f"{kind} General Public License"))
      for work in ("program", "library") for kind in ("Lesser", "Library")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("EPL", ECLIPSE_NOTICE.format("Public")),
    ("EPL", "Licensed under the Eclipse Public License"),
    # The Eclipse Distribution License is a BSD licence.
    ("BSD", ECLIPSE_NOTICE.format("Distribution")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def license_texts() -> list[tuple[str, str]]:
    """Whole licences by SPDX identifier, as their authors publish them."""
    files = resources.files("flowsieve.llm").joinpath("license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


class NoticeFinder:
    """Windows, MinHash bands and exact check for a small set of notices."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        tokens = [WORD.findall(text.lower()) for _, text in notices]
        if any(len(own) < SHINGLE_WORDS for own in tokens):
            raise ValueError(f"a notice needs {SHINGLE_WORDS} words at least")
        self.vocabulary = {w for own in tokens for w in own}
        self.shingles = [self._shingles(own) for own in tokens]
        self.known = {s for own in self.shingles for s in own}
        random = np.random.default_rng(0)
        self.factor = random.integers(1, 1 << 63, BANDS, np.uint64) | np.uint64(1)
        self.offset = random.integers(0, 1 << 63, BANDS, np.uint64)
        # Notices of n shingles belong to the length that is the next power of two.
        self.bands: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.least: dict[int, float] = {}
        for n, own in enumerate(self.shingles):
            length = 1 << (len(own) - 1).bit_length()
            self.least[length] = min(self.least.get(length, np.inf), CONTAINMENT * len(set(own)))
            bands = self.bands.setdefault(length, {})
            for band in enumerate(self._minhash(own)):
                bands.setdefault(band, []).append(n)

    @staticmethod
    def _shingles(words: list[str]) -> list[str]:
        return [" ".join(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]

    def _minhash(self, shingles: list[str]) -> list[int]:
        hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64)
        mixed = hashes[:, None] * self.factor + self.offset
        return (mixed ^ mixed >> np.uint64(32)).min(axis=0).tolist()

    def find(self, text: str | None) -> list[tuple[str, float, int]]:
        """Names of the notices in a text, the share of each that is there, and its window's first word."""
        words = WORD.findall(text.lower()) if text else []
        vocabulary = self.vocabulary
        # A window with fewer known shingles than any notice must have there needs no MinHash.
        run, hits = 0, []
        for i, word in enumerate(words):
            run = run + 1 if word in vocabulary else 0
            if run >= SHINGLE_WORDS and " ".join(words[i - SHINGLE_WORDS + 1:i + 1]) in self.known:
                hits.append(i - SHINGLE_WORDS + 1)
        best: dict[str, tuple[float, int]] = {}
        for length, bands in self.bands.items() if hits else ():
            for window in sorted({max(0, h // length - back) for h in hits for back in (0, 1)}):
                start = window * length
                if bisect_left(hits, start + 2 * length) - bisect_left(hits, start) < self.least[length]:
                    continue
                own = self._shingles(words[start:start + 2 * length + SHINGLE_WORDS - 1])
                held = set(own)
                found = {n: held.intersection(self.shingles[n])
                         for n in {n for band in enumerate(self._minhash(own)) for n in bands.get(band, ())}}
                shares = {n: len(there) / len(set(self.shingles[n])) for n, there in found.items()}
                for n, share in shares.items():
                    # Versions of a licence share much: what is there of one may be part of another.
                    part = any(shares[m] > share and found[n] <= found[m] for m in found)
                    if share >= CONTAINMENT and not part and share > best.get(self.names[n], (0, 0))[0]:
                        best[self.names[n]] = share, start
        for tag in SPDX_TAG.finditer(text or ""):
            for name in filter(None, SPDX_LICENSE.findall(tag[1])):
                if best.get(name, (0, 0))[0] < 1:
                    best[name] = 1.0, len(WORD.findall(text[:tag.start()]))
        return [(name, share, start) for name, (share, start) in sorted(best.items())]


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row ``doc_id, license, containment, first_word`` for each licence that a document names.

    ``notices`` are pairs of a name and a text of five words or more; ``NOTICES`` and whole licences if left
    out, so a licence may be reported under its version and under the general name of a notice in it. SPDX tags are found besides, and name licences as they are written there.
    ``first_word`` is where the tag or the window with the largest share of the notice begins.
    Null and empty texts have no rows, repeated rows are each reported, and other columns
    are ignored.
    """
    notices = NOTICES + license_texts() if notices is None else notices

    @F.pandas_udf("array<struct<license: string, containment: double, first_word: int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = NoticeFinder(notices)
        for batch in batches:
            yield pd.Series([[{"license": name, "containment": share, "first_word": start}
                              for name, share, start in finder.find(text)] for text in batch], dtype=object)

    return docs.select("doc_id", F.explode(found("text")).alias("hit")).select("doc_id", "hit.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in the documents."""
    return license_notices(read_table(spark, root, "documents"))
