"""Licence notices in documents, found by MinHash and confirmed by their word shingles.

Notices of ten words or more are compared by runs of five words, shorter ones by runs of
three.  A table has the notices' MinHash values, each a band of its own.  Texts are read in
overlapping windows of about a notice's length: a window whose MinHash is in the table
retrieves the notice, and then the notice's own shingles are looked up in the window.
With 16 bands, a window that holds four fifths of a notice is missed about once in ten
thousand times.  Notices of up to four shingles have to be there in full, so one value
finds them.  Where notices overlap, one that is there in full goes before others, and then
the one with more words in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presence.llm.common import bounded_batches, read_documents
from presence.llm.shingles import TERM, WordHashes, run_hashes

#: What licences are called, by SPDX identifier, or by family where no version is named.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "Apache": ["Apache License"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "BSD": ["BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "Creative Commons Zero"],
}
for _short, _long, _versions in [("GPL", "General", "123"), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", "3")]:
    NAMES[_short] = [f"GNU {_long} Public License", f"GNU {_short}", _short]
    for _v in _versions:
        NAMES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [
            name for full in NAMES[_short] for name in (f"{full} version {_v}", f"{full} v{_v}", f"{full} {_v}")
        ] + [f"{_short}v{_v}", f"GNU {_short}v{_v}"] + ([] if "." in _v else [f"{full} version {_v}.0" for full in NAMES[_short]])
for _short, _long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _v, _port in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]:
        NAMES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", f"Creative Commons {_long} {_v}",
                                      f"Creative Commons {_long} {_v} {_port} License"]

#: Notices that software and texts commonly carry, by the same identifiers.  Without one,
#: the identifiers that follow in the text name the licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    (None, "SPDX-License-Identifier"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license"),
]
NOTICES += [(key, f"{verb} under {link}{name}") for key, names in NAMES.items() for name in names
            for verb in ("Licensed", "Released", "Distributed", "Published", "Available")
            for link in ("", "the ", "a ", "the terms of the ")]
#: What stands for a licence without such a sentence: that it is used, and the headings of licence texts.
NOTICES += [(key, f"{verb} {name}") for key, names in NAMES.items() for name in names
            for verb in ("uses the", "use the", "covered by the", "subject to the", "governed by the")]
NOTICES += [(key, f"{name} Copyright (c)") for key in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "BSD")
            for name in NAMES[key] if "License" in name]
NOTICES += [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSL-1.0", "Boost Software License Version 1.0"),
]

_LICENCE = re.compile("licence", re.IGNORECASE)
_IDENTIFIER = r"\(*[A-Za-z0-9](?:[\w.+:-]*[\w+])?\)*"
_STATED = re.compile(rf":[ \t]*({_IDENTIFIER}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_IDENTIFIER})*)")
_MIX = np.random.default_rng(11).integers(1, 1 << 63, (2, 64), dtype=np.int64).astype(np.uint64) | np.uint64(1)


def minhashes(shingles: np.ndarray, bands: int) -> np.ndarray:
    """(bands x shingles) values whose least in a window is its MinHash."""
    return (shingles[None, :] ^ _MIX[0, :bands, None]) * _MIX[1, :bands, None]


def stated_license(text: str, at: int) -> tuple[str, int] | None:
    """The licence expression after a colon at ``at``, and where it ends."""
    found = _STATED.match(text, at)
    if not found:
        return None
    name, end = found[1], found.end()
    while name.count(")") > name.count("("):  # closes what began before the notice
        name, end = name[:-1], end - 1
    return name, end


@dataclass(frozen=True, eq=False)
class Notice:
    name: str | None
    shingles: frozenset[int]


class _Bands:
    """Retrieves notices by their MinHash values; all compare runs of ``size`` words."""

    def __init__(self, size: int, bands: int) -> None:
        self.size = size
        #: For each band and value, the notices that have it, by their number of shingles.
        self.table: dict[tuple[int, int], dict[int, list[Notice]]] = {}
        self.known = np.zeros((bands, 1 << 20), bool)  # by the first bits, to pass over most values at once

    def add(self, name: str | None, shingles: np.ndarray) -> None:
        notice = Notice(name, frozenset(shingles.tolist()))
        least = minhashes(shingles, len(self.known)).min(1).tolist()
        for band, value in enumerate(least[:1] if len(notice.shingles) <= 4 else least):
            self.table.setdefault((band, value), {}).setdefault(len(notice.shingles), []).append(notice)
            self.known[band, value >> 44] = True

    def find(self, words: np.ndarray, similarity: float) -> Iterator[tuple[str | None, int, int, float]]:
        shingles = run_hashes(words, self.size)
        values = minhashes(shingles, len(self.known))
        seen: set[tuple[int, Notice]] = set()
        for band in range(len(values)):
            for place in np.flatnonzero(self.known[band][values[band] >> np.uint64(44)]).tolist():
                value = int(values[band, place])
                for length, notices in self.table.get((band, value), {}).items():
                    step = max(1, length // 4)
                    width = length + step - 1  # so that one window holds all of the notice
                    for start in range(max(0, -(-(place - width + 1) // step) * step), place + 1, step):
                        # The value retrieves notices only for windows whose least value it is.
                        if values[band, start:start + width].min() < value:
                            continue
                        window = shingles[start:start + width].tolist()
                        for notice in notices:
                            if (start, notice) in seen:
                                continue
                            seen.add((start, notice))
                            share = len(notice.shingles.intersection(window)) / length
                            if share >= similarity - 1e-9:
                                there = [start + i for i, shingle in enumerate(window) if shingle in notice.shingles]
                                yield notice.name, there[0], there[-1] + self.size, share


class NoticeFinder:
    """Finds notices in texts."""

    def __init__(self, notices: list[tuple[str | None, str]], similarity: float, bands: int) -> None:
        self.words, self.similarity = WordHashes(), similarity
        self.bands = {size: _Bands(size, bands) for size in (3, 5)}
        for name, text in notices:
            words = self._words(text)
            if len(words) < 3:
                raise ValueError(f"the notice {text!r} has fewer than three words")
            size = 5 if len(words) >= 10 else 3
            self.bands[size].add(name, np.unique(run_hashes(words, size)))

    def _words(self, text: str) -> np.ndarray:
        return self.words.of(_LICENCE.sub("license", text))

    def find(self, text: str) -> list[tuple[str | None, int, int, float]]:
        """(name, first word, word after the last, containment) of each notice in a text."""
        words = self._words(text)
        found = {one for bands in self.bands.values() for one in bands.find(words, self.similarity)}
        chosen: list[tuple[str | None, int, int, float]] = []
        for one in sorted(found, key=lambda x: (x[3] < 1, x[1] - x[2], -x[3], x[1], x[0] or "")):
            if all(one[2] <= other[1] or other[2] <= one[1] for other in chosen):
                chosen.append(one)
        return sorted(chosen, key=lambda x: x[1])


def find_notices(docs: DataFrame, notices: list[tuple[str | None, str]] = NOTICES, similarity: float = 0.8,
                 bands: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, license, start, end, containment): one row for each notice in a document.

    ``start`` and ``end`` are code-point offsets of the notice in the text, and
    ``containment`` the share of its word shingles that are there.  Documents
    without a notice, null and empty texts give no row; repeated rows give their own.
    """
    bounded_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.float64()]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, similarity, bands)
        for batch in batches:
            source, out = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = finder.find(text or "")
                spans = [m.span() for m in TERM.finditer(text)] if found else []
                for name, first, last, share in found:
                    end = spans[last - 1][1]
                    if name is None:
                        stated = stated_license(text, end)
                        if not stated:
                            continue
                        name, end = stated
                    source.append(row)
                    out.append((name, spans[first][0], end, share))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(source)), *map(pa.array, zip(*out), kinds)],
                    ["id", "license", "start", "end", "containment"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(each, f"id {kind}, license string, start int, end int, containment double")
    return found.withColumnRenamed("id", id_col)


def documents_with_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(read_documents(spark, data_dir))
