"""Licence notices inside documents, found by MinHash over short text windows.

Only DataFrame expressions run here. A text is cut into overlapping windows of
a few word shingles. Notices are cut the same way, at every offset, so that a
window inside a copy of a notice meets an equal one. Windows that share a
minimum with a notice name it as a candidate; the share of the notice's
shingles that stand around the window then decides, together with the words
that tell a licence from others of nearly the same wording. Notices of few
words are also looked for as whole runs, as windows can miss them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5  # words
WINDOW = 4  # shingles in a window; windows overlap by SHINGLE - 1 words
# One hash in a band, 16 bands. A notice of WINDOW shingles or more shares half of a window or more, with a
# notice's window or the text's, and is so missed less than once in a million times.
BANDS = 16
# Shorter notices share less: one of a single shingle would be missed once in a hundred times.
FEW_WORDS = SHINGLE + WINDOW - 2
MOST_NOTICES = 5_000

GNU_NOTICE = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as"
    " published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
# Sentences of standard licence notices, by SPDX identifier; LicenseRef- marks those that SPDX has no identifier for.
NOTICES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        GNU_NOTICE.format(work="program", name="Affero General Public License", version="3"),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "under the Apache 2.0 License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "BSD-2-Clause": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
        " disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
    ],
    "BSD-3-Clause": [
        "used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "BSL-1.0": [
        "under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
        ' accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,'
        " and transmit the Software",
    ],
    "CC0-1.0": [
        "CC0 1.0 Universal",
        "waived all copyright and related or neighboring rights to",
    ],
    # The licences with two and three clauses share it.
    "LicenseRef-BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "EPL-2.0": [
        "Eclipse Public License 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"
        " which is available at",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        GNU_NOTICE.format(work="program", name="General Public License", version="2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        GNU_NOTICE.format(work="program", name="General Public License", version="3"),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1",
        GNU_NOTICE.format(work="library", name="Lesser General Public License", version="2.1"),
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3",
        GNU_NOTICE.format(work="program", name="Lesser General Public License", version="3"),
    ],
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved.",
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}

# The first version that is named after the licence's name.
GNU_TELLING = r"\bgnu {name} general public license (?:(?!version )\S+ ){{0,12}}version {version}\b"
# What must stand in the same place as a licence's notice, as a pattern over lower-case words with single spaces.
TELLING = {
    "AGPL-3.0": GNU_TELLING.format(name="affero", version="3"),
    "BSD-2-Clause": r"\bwith the distribution this software is provided by\b",  # no third clause between
    "BSD-3-Clause": r"\bendorse or promote products\b",
    "EPL-2.0": r"\beclipse public license (?:v ?|version )?2 0\b",
    "GPL-2.0": GNU_TELLING.replace("{name} ", "").format(version="2"),
    "GPL-3.0": GNU_TELLING.replace("{name} ", "").format(version="3"),
    "LGPL-2.1": GNU_TELLING.format(name="lesser", version="2 1"),
    "LGPL-3.0": GNU_TELLING.format(name="lesser", version="3"),
    "MIT": r"\bdeal in the software\b|\bmit license\b",
    "MPL-2.0": r"\bmozilla public license (?:v|version) 2 0\b",
}


def _plain(text: Column) -> Column:
    """A text's words, lower-case letters and digits, with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _words(text: str) -> Column:
    """The hashes of a text's words."""
    return _hashed(F.split(_plain(F.col(text)), " "))


def _minima(df: DataFrame, stride: int) -> DataFrame:
    """``df`` (id, words) as (id, at, minimum): the minima of each window that starts at word ``at``."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)), F.lit(stride))
    window = F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice("words", i + 1, SHINGLE + WINDOW - 1).alias("words")))
    cut = df.select("id", F.inline(window))
    hashes = [
        F.when(F.size("words") >= n + SHINGLE, F.xxhash64(*[F.get("words", F.lit(n + i)) for i in range(SHINGLE)]))
        for n in range(WINDOW)
    ]
    hashed = cut.select("id", "at", *[h.alias(f"h{n}") for n, h in enumerate(hashes)]).where("h0 IS NOT NULL")
    least = [F.least(*[F.when(F.col(f"h{n}").isNotNull(), F.xxhash64(F.lit(band), f"h{n}")) for n in range(WINDOW)]) for band in range(BANDS)]
    return hashed.select("id", "at", F.explode(F.array(*least)).alias("minimum"))


def _shingles(words: Column) -> Column:
    """The distinct shingles of an array of words, hashed; empty if it is shorter than one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
    return F.when(F.size(words) >= SHINGLE, F.array_distinct(hashes)).otherwise(F.array().cast("array<bigint>"))


def _declared(text: Column) -> Column:
    """The licences that a text's SPDX-License-Identifier lines name, without exceptions and "or later"."""
    tag, name = "SPDX-License-Identifier:", r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
    lines = F.regexp_extract_all(text, F.lit(rf"{tag}[ \t]*({name}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{name})*)"), F.lit(1))
    licences = F.flatten(F.transform(lines, lambda line: F.split(F.regexp_replace(line, r"\s+WITH\s+[^\s()]+|[()]", ""), r"\s+(?:AND|OR)\s+")))
    plain = F.transform(licences, lambda name: F.regexp_replace(name, r"(?:-only|-or-later|\+)?\.*$", ""))
    return F.when(F.contains(text, F.lit(tag)), plain).otherwise(F.array().cast("array<string>"))


def _whole_runs(texts: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """(id, license, share) for notices (license, text) all of whose words stand in a text in a row, and for declared licences."""
    spaced = lambda text: F.concat(F.lit(" "), _plain(text), F.lit(" "))
    runs = F.array(*[F.struct(F.lit(name).alias("license"), spaced(F.lit(notice)).alias("words")) for name, notice in notices])
    plain = texts.select("id", spaced(F.col("text")).alias("plain"), _declared(F.col("text")).alias("declared"))
    stated = F.transform(F.filter(runs, lambda run: F.contains(F.col("plain"), run.words)), lambda run: run.license)
    named = F.concat(stated, "declared") if notices else F.col("declared")
    return plain.select("id", F.explode(named).alias("license"), F.lit(1.0).alias("share"))


def find_notices(
    docs: DataFrame,
    notices: dict[str, list[str]] = NOTICES,
    doc_id: str = "doc_id",
    text: str = "text",
    least_share: float = 0.8,
    telling: dict[str, str] = TELLING,
) -> DataFrame:
    """(doc_id, license, share): licences whose notices stand in a document, with the best notice's share of shingles found.

    Case and punctuation don't count. A notice counts from ``least_share`` of
    its shingles on, all around one place, if the licence's pattern in
    ``telling``, where it has one, is found there too. Documents without a notice, NULL
    texts among them, have no row; rows with equal ids count as one document.
    Notices of under five words count only as a whole. Licences that a text names
    in an SPDX-License-Identifier line count too. Notices go to every task; more
    than ``MOST_NOTICES`` are looked for in groups, one after another.
    """
    rows = [(n, name, notice, telling.get(name, "")) for n, (name, notice) in enumerate((k, t) for k, texts in notices.items() for t in texts)]
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    short = [(name, notice) for _, name, notice, _ in rows if 0 < len(re.findall(r"[^\W_]+", notice)) <= FEW_WORDS]
    found = _whole_runs(texts, short)
    for first in range(0, len(rows), MOST_NOTICES):
        found = found.union(_similar_runs(texts, rows[first : first + MOST_NOTICES], least_share))
    return found.groupBy(F.col("id").alias(doc_id), "license").agg(F.max("share").alias("share"))


def _similar_runs(texts: DataFrame, notices: list[tuple[int, str, str, str]], least_share: float) -> DataFrame:
    """(id, license, share) for notices (id, license, text, telling pattern) most of whose shingles stand around one place."""
    spark = texts.sparkSession
    known = spark.createDataFrame(notices, "id int, license string, text string, telling string").withColumn("words", _words("text"))
    known = known.where(F.size("words") >= SHINGLE).withColumn("shingles", _shingles(F.col("words")))
    looked_for = _minima(known.select("id", "words"), 1).select(F.col("id").alias("notice"), "minimum").distinct()

    met = _minima(texts.select("id", _words("text").alias("words")), WINDOW).join(F.broadcast(looked_for), "minimum")
    places = met.join(F.broadcast(known.select(F.col("id").alias("notice"), "license", "shingles", "telling")), "notice")
    places = places.groupBy(F.col("id").alias("met_id")).agg(F.collect_set(F.struct("license", "at", "shingles", "telling")).alias("places"))

    def around(words: str, place: Column) -> Column:
        size = F.size(place.shingles) + SHINGLE
        return F.slice(words, F.greatest(place.at - size, F.lit(1)), 3 * size)

    def compared(place: Column) -> Column:
        share = F.size(F.array_intersect(place.shingles, _shingles(around("words", place)))) / F.size(place.shingles)
        near = F.array_join(around("plain", place), " ")
        return F.struct(place.license.alias("license"), share.alias("share"), place.telling.alias("telling"), near.alias("near"))

    checked = texts.join(places, F.col("id").eqNullSafe(F.col("met_id"))).withColumn("plain", F.split(_plain(F.col("text")), " "))
    checked = checked.withColumn("words", _hashed(F.col("plain")))
    found = checked.select("id", F.inline(F.transform("places", compared)))
    return found.where((F.col("share") >= least_share) & F.regexp_like("near", F.col("telling"))).select("id", "license", "share")
