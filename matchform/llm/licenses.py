"""Licence notices in documents, found by MinHash bands and verified by their shingles.

Texts and templates are compared by shingles of a few words.  A document's
shingles are cut into overlapping windows about as long as a template; a window
and a template become a candidate pair if one of many minimum hashes agrees.  A
pair counts if the document's window really contains enough of the template's
shingles.

A template longer than half of a window holds at least a quarter of the
shingles of the window that covers it.  With ``BANDS`` bands of one hash, such a
pair agrees in some band with probability 1 - (1 - 0.25) ** 32, over 0.9999.

The minimum hash of a template is the hash of one of its shingles.  So a document
without any such shingle agrees with no template in any band, and its windows
need not be built; this loses nothing and spares most of a corpus the work.

Related licences share most of their words.  If all that a text holds of one
template is also held of another licence's template, and that one has more or is
more complete, the text is a notice of the other licence only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.text import let

BANDS = 32

# Notices by which works declare a licence, and the permission texts that are often copied in full.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity",
    ],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "(defined below) upon the creator and subsequent owner(s)",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
    ],
}
TEMPLATES["Apache-2.0"].append(
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
    "REPRODUCTION, AND DISTRIBUTION"
)

# Names by which a sentence refers to a licence, and how such sentences begin.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MIT": ["the MIT License", "the terms of the MIT License", "an MIT License", "the MIT license"],
    "BSD": ["the BSD License", "a BSD-style license", "the BSD 2-Clause License", "the BSD 3-Clause License", "the 2-Clause BSD License", "the 3-Clause BSD License"],
    "ISC": ["the ISC License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1", "the Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal license"],
    "Unlicense": ["the Unlicense license"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Zlib": ["the zlib license"],
}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under", "Under the terms of"]

# Short and full name, version, what its notices call the work, and the date in the full text's title.
GNU = [
    ("GPL", "General", "1", "program", "February 1989"),
    ("GPL", "General", "2", "program", "June 1991"),
    ("GPL", "General", "3", "program", "29 June 2007"),
    ("LGPL", "Library General", "2", "library", "June 1991"),
    ("LGPL", "Lesser General", "2.1", "library", "February 1999"),
    ("LGPL", "Lesser General", "3", "library", "29 June 2007"),
    ("AGPL", "Affero General", "3", "program", "19 November 2007"),
]
for short, full, version, work, date in GNU:
    number = version if "." in version else f"{version}.0"
    texts = TEMPLATES.setdefault(f"{short}-{number}", [])
    name = f"GNU {full} Public License"
    texts += [
        f"This {kind} is free software; you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
        for kind in dict.fromkeys([work, "program"])
    ]
    texts += [
        f"it under the terms of the {name} version {version} as published by the Free Software Foundation",
        f"{name} Version {version}, {date} Copyright (C)",
        f"This work is licensed under the {name}, version {version}.",
    ]
    NAMES[f"{short}-{number}"] = [
        f"the {name}, version {version}", f"the {name} v{version}", f"the {name} v{number}", f"the {name} {number}",
        f"the GNU {short} v{version}", f"the GNU {short} version {version}", f"the {short} version {version}", f"{short} {number}",
    ]

for version in ("1.0", "2.0"):
    name = f"the Eclipse Public License v{version}"
    NAMES[f"EPL-{version}"] = [name, f"the Eclipse Public License {version}", f"the Eclipse Public License, version {version}", f"EPL {version}"]
    TEMPLATES[f"EPL-{version}"] = [
        f"This program and the accompanying materials are made available under the terms of {name}",
        f"Eclipse Public License - v {version} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ]

CC_TERMS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for terms in ([], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"]):
    short, full = "-".join(["BY", *terms]), "-".join(["Attribution", *[CC_TERMS[t] for t in terms]])
    for version, kind in (("3.0", "Unported"), ("4.0", "International")):
        name = f"Creative Commons {full} {version}"
        NAMES[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"a {name} {kind} License", f"the {name} {kind} License", f"{name}"]
        TEMPLATES.setdefault(f"CC-{short}-{version}", []).append(f"This work is licensed under a {name} {kind} License.")
    TEMPLATES[f"CC-{short}-4.0"].append(
        f"agree to be bound by the terms and conditions of this Creative Commons {full} 4.0 International Public License"
    )

for name, called in NAMES.items():
    TEMPLATES.setdefault(name, []).extend(f"{opening} {x}" for x in called for opening in OPENINGS)


def license_templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``license`` and ``text``."""
    rows = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "license string, text string")


def _shingles(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; words are ASCII letters and digits in lower case."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")

    def hashed(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - size)
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(size)]))
        return F.when(F.size(found) >= size, runs).otherwise(F.array().cast("array<bigint>"))

    return let(words, hashed)


def _minimum_hashes(shingles: Column) -> Column:
    """For each band, the shingle whose hash comes first in that band's order."""

    def first(band: int) -> Column:
        order = F.xxhash64(F.lit(band))
        return F.array_min(F.transform(shingles, lambda s: s.bitwiseXOR(order))).bitwiseXOR(order)

    return F.array(*[first(band) for band in range(BANDS)])


def find_licenses(
    docs: DataFrame, templates: DataFrame, shingle_words: int = 5, min_contained: float = 0.8
) -> DataFrame:
    """Licence templates that documents contain.

    ``templates`` has ``license`` and ``text`` and must be small: its minimum
    hashes become part of the plan.  Templates shorter than a shingle are ignored.
    Returns one row per document and licence found: ``doc_id``, ``license``,
    ``contained`` (the largest share of one template's shingles in one window)
    and ``n_windows`` (overlapping windows that hold it).  Of related licences, only
    those count whose templates hold words that no longer match explains.  Null and empty texts
    have no licence; rows with the same ``doc_id`` are one document.
    """
    known = templates.select("license", _shingles(F.col("text"), shingle_words).alias("wanted"))
    known = known.filter(F.size("wanted") > 0).withColumn("minima", _minimum_hashes(F.col("wanted")))
    gathered = known.select("license", F.array_distinct("wanted").alias("wanted"), "minima").collect()
    # Windows twice as long as the next power of two, starting at every such power.
    spans = sorted({1 << (len(t["wanted"]) - 1).bit_length() for t in gathered})
    marks = F.lit(sorted({m for t in gathered for m in t["minima"]})).cast("array<bigint>")

    def windows(shingles: Column) -> Column:
        def of_span(span: int, marked: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(shingles), F.lit(span))
            cut = F.filter(F.transform(starts, lambda i: F.slice(shingles, i, 2 * span)), lambda w: F.arrays_overlap(w, marked))
            return F.transform(cut, lambda w: F.struct(F.lit(span).alias("span"), w.alias("shingles")))

        empty = F.array().cast("array<struct<span:int,shingles:array<bigint>>>")
        # A document has few of the marks, so its windows are compared with those alone.
        return let(
            F.array_intersect(shingles, marks),
            lambda marked: F.when(F.size(marked) > 0, F.concat(empty, *[of_span(s, marked) for s in spans])).otherwise(empty),
        )

    text = F.coalesce("text", F.lit(""))
    numbered = docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"))
    cut = numbered.select("doc_id", "row", F.explode(let(_shingles(F.col("text"), shingle_words), windows)).alias("window"))
    cut = cut.select("doc_id", "row", "window.*", F.monotonically_increasing_id().alias("place"))
    banded = cut.select("*", F.posexplode(_minimum_hashes(F.col("shingles"))).alias("band", "minimum"))
    template_bands = known.select(
        "license",
        F.array_distinct("wanted").alias("wanted"),
        F.pow(F.lit(2), F.ceil(F.log2(F.size(F.array_distinct("wanted"))))).cast("int").alias("span"),
        F.posexplode("minima").alias("band", "minimum"),
    )
    matches = (
        banded.join(F.broadcast(template_bands), ["span", "band", "minimum"])
        .withColumn("held", F.array_intersect("wanted", "shingles"))
        .withColumn("contained", F.size("held") / F.size("wanted"))
        .filter(F.col("contained") >= min_contained)
        .groupBy("doc_id", "row")
        .agg(F.collect_set(F.struct("license", "place", "contained", "held")).alias("matches"))
    )

    def explained(match: Column) -> Column:
        def explains(other: Column) -> Column:
            more = F.struct(F.size(other["held"]), other["contained"]) > F.struct(F.size(match["held"]), match["contained"])
            within = F.size(F.array_except(match["held"], other["held"])) == 0
            return (other["license"] != match["license"]) & more & within

        return F.exists("matches", explains)

    return (
        matches.select("doc_id", F.explode(F.filter("matches", lambda m: ~explained(m))).alias("match"))
        .groupBy("doc_id", F.col("match.license").alias("license"))
        .agg(F.max("match.contained").alias("contained"), F.count_distinct("match.place").alias("n_windows"))
    )
