"""Find licence notices in texts by MinHash over windows of words.

Notices are known by their word shingles. Windows as long as a notice slide
over a text, overlapping by three quarters, so one of them covers nearly all
of a notice wherever it stands. A window and a notice that share a band of
minimal hashes are a candidate, which the share of the notice's shingles that
the place really has then confirms. Where several notices fit one place, as
those of two versions of a licence do, the best fit decides.

A window can share a minimal hash with a notice only if it holds that very
shingle, so windows are formed only around such shingles.

Notices shorter than a shingle are looked up whole, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.tables import settle

_GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published by "
    "the Free Software Foundation, either version {version} of the License"
)

# Notices by which texts and programs state their licence.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; " + _GNU.format(name="", version="2"),
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: " + _GNU.format(name="", version="3"),
    ),
    "LGPL-2.1": ("This library is free software; " + _GNU.format(name="Lesser", version="2.1"),),
    "LGPL-3.0": ("This program is free software: " + _GNU.format(name="Lesser", version="3"),),
    "AGPL-3.0": ("This program is free software: " + _GNU.format(name="Affero", version="3"),),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not "
        "use this file except in compliance with the License",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Zlib": (
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    "All-Rights-Reserved": ("All rights reserved.",),
}

# Creative Commons licences have a notice for each set of conditions and version.
_CONDITIONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
for _set in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version, _region in _VERSIONS.items():
        _named = "-".join(map(_CONDITIONS.get, _set.split("-")))
        NOTICES[f"CC-{_set}-{_version}"] = (
            f"Licensed under CC {_set} {_version}.",
            f"This work is licensed under a Creative Commons {_named} {_version} {_region} License",
        )

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

# A band of two minimal hashes agrees with the square of the similarity. A
# window that a notice fills to three quarters shares one of 16 bands with it
# in more than 99.9 % of cases.
BANDS = 16
BAND_ROWS = 2


def shingles(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hashes of a text's shingles of ``width`` words in order; none for fewer words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - width + 1)
        return F.when(
            F.size(words) >= width,
            F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width))),
        ).otherwise(F.array().cast("array<bigint>"))

    return F.get(F.transform(F.array(words), hashed), F.lit(0))


def _minima(hashes: Column) -> list[Column]:
    """One minimal hash for each band row, each under its own order."""
    return [
        F.array_min(F.transform(hashes, lambda x: x.bitwiseXOR(F.xxhash64(F.lit(row)))))
        for row in range(BANDS * BAND_ROWS)
    ]


def _bands(hashes: Column) -> Column:
    minima = _minima(hashes)
    return F.array(*(F.xxhash64(F.lit(b), *minima[b * BAND_ROWS : (b + 1) * BAND_ROWS]) for b in range(BANDS)))


def _notice_texts(spark: SparkSession, notices: dict[str, tuple[str, ...]]) -> DataFrame:
    names = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, own in notices.items()
        for text in own
    ]
    return spark.range(1).select(F.inline(F.array(*names)))


def notice_table(spark: SparkSession, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """``(license, notice, length, bands)``: the notices' shingles and bands."""
    rows = _notice_texts(spark, notices).select("license", F.array_distinct(shingles(F.col("text"))).alias("notice"))
    return rows.select("license", "notice", F.size("notice").alias("length"), _bands(F.col("notice")).alias("bands"))


def _short_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]]) -> DataFrame:
    """``(doc_id, license, containment, start)`` of notices shorter than a shingle."""
    by_width = F.array(*(shingles(F.col("text"), width) for width in range(1, SHINGLE_WORDS + 1)))
    rows = _notice_texts(docs.sparkSession, notices).select("license", by_width.alias("by_width")).collect()
    short: dict[int, list[tuple[str, int]]] = {}
    for row in rows:
        for width, hashes in enumerate(row.by_width[:-1], 1):
            if len(hashes) == 1:
                short.setdefault(width, []).append((row.license, hashes[0]))

    def places(width: int) -> Column:
        def found(hashes: Column) -> Column:
            return F.array(
                *(
                    F.struct(F.lit(name).alias("license"), (F.array_position(hashes, notice) - 1).cast("int").alias("start"))
                    for name, notice in short[width]
                )
            )

        return F.get(F.transform(F.array(shingles(F.col("text"), width)), found), F.lit(0))

    none = F.array().cast("array<struct<license:string,start:int>>")
    every = docs.select("doc_id", F.inline(F.concat(none, *map(places, short))))
    return every.where("start >= 0").select("doc_id", "license", F.lit(1.0).alias("containment"), "start")


def _best_fits(fits: DataFrame, reach: int) -> DataFrame:
    """``fits`` without those that another notice beats at the same place: one
    that covers half of the shorter of both, and has a greater share of its
    shingles there or, if they are equal, is longer. No notice is longer than
    ``reach``, so only fits that begin nearby are compared."""
    rank = lambda fit: F.struct(fit["containment"], fit["length"])
    end = lambda fit: fit["start"] + fit["length"]
    near = Window.partitionBy("doc_id").orderBy("start").rangeBetween(-reach, reach)
    own = F.struct("containment", "length", "start", "license")

    def beats(other: Column) -> Column:
        shared = F.least(end(other), end(F.col("own"))) - F.greatest(other["start"], F.col("own.start"))
        return (
            (other["license"] != F.col("own.license"))
            & (shared * 2 >= F.least(other["length"], F.col("own.length")))
            & (rank(other) > rank(F.col("own")))
        )

    return fits.withColumn("own", own).withColumn("near", F.collect_set("own").over(near)).where(~F.exists("near", beats))


def find_licenses(
    docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """``(doc_id, license, containment, first_word)``: licences that documents state.

    One row for each document and licence of which at least one notice has
    ``containment`` of its shingles in one place and fits there better than any
    other; ``first_word`` is about where the first such place begins. Documents without a notice, null and empty
    texts give no row. Repeated rows of a document count once. Notices of
    fewer than ``SHINGLE_WORDS`` words must stand there word for word.
    """
    spark = docs.sparkSession
    known = settle(notice_table(spark, notices).where("length > 0"), "licence-notices")
    # bounded by the notices: a few minimal shingles for each of them
    hashes = F.xxhash64(F.col("order"))
    orders = spark.range(BANDS * BAND_ROWS).select(F.col("id").cast("int").alias("order"))
    minimal = known.join(F.broadcast(orders)).select(
        F.array_min(F.transform("notice", lambda x: x.bitwiseXOR(hashes))).bitwiseXOR(hashes).alias("shingle")
    )
    anchors = [row.shingle for row in minimal.distinct().collect()]
    lengths = sorted(row.length for row in known.select("length").distinct().collect())

    reach = max(lengths, default=1) * 2
    text = F.col("hashes")
    at = F.filter(F.sequence(F.lit(0), F.size(text)), lambda i: F.get(text, i).isin(anchors))

    def surroundings(i: Column) -> Column:
        low = F.greatest(i - reach, F.lit(0))
        return F.struct(i.alias("at"), low.alias("low"), F.slice(text, low + 1, 2 * reach).alias("near"))

    near = (
        docs.select("doc_id", shingles(F.col("text")).alias("hashes"))
        .select("doc_id", F.explode(F.transform(at, surroundings)).alias("place"))
        .select("doc_id", "place.*")
    )
    step = F.greatest(F.lit(1), F.floor(F.col("length") / 4)).cast("int")
    first = F.greatest(F.lit(0), F.ceil((F.col("at") - F.col("length") + 1) / F.col("step"))).cast("int")
    windows = (
        near.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
        .withColumn("step", step)
        .withColumn("start", F.explode(F.sequence(first * F.col("step"), F.col("at"), F.col("step"))))
        .dropDuplicates(["doc_id", "length", "start"])
        .withColumn("window", F.slice("near", F.col("start") - F.col("low") + 1, F.col("length")))
        .withColumn("before", F.greatest(F.col("start") - F.col("step") - F.col("low"), F.lit(0)))
        .withColumn("around", F.slice("near", F.col("before") + 1, F.col("length") + 2 * F.col("step")))
        .select("doc_id", "length", "start", "around", F.explode(_bands(F.col("window"))).alias("band"))
    )
    bands = known.select("license", "notice", "length", F.explode("bands").alias("band"))
    share = F.size(F.array_intersect("notice", "around")) / F.size("notice")
    fits = (
        windows.join(F.broadcast(bands), ["length", "band"])
        .withColumn("containment", share)
        .where(F.col("containment") >= containment)
        .select("doc_id", "license", "containment", "length", "start")
        .distinct()
    )
    return (
        _best_fits(fits, max(lengths, default=1))
        .select("doc_id", "license", "containment", "start")
        .union(_short_notices(docs, notices))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min("start").alias("first_word"))
    )
