"""License scans: find license notices in documents with MinHash, then verify them.

Texts are compared by their shingles of five words.  Every two neighbouring
shingles of a document form a window, so windows overlap, and so do those of
the templates.  A window has one MinHash for each band: its smallest shingle
hash in an order of its own.  A band brings up the templates that hold the
same value.

Two neighbouring shingles of a template are the same window in a document and
agree in all bands, so a notice that keeps six words in a row is always brought
up.  What the bands bring up is a candidate: the words around it must hold at
least the share ``containment`` of the template's shingles.

A template of at most five words has no two shingles.  It is looked up as a
whole among the document's runs of as many words, and none is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import read_table

SHINGLE, BANDS = 5, 8

# License notices as publishers word them, each as short as it can be without naming another license.
NOTICES = {
    "all-rights-reserved": "All rights reserved",
    "Apache-2.0": "Apache License, Version 2.0",
    "Apache-2.0-name": "Apache License 2.0",
    "Apache-2.0-header": "you may not use this file except in compliance with the License. You may obtain a copy of the "
                         "License at http://www.apache.org/licenses/LICENSE-2.0",
    "Apache-2.0-SPDX": "SPDX-License-Identifier: Apache-2.0",
    "MIT": "under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MIT-SPDX": "SPDX-License-Identifier: MIT",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0-name": "GNU General Public License v3",
    "GPL-3.0-SPDX": "SPDX-License-Identifier: GPL-3.0",
    "GPL-2.0-name": "GNU General Public License v2",
    "GPL-2.0-SPDX": "SPDX-License-Identifier: GPL-2.0",
    "GPL-notice": "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL": "GNU Lesser General Public License",
    "AGPL": "GNU Affero General Public License",
    "BSD": "under the BSD License",
    "BSD-2-Clause": "BSD 2-Clause",
    "BSD-3-Clause": "BSD 3-Clause",
    "BSD-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                          "provided that the following conditions are met",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-4.0-name": "CC BY 4.0",
    "CC0-1.0": "CC0 1.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MPL-2.0-name": "Mozilla Public License 2.0",
    "MPL-2.0-SPDX": "SPDX-License-Identifier: MPL-2.0",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` bound to a variable; else each element of a lambda would compute it anew."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return F.filter(F.split(F.lower(text), r"[\x00-/:-`{-\x7F]+"), lambda w: w != "")


def shingle_hashes(text: Column) -> Column:
    """A hash of each run of SHINGLE words; NULL if there are fewer."""
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
        return F.when(F.size(words) >= SHINGLE, F.transform(starts, lambda i: F.xxhash64(
            *(F.get(words, i + k) for k in range(SHINGLE)))))

    return computed_once(words_of(text), hashes)


def phrase_places(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` and ``start`` of each place that holds a template of at most SHINGLE words."""
    words = F.col("words")
    # The hash skips the NULLs behind the last word.
    phrases = (templates.select("license", words_of(F.col("text")).alias("words"))
               .where(F.size(words).between(1, SHINGLE))
               .select("license", F.size(words).alias("length"),
                       F.xxhash64(*(F.get(words, F.lit(k)) for k in range(SHINGLE))).alias("run")))
    lengths = sorted(r.length for r in phrases.select("length").distinct().collect())  # SHINGLE numbers at most
    runs = computed_once(words_of(F.col("text")), lambda own: F.transform(own, lambda _, i: F.array(
        *(F.xxhash64(*(F.get(own, i + k) for k in range(n))) for n in lengths or [SHINGLE]))))
    return (docs.select("doc_id", F.posexplode(runs).alias("start", "runs")).select("doc_id", "start", F.explode("runs").alias("run"))
            .join(phrases, "run").select("doc_id", "license", "start"))


def windows_of(shingled: DataFrame, *keep: str) -> DataFrame:
    """A row per band and window of two neighbouring shingles: its ``place`` and ``min_hash``, and the ``keep`` columns."""
    def neighbours(shingles: Column) -> Column:
        n = F.size(shingles)
        # The first and the last shingle also form a window alone.
        return F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.struct(
            i.alias("place"), F.get(shingles, F.greatest(i - 2, F.lit(0))).alias("first"),
            F.get(shingles, F.least(i - 1, n - 1)).alias("second")))

    pairs = computed_once(F.col("shingles"), neighbours)
    windows = shingled.select(*keep, F.explode(pairs).alias("w")).select(*keep, "w.place", "w.first", "w.second")
    bands = F.array(*(F.least(F.xxhash64(F.lit(b), "first"), F.xxhash64(F.lit(b), "second")) for b in range(BANDS)))
    return windows.select(*keep, "place", F.explode(bands).alias("min_hash"))


def license_passages(docs: DataFrame, templates: DataFrame, containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``n_places`` and ``containment`` for each notice found in a text.

    ``docs`` has ``doc_id`` and ``text``, ``templates`` has ``license`` and
    ``text``; other columns are ignored.  ``containment`` is the best share of the
    template's distinct shingles within a stretch of the document that is a
    fifth longer than the template, and ``n_places`` counts the places where it
    suffices.  A template of at most five words has to be there in full.  NULL texts
    and templates without words match nothing.  Rows with the same ``doc_id`` count as one document, also without one.
    """
    def shingled(rows: DataFrame, *keep: str) -> DataFrame:
        return rows.select(*keep, shingle_hashes(F.col("text")).alias("shingles"))

    docs = docs.select("doc_id", "text")
    known = shingled(templates, "license").where(F.size("shingles") > 1).withColumn("template", F.array_distinct("shingles"))
    bands = windows_of(known, "license").select("min_hash", "license", F.col("place").alias("template_place"))
    # Spark broadcasts the templates as long as they are small, and shuffles by MinHash beyond that.
    found = windows_of(shingled(docs, "doc_id"), "doc_id").join(bands, "min_hash")
    starts = (found.select("doc_id", "license", (F.col("place") - F.col("template_place")).alias("start")).distinct()
              .join(known.select("license", F.size("shingles").alias("length")), "license")
              .groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_list(F.struct("license", "start", "length")).alias("places")))

    # Only now are whole texts needed, and only those with a candidate.
    texts = docs.join(starts, F.col("doc_id").eqNullSafe(F.col("found_in"))).select("doc_id", "text", "places")
    stretches = computed_once(F.col("shingles"), lambda shingles: F.transform("places", lambda p: F.struct(
        p["license"].alias("license"), p["start"].alias("start"),
        F.slice(shingles, F.greatest(F.lit(1), p["start"] + 1 - F.floor(p["length"] * 0.1).cast("int")),
                F.ceil(p["length"] * 1.2).cast("int")).alias("stretch"))))
    verified = (shingled(texts, "doc_id", "places").select("doc_id", F.explode(stretches).alias("p"))
                .select("doc_id", "p.*").join(known.select("license", "template"), "license")
                .withColumn("containment", F.size(F.array_intersect("template", "stretch")) / F.size("template")))
    whole = phrase_places(docs, templates).withColumn("containment", F.lit(1.0))
    places = verified.where(F.col("containment") >= containment).select(*whole.columns).unionAll(whole)
    return (places.groupBy("doc_id", "license")
            .agg(F.count_distinct("start").alias("n_places"), F.max("containment").alias("containment")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in all documents."""
    notices = F.create_map(*(F.lit(part) for notice in NOTICES.items() for part in notice))
    templates = spark.range(1).select(F.explode(notices).alias("license", "text"))
    return license_passages(read_table(spark, tables_dir, "documents"), templates)
