"""License notices in text, found by an exact set-similarity join with notice templates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.session import materialize

# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license by themselves, wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices: a license, what must stand in a notice besides most of the words, and the words. The short ones are the
# usual statements, the long ones the licenses' own headers and grants. What must stand there tells apart licenses
# whose texts differ in a word or two; a part is a pattern over lower-case words with single blanks between them.
BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice "
    "this list of conditions and the following disclaimer in the documentation and or other materials provided with "
    "the distribution")
LATER = "as published by the free software foundation either version {} of the license or at your option any later version"
ONLY = "redistribute it and or modify it under the terms of the {} license version {} as published by the free software foundation"
TEMPLATES = [
    ("apache-2", ["apache license", "2"], "licensed under the apache license version 2.0"),
    ("apache-2", ["apache license", "version 2"],
     "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the "
     "license you may obtain a copy of the license at"),
    ("bsd-2", ["2 clause", "bsd"], "redistributed under the terms of the 2 clause bsd license"),
    ("bsd-2", ["with the distribution this software is provided"], BSD_CONDITIONS),
    ("bsd-3", ["3 clause", "bsd"], "redistributed under the terms of the 3 clause bsd license"),
    ("bsd-3", ["neither the names? of"],
     BSD_CONDITIONS + " neither the name of the copyright holder nor the names of its contributors may be used to endorse "
     "or promote products derived from this software without specific prior written permission"),
    ("cc-by", ["attribution (?!non|share|no )[^ ]+", "4"],
     "licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-nc", ["noncommercial", "4"],
     "licensed under a creative commons attribution noncommercial 4.0 international license"),
    ("cc-by-sa", ["sharealike", "4"],
     "licensed under a creative commons attribution sharealike 4.0 international license"),
    ("cc0", ["cc0"], "dedicated to the public domain under the cc0 1.0 universal waiver"),
    ("cc0", ["cc0"], "to the extent possible under law the person who associated cc0 with this work has waived all "
                     "copyright and related or neighboring rights to this work"),
    ("gpl-2", ["gnu general", "2"], "licensed under the gnu general public license version 2"),
    ("gpl-2", ["gnu general", "version 2"], "under the terms of the gnu general public license " + LATER.format(2)),
    ("gpl-2", ["gnu general", "version 2"], ONLY.format("gnu general public", 2)),
    ("gpl-3", ["gnu general", "3"], "licensed under the gnu general public license version 3"),
    ("gpl-3", ["gnu general", "version 3"], "under the terms of the gnu general public license " + LATER.format(3)),
    ("gpl-3", ["gnu general", "version 3"], ONLY.format("gnu general public", 3)),
    ("isc", ["isc license"], "distributed under the terms of the isc license"),
    ("isc", ["with or without fee is hereby granted"],
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl-3", ["gnu lesser", "3"], "licensed under the gnu lesser general public license version 3"),
    ("lgpl-3", ["gnu lesser", "version 3"],
     "under the terms of the gnu lesser general public license " + LATER.format(3)),
    ("lgpl-3", ["gnu lesser", "version 3"], ONLY.format("gnu lesser general public", 3)),
    ("mit", ["hereby granted", "copy of this software"],
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", ["hereby granted", "sublicense"],
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation the rights "
     "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to "
     "whom the software is furnished to do so subject to the following conditions"),
    ("mit", ["mit license"], "released under the terms of the mit license"),
    ("mpl-2", ["mozilla public", "2"], "subject to the terms of the mozilla public license version 2.0"),
    ("mpl-2", ["mozilla public", "2"],
     "this source code form is subject to the terms of the mozilla public license v 2.0 if a copy of the mpl was not "
     "distributed with this file you can obtain one at"),
]
# A notice may take up twice the words of its template, and this many at least.
LEAST_REACH = 48


def text_words(text):
    """The lower-case words of a text column, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def phrase_starts(words, phrase: str):
    """The places, counted in words from 0, at which the words of ``phrase`` stand in a row."""
    wanted = phrase.split()

    def start(word, at):
        same = word == wanted[0]
        for k, other in enumerate(wanted[1:], 1):
            same = same & F.coalesce(F.get(words, at + k) == other, F.lit(False))
        return F.when(same, at)

    return F.array_compact(F.transform(words, start))


def _labelled(starts, label: str):
    return F.transform(starts, lambda at: F.struct(at.alias("start"), F.lit(label).alias("label")))


def _templates(threshold: float) -> list[tuple[str, str, list[str], int, int]]:
    """``license, pattern, words, needed, reach`` of each template: its distinct words, how many of them a notice must
    hold, and the most words that a notice takes up."""
    rows = []
    for label, parts, text in TEMPLATES:
        text = text.replace(".", " ").split()
        words = sorted(set(text))
        needed = min(math.ceil(threshold * len(words) - 1e-9), len(words) - 1)
        pattern = "^" + "".join(rf"(?=(?:.* )?(?:{part})(?: |$))" for part in parts)
        rows.append((label, pattern, words, needed, max(2 * len(text), LEAST_REACH)))
    return rows


def _prefixes(templates: list[tuple], vocabulary: list[str]) -> list[tuple]:
    """A row per template and prefix word, with the template's words in the order of ``vocabulary``, rarest first.

    A notice that holds the needed number of a template's words must hold one of its prefix.
    """
    rows = []
    for label, pattern, words, needed, reach in templates:
        words = sorted(words, key=vocabulary.index)
        rows += [(label, pattern, words, needed, reach, word) for word in words[: len(words) - needed + 1]]
    return rows


def scan_licenses(docs: DataFrame, threshold: float = 0.95) -> DataFrame:
    """The license phrases and notices of every text.

    Returns one row per row of ``docs``: ``doc_id, n_words, phrases`` (an array of ``start, label`` by start, for
    each place of a phrase), ``notices`` (an array of ``label, containment`` for each license with a notice).

    A notice is a run of words, over any line breaks, that holds at least ``threshold`` of a template's distinct
    words, or all but one of a short template's, and the parts that tell its license from others.

    Method: the texts are split once. The words of those that hold enough of any template's words, wherever they stand,
    are written and cut into blocks that overlap by the longest run, so each run lies whole in one. The join
    is on the templates' prefix words only, in the corpus's own order of frequency, so common words produce no
    candidates. The positional filter drops a block that has too few template words from its first common
    word on, and the runs of the rest are compared. The template side is a constant of this module and the
    only side that is broadcast.

    Null and empty texts have no words. Rows without a doc_id and rows that repeat one keep their own notices. No rows
    give no rows.
    """
    spark, templates = docs.sparkSession, _templates(threshold)
    vocabulary, step = sorted({w for row in templates for w in row[2]}), max(row[4] for row in templates)
    strings = lambda values: F.array(*map(F.lit, values))
    rare = strings(phrase.split()[-1 if phrase.split()[-1].isalpha() else 0] for phrase in PHRASES)
    places = F.concat(*[_labelled(phrase_starts("words", phrase), label) for phrase, label in PHRASES.items()])
    none = F.array().cast("array<struct<start:int,label:string>>")
    enough = F.exists(F.array(*[F.struct(strings(row[2]).alias("words"), F.lit(row[3]).alias("needed")) for row in templates]),
                      lambda t: F.size(F.array_intersect(t["words"], F.col("known"))) >= t["needed"])
    scanned = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_words("text").alias("words"))
        .withColumn("known", F.array_intersect(strings(vocabulary), "words"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
                F.when(F.arrays_overlap("words", rare), F.sort_array(places)).otherwise(none).alias("phrases"),
                "known", F.when(enough, F.col("words")).alias("words")), "license_words")

    # One count per word of the templates, whatever the corpus.
    counts = {r["word"]: r["count"] for r in scanned.select(F.explode("known").alias("word")).groupBy("word").count().collect()}
    vocabulary.sort(key=lambda w: (counts.get(w, 0), w))
    prefixes = _prefixes(templates, vocabulary)
    table = spark.createDataFrame(prefixes, "license string, pattern string, template_words array<string>, needed int, "
                                            "reach int, prefix_word string")
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    blocks = scanned.where(F.arrays_overlap("words", strings(sorted({row[-1] for row in prefixes})))) \
        .select("row", F.explode(F.transform(starts, lambda at: F.slice("words", at, 2 * step))).alias("block")) \
        .withColumn("known", F.array_intersect(strings(vocabulary), "block"))
    candidates = blocks.select("row", "block", "known", F.posexplode("known").alias("place", "prefix_word")) \
        .join(F.broadcast(table), "prefix_word") \
        .where((F.size("known") - F.col("place") >= F.col("needed"))
               & (F.size(F.array_intersect("template_words", "known")) >= F.col("needed"))
               & (F.get(F.array_intersect("template_words", "known"), F.lit(0)) == F.col("prefix_word")))

    def held(at):
        run = F.slice("block", at, F.col("reach"))
        common = F.size(F.array_intersect("template_words", run))
        return F.when((common >= F.col("needed")) & F.rlike(F.array_join(run, " "), F.col("pattern")), common)

    own = F.filter(F.sequence(F.lit(1), F.least(F.size("block"), F.lit(step))),
                   lambda at: F.array_contains("template_words", F.get("block", at - 1)))
    notices = candidates.select("row", "license", F.array_max(F.transform(own, held)).alias("common"),
                                F.size("template_words").alias("size")).where("common is not null") \
        .groupBy("row", "license").agg(F.max(F.col("common") / F.col("size")).alias("containment")) \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
            F.col("license").alias("label"), "containment"))).alias("notices"))
    return scanned.select("row", "doc_id", "n_words", "phrases").join(notices, "row", "left").select(
        "doc_id", "n_words", "phrases",
        F.coalesce("notices", F.array().cast("array<struct<label:string,containment:double>>")).alias("notices"))
