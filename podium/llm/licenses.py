"""Licence notices in documents, by word-pair overlap with notice templates.

Lines, sentences and paragraphs are normalised to lower-case words. A template can only match a
passage of about its own length, so each passage meets the few templates whose size bounds admit it,
through an equality join on the count of word pairs; the Dice coefficient over these then decides.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import read_table

#: Usual wordings of licence notices, by SPDX identifier. A wording that licences share names all of
#: them, joined by "|": it stands for the first, unless the document states another of them elsewhere.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause|BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " "))


def word_pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring words of a normalised text."""
    # The one-element array names the words, so that they are split once and not at every use.
    return F.transform(
        F.array(F.split(text, " ")),
        lambda w: F.array_distinct(F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1), lambda a, b: F.concat(a, F.lit(" "), b))),
    )[0]


def passages(paragraph: Column) -> Column:
    """The paragraph, its sentences with line breaks read as spaces, its lines and their sentences."""
    unwrapped = F.regexp_replace(paragraph, r"[ \t]*[\r\n]+[ \t]*", " ")
    return F.array_distinct(
        F.concat(
            F.array(paragraph),
            F.split(unwrapped, r"(?<=[.!?])[ \t]+"),
            F.split(unwrapped, r"(?<=[.!?;:])[ \t]+"),
            F.split(paragraph, r"[\r\n]+"),
            F.split(paragraph, r"[\r\n]+|(?<=[.!?;:])[ \t]+"),
        )
    )


def telling_words(template: str, least: float) -> list[str]:
    """Long words of a template of which every match holds at least one.

    A match shares ``least / (2 - least)`` of the template's word pairs or more. Words are taken,
    longest first, until the pairs that hold none of them are too few for that.
    """
    words = re.findall(r"[^\W_]+", template.lower())
    pairs = set(zip(words, words[1:]))
    taken: list[str] = []
    for word in sorted(set(words), key=lambda w: (len(w), w), reverse=True):
        if sum(not {*pair} & {*taken} for pair in pairs) < len(pairs) * least / (2 - least) - 1e-9:
            break
        taken.append(word)
    return taken


def _best_notices(found: DataFrame) -> DataFrame:
    """The best notice of each document and licence."""
    best = F.struct(-F.col("dice"), "notice")
    return found.groupBy("id", "license").agg(F.max("dice").alias("dice"), F.min_by("notice", best).alias("notice"))


def license_notices(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    least: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the licences that documents state.

    Returns one row per document and licence with a passage whose Dice coefficient with one of the
    licence's templates is ``least`` or more: (``id_col``, ``license``, ``dice``, ``notice``), the
    notice being the best such passage. A passage belongs to the template it is nearest to (ties: the
    first licence by name), and a part of a passage that fits as well or better does not count, so
    neighbouring versions of a licence are not both reported. A document with
    the full texts of both BSD licences is reported as BSD-3-Clause only. Null and
    empty texts, and passages of one word, hold no notice; rows that repeat an id are treated as one
    document; other columns are ignored.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(templates or TEMPLATES, "license string, template string").withColumn("t", word_pairs(normalised(F.col("template"))))
    # Dice = 2 |A and B| / (|A| + |B|) reaches the threshold only for |A| within these factors of |B|.
    sizes = F.sequence(F.ceil(F.size("t") * F.lit(least / (2 - least)) - 1e-9), F.floor(F.size("t") * F.lit((2 - least) / least) + 1e-9))
    table = table.select("license", "t", F.explode(F.transform(sizes, lambda n: n.cast("int"))).alias("n"))

    marks = "(?<![a-z0-9])(?:" + "|".join(sorted({w for _, t in templates or TEMPLATES for w in telling_words(t, least)})) + ")(?![a-z0-9])"
    marked = docs.filter(F.lower(F.col(text_col)).rlike(marks)).select(F.col(id_col).alias("id"), F.explode(F.split(F.col(text_col), r"\r?\n[ \t]*\r?\n\s*")).alias("paragraph"))
    parts = marked.filter(F.lower("paragraph").rlike(marks)).select("id", F.xxhash64("paragraph").alias("paragraph"), F.explode(passages(F.col("paragraph"))).alias("notice"))
    units = parts.filter(F.lower("notice").rlike(marks))
    paired = units.select("id", "paragraph", "notice", F.explode(F.array(word_pairs(normalised(F.col("notice"))))).alias("p")).withColumn("n", F.size("p"))
    dice = 2 * F.size(F.array_intersect("p", "t")) / (F.size("p") + F.size("t"))
    found = paired.join(F.broadcast(table), "n").withColumn("dice", dice).filter(F.col("dice") >= least)
    per_passage = found.groupBy("id", "paragraph", "notice").agg(F.max("dice").alias("dice"), F.min_by("license", F.struct(-F.col("dice"), "license")).alias("license"))
    matches = per_passage.withColumn("words", F.concat(F.lit(" "), normalised(F.col("notice")), F.lit(" "))).groupBy("id", "paragraph").agg(F.collect_list(F.struct("license", "dice", "notice", "words")).alias("all"))
    whole = F.filter("all", lambda x: ~F.exists("all", lambda y: (y["dice"] >= x["dice"]) & (F.length(y["words"]) > F.length(x["words"])) & F.contains(y["words"], x["words"])))
    per_license = _best_notices(matches.select("id", F.inline(whole))).groupBy("id").agg(F.collect_list(F.struct("license", "dice", "notice")).alias("all"))
    named = per_license.select("id", F.col("all.license").alias("stated"), F.inline("all"))
    sharing = F.split("license", r"\|")
    one = F.coalesce(F.get(F.array_intersect(F.reverse(sharing), "stated"), F.lit(0)), sharing[0])
    return _best_notices(named.withColumn("license", one)).withColumnRenamed("id", id_col)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the corpus, a row for each document and licence."""
    return license_notices(read_table(spark, tables_dir, "documents"))
