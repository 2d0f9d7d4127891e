"""Which licence each file of a source tree falls under.

Statements in files and the texts of licence files are compared with templates by the
cosine of their sparse TF-IDF vectors, built by joining words to the templates' words. A
file that states no licence inherits that of the nearest directory above it that holds a
licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files as package_files
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filterlens.llm.common import hashed, own_name, store

SIMILARITY = 0.6
#: Lines and headers with such words can be licence statements.
STATEMENT = r"(?i)\b(?:un)?licen[sc]|\bcopyright|\bpublic\W+domain|\bpermission\W+is\W+hereby\W+granted|\bredistribution\W+and\W+use\b|\bfree\W+software\b"
#: What a line of a comment begins with.
COMMENT = re.compile(r"\s*(//+|/?\*+/?|#+|--+|;+|%+|)")
#: Names of files that hold for their directory.
LICENCE_FILE = r"(?i)(?:^|/)(?:un)?(?:licen[sc]e|copying|copyright)(?:[.-][^/]*)?$"

#: Licence identifiers and the notices that state them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
]
#: The GNU licences by the name and version that their source headers give.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
GNU_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
GNU_REST = " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
#: What the Affero licence adds to the text of GPL-3.0; without it such files would pass for GPL-3.0.
AFFERO = """GNU AFFERO GENERAL PUBLIC LICENSE. Remote Network Interaction. If you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction)
an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software."""


def known_licences() -> list[tuple[str, str]]:
    """Licence identifiers with notices, source headers and full texts."""
    folder = package_files("filterlens.llm") / "licence_texts"
    texts = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))
    headers = [(licence, form.format(*names)) for licence, names in GNU.items() for form in (GNU_GRANT, GNU_GRANT + GNU_REST)]
    return [*NOTICES, *headers, *texts, ("AGPL-3.0", dict(texts)["GPL-3.0"] + AFFERO)]


def statements(text: str) -> list[str]:
    """The lines, paragraphs and whole comments of a text that can state a licence."""

    def kind(line: str) -> str:
        mark = COMMENT.match(line)[1]
        return mark.strip("/")[:1] or mark[:1]

    found = []
    for mark, run in groupby(text.split("\n"), kind):
        lines = list(run)
        paragraphs = ["\n".join(p) for words, p in groupby(lines, lambda line: re.search(r"\w", line) is not None) if words]
        found += [*lines, *paragraphs, *(["\n".join(lines)] if mark else [])]
    return [t for t in dict.fromkeys(found) if re.search(STATEMENT, t)]


def _words(text):
    return hashed(F.filter(F.split(F.lower(text), r"[^a-z0-9.+-]+|\.(?![0-9])"), lambda w: w != ""))


def matched(texts: DataFrame, templates: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The best template for each ``key`` with its ``text``: ``licence`` and ``score``.

    A word's weight is the logarithm of how few texts and templates hold it. Words that no
    template has weigh as much as the rarest. Of equal scores the first licence by name wins.
    """
    patterns = templates.select("licence", F.xxhash64("licence", "text").alias("template"), F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    terms = texts.select("key", F.array_distinct(_words(F.col("text"))).alias("words"))
    vocabulary = patterns.select("word").distinct()
    found = store(terms.select("key", F.size("words").alias("size"), F.explode("words").alias("word")).join(F.broadcast(vocabulary), "word"), "licence_words")
    total = texts.count() + templates.count()
    counts = found.groupBy("word").count().union(patterns.groupBy("word").count()).groupBy("word").agg(F.sum("count").alias("n"))
    rarest = F.log(F.lit(1.0 + total))
    weights = store(counts.select("word", F.log(1 + F.lit(float(total)) / F.col("n")).alias("weight")), "licence_weights")
    weighed = patterns.join(weights, "word")
    norms = weighed.groupBy("template").agg(F.sum(F.col("weight") ** 2).alias("norm"))
    # Templates are a fixed short list.
    vectors = F.broadcast(weighed.join(norms, "template"))
    lengths = found.join(F.broadcast(weights), "word").groupBy("key").agg((F.sum(F.col("weight") ** 2) + (F.first("size") - F.count("*")) * rarest**2).alias("length"))
    dots = found.join(vectors, "word").groupBy("key", "template", "licence").agg(F.sum(F.col("weight") ** 2).alias("dot"), F.first("norm").alias("norm"))
    scored = dots.join(lengths, "key").select("key", "licence", (F.col("dot") / F.sqrt(F.col("norm") * F.col("length"))).alias("score")).filter(F.col("score") >= similarity)
    best = scored.groupBy("key", "licence").agg(F.max("score").alias("score")).groupBy("key").agg(F.min(F.struct((-F.round("score", 9)).alias("cost"), "licence")).alias("best"))
    return best.select("key", "best.licence", (-F.col("best.cost")).alias("score"))


def scan_licences(files: DataFrame, templates: DataFrame | None = None, path_col: str = "path", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``files`` with the ``licence`` each falls under, its ``score`` and where it was found.

    Every line, paragraph and comment that mentions a licence or copyright is compared with
    the templates (columns ``licence`` and ``text``; by default notices, source headers and
    full texts of common licences), and so is the whole text of a licence file. ``licence_from`` is the file's own path if it states the licence, or the
    directory it is inherited from. Files without either, and rows without a path or text
    that inherit nothing, get nulls. Rows that repeat a path and text are treated alike. A
    taken name gets a trailing underscore.
    """

    @F.pandas_udf("array<string>")
    def stated_in(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(statements)

    spark, path, text = files.sparkSession, F.col(f"`{path_col}`"), F.col(f"`{text_col}`")
    templates = templates if templates is not None else spark.createDataFrame(known_licences(), "licence string, text string")
    is_licence = F.coalesce(path.rlike(LICENCE_FILE), F.lit(False))
    row_key, folder = F.xxhash64(path, text), F.regexp_extract(path, "^(.*)/[^/]*$", 1)
    mentioned = files.filter(text.rlike(STATEMENT)).select(row_key.alias("row_key"), path.alias("path"), F.when(is_licence, folder).alias("folder"), F.explode(F.concat(stated_in(text), F.when(is_licence, F.array(text)).otherwise(F.array().cast("array<string>")))).alias("text"), text.alias("whole"))
    # Licence texts name other licences, so a file's whole text counts before what is in it.
    mentioned = mentioned.withColumn("part", F.when(F.col("text") == F.col("whole"), 0).otherwise(1)).drop("whole")
    mentioned = store(mentioned.withColumn("key", F.xxhash64("text")), "licence_statements")
    known = store(matched(mentioned.select("key", "text").dropDuplicates(["key"]), templates, similarity), "licence_matches")
    best = F.min(F.struct("part", (-F.col("score")).alias("cost"), "licence"))
    stated = mentioned.join(known, "key")
    own = stated.groupBy("row_key").agg(best.alias("own"))
    holders = store(stated.filter("folder is not null").groupBy("folder").agg(best.alias("held")), "licence_folders")

    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    folders = files.filter(path.isNotNull()).select(folder.alias("folder")).distinct()
    climbs = folders.select("folder", F.explode(above).alias("a")).select("folder", "a.*").join(holders.withColumnRenamed("folder", "above"), "above")
    inherited = climbs.groupBy("folder").agg(F.max_by(F.struct("above", "held"), "depth").alias("from_above")).withColumnRenamed("folder", "in_folder")

    names = [own_name(files, n) for n in ("licence", "score", "licence_from")]
    doc = files.select(F.struct(*[F.col(f"`{c}`") for c in files.columns]).alias("doc"), row_key.alias("row_key"), folder.alias("file_folder"))
    joined = doc.join(own, "row_key", "left").join(inherited, F.col("file_folder") == F.col("in_folder"), "left")
    found = F.coalesce("own", "from_above.held")
    where = F.when(F.col("own").isNotNull(), F.col(f"doc.`{path_col}`")).otherwise(F.col("from_above.above"))
    return joined.select(*[F.col(f"doc.`{c}`") for c in files.columns], found["licence"].alias(names[0]), (-found["cost"]).alias(names[1]), where.alias(names[2]))
