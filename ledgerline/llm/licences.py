"""Licences of files: stated in the file itself, or inherited from the nearest licence file.

Every sentence of a file that speaks of licensing is compared with template statements by the
cosine of their TF-IDF vectors. So are its paragraphs and comments with the usual source headers,
and the whole file with full licence texts, without comment marks. A licence file (LICENSE, COPYING and the like) speaks for its
directory and all below it, unless a nearer one does. All steps are built-in functions and
joins.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize, work_dir

# Statements by which each licence is usually declared, under its SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Use of this source code is governed by a BSD-style license", "Released under the BSD License",
            "Redistributions of source code must retain the above copyright notice",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "GNU General Public License Version 2, June 1991", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License Version 3, 29 June 2007", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL": ["Licensed under the GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)",
            "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "SPDX-License-Identifier: MPL-2.0"],
    "Public domain": ["This is free and unencumbered software released into the public domain",
                      "Dedicated to the public domain under CC0 1.0"],
}


def _gnu_headers(licence: str, versions: list[str]) -> tuple[list[str], list[str]]:
    """Headers that grant a GNU licence, alone and with the rest, and the rest, which names no version."""
    rest = (f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
            f"the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {licence} for "
            f"more details.")
    copy = (f"You should have received a copy of the GNU {licence} along with this program. If not, see "
            f"<https://www.gnu.org/licenses/>.")
    grants = [f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              f"{licence} as published by the Free Software Foundation, either version {v} of the License, or (at your "
              f"option) any later version." for v in versions]
    return [*grants, *(f"{g} {rest} {copy}" for g in grants)], [rest, copy, f"{rest} {copy}"]


_GPL, _GPL_REST = _gnu_headers("General Public License", ["1", "2", "3"])
_LGPL, _LGPL_REST = _gnu_headers("Lesser General Public License", ["2.1", "3"])
_OLD_LGPL, _OLD_LGPL_REST = _gnu_headers("Library General Public License", ["2"])
_AGPL, _AGPL_REST = _gnu_headers("Affero General Public License", ["3"])
# Usual headers of source files. Those under the empty name go with several licences and state none.
HEADERS = {
    "": [*_GPL_REST, *_LGPL_REST, *_OLD_LGPL_REST, *_AGPL_REST],
    "AGPL-3.0": _AGPL,
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."],
    "GPL-1.0": _GPL[0::3],
    "GPL-2.0": _GPL[1::3],
    "GPL-3.0": _GPL[2::3],
    "LGPL": [*_LGPL, *_OLD_LGPL],
    "MIT": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
# Creative Commons licences say this of their own wording, not of the work.
OF_LICENCE_TEXTS = ("The text of the Creative Commons public licenses is dedicated to the public domain under the CC0 "
                    "Public Domain Dedication.")
SIGNAL = r"(?i)licen[cs]e|copyright|public domain|\bcc0\b|\bcc.by\b"
SENTENCE_END = r"[\r\n]+|(?<=[.!?;])\s+"
COMMENT = r"[ \t]*(?://|/\*|\*|#|;|--|%|<!--)"
COMMENT_MARK = r"(?m)^[ \t]*(?://+|/\*+|\*+/?|#+|;+|--+|%+|<!--+)|(?:\*+/|--+>)[ \t]*$"
BLANK_LINE = r"(?:\r\n?+|\n)[ \t]*[\r\n]\s*"
TERM = r"[a-z]+|[0-9]+(?:[.][0-9]+)*"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([-_.].*)?$"
LEAST_COSINE = 0.75


def full_texts() -> dict[str, list[str]]:
    """The full texts of licences. A file is named after its licence, up to a comma."""
    texts: dict[str, list[str]] = {}
    for file in sorted(package_files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        texts.setdefault(file.name.removesuffix(".txt").split(",")[0], []).append(file.read_text("utf-8"))
    # The AGPL is the GPL but for its name, its date and a few passages.
    texts["AGPL-3.0"] = [t.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
                         .replace("29 June", "19 November") for t in texts["GPL-3.0"]]
    # So do these Creative Commons licences differ mainly in the condition they name.
    for name, condition in (("CC-BY-4.0", ""), ("CC-BY-NC-4.0", "NonCommercial")):
        texts[name] = [t.replace("ShareAlike", condition) for t in texts["CC-BY-SA-4.0"]]
    return texts


def _vectors(pieces: DataFrame, keys: list[str], damped: bool) -> DataFrame:
    """Term counts (keys, term, tf) of the column piece. Damped ones grow with the logarithm, so that
    the common words of a long text don't outweigh all others."""
    terms = F.explode(F.regexp_extract_all(F.lower("piece"), F.lit(TERM), F.lit(0)))
    count = F.count(F.lit(1))
    return pieces.select(*keys, terms.alias("term")).groupBy(*keys, "term").agg(
        (F.log(count) + 1 if damped else count).alias("tf"))


def _resembled(files: DataFrame, pieces: Column, templates: dict[str, list[str]], damped: bool = False) -> DataFrame:
    """(path, licence, cosine) for the template that each of a file's pieces resembles enough."""
    spark = files.sparkSession
    rows = [(name, i, s) for name, some in templates.items() for i, s in enumerate(some)]
    known = _vectors(spark.createDataFrame(rows, "licence string, n int, piece string"), ["licence", "n"], damped)
    rarity = known.groupBy("term").agg((F.log(F.lit(len(rows)) / F.count(F.lit(1))) + 1).alias("idf"))
    norm = F.sqrt(F.sum(F.pow(F.col("tf") * F.col("idf"), 2)))
    lengths = known.join(F.broadcast(rarity), "term").groupBy("licence", "n").agg(norm.alias("length"))
    # The templates are a few dozen texts, so their tables can go to every task.
    weights = known.join(F.broadcast(rarity), "term").join(F.broadcast(lengths), ["licence", "n"]).select(
        "licence", "n", "term", (F.col("tf") * F.col("idf") / F.col("length")).alias("weight"))

    telling = files.where(F.col("text").rlike(SIGNAL)).select(
        "path", F.explode(F.filter(pieces, lambda s: s.rlike(SIGNAL))).alias("piece")).distinct()
    found = _vectors(telling.withColumn("key", F.xxhash64("piece")), ["path", "key"], damped).join(
        F.broadcast(rarity), "term", "left").withColumn("idf", F.coalesce("idf", F.log(F.lit(len(rows) + 1.0)) + 1))
    sized = found.groupBy("path", "key").agg(norm.alias("length"))
    dots = found.join(F.broadcast(weights), "term").groupBy("path", "key", "licence", "n").agg(
        F.sum(F.col("tf") * F.col("idf") * F.col("weight")).alias("dot"))
    # A piece states what it resembles most; another licence's words may be near.
    best = dots.join(sized, ["path", "key"]).groupBy("path", "key").agg(F.max(F.struct(
        (F.col("dot") / F.col("length")).alias("cosine"), "licence")).alias("best"))
    return best.where(F.col("best.cosine") >= LEAST_COSINE).select("path", "best.licence", "best.cosine")


def stated_licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """(path, licence, cosine) for each licence that a file (path, text) states."""
    plain = F.regexp_replace("text", COMMENT_MARK, "")
    # Each line outside comments becomes a form feed, which leaves the comments between them.
    comments = F.split(F.regexp_replace("text", rf"(?m)^(?!{COMMENT}).*$", "\f"), r"\f[\f\r\n]*")
    blocks = F.concat(F.split(plain, BLANK_LINE), F.transform(comments, lambda c: F.regexp_replace(c, COMMENT_MARK, "")))
    return _resembled(files, F.split("text", SENTENCE_END), templates | {"": [OF_LICENCE_TEXTS]}).unionByName(
        _resembled(files, blocks, HEADERS)).unionByName(
        _resembled(files, F.array(plain), full_texts(), damped=True)).where("licence <> ''").groupBy(
        "path", "licence").agg(F.max("cosine").alias("cosine"))


def file_licences(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Returns for each row of `files`: `path_col`, stated (sorted licences that files of this path
    state), inherited (those of the nearest licence file in its directory or above), origin (that
    file's directory, empty for the top) and licences (stated, or else inherited).

    Null paths and texts count as empty; an unlicensed file has empty lists. Rows that repeat a path
    share what any of them states, and so do several licence files in one directory. An empty
    table gives no rows."""
    path = F.coalesce(path_col, F.lit(""))
    own = files.select(path.alias("path"), F.coalesce(text_col, F.lit("")).alias("text"))
    stated = materialize(stated_licences(own).groupBy("path").agg(
        F.sort_array(F.collect_set("licence")).alias("stated")), work_dir(files.sparkSession, "licences"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "").alias("folder")
    speaking = stated.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).select(
        folder, F.explode("stated").alias("licence")).groupBy("folder").agg(
        F.sort_array(F.collect_set("licence")).alias("inherited"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.concat_ws("/", F.slice(steps, 1, i)))
    listed = own.select("path", folder)
    nearest = listed.select("folder").distinct().select(
        F.col("folder").alias("below"), F.explode(F.array_distinct(above)).alias("folder")).join(
        speaking, "folder").groupBy("below").agg(F.max_by(F.struct("folder", "inherited"), F.length("folder")).alias("near"))
    none = F.array().cast("array<string>")
    return listed.join(stated, "path", "left").join(nearest.withColumnRenamed("below", "folder"), "folder", "left").select(
        F.col("path").alias(path_col), F.coalesce("stated", none).alias("stated"),
        F.coalesce("near.inherited", none).alias("inherited"), F.col("near.folder").alias("origin"),
        F.coalesce("stated", "near.inherited", none).alias("licences"))
