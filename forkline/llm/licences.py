"""Licence scan: canonical digests of entire texts, joined with the digests of known licences.

A text and a known licence match if they are equal once case, punctuation, copyright lines and
equivalent spellings are out of the way. Whole documents are looked up, and so is each of their
lines, since a notice such as "Released under the MIT License." is a text of one line.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import read_table

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE
AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Short licence texts and usual one-line notices, by SPDX identifier. Copyright lines are left out.
KNOWN = {
    "MIT": ("MIT License\n" + _MIT_GRANT, _MIT_GRANT, "Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "ISC": ("ISC License\n" + _ISC_GRANT, _ISC_GRANT, "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "GPL-2.0-only": ("This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"),
    "GPL-3.0-only": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "SPDX-License-Identifier: CC-BY-4.0"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "SPDX-License-Identifier: CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "AGPL-3.0-only": ("This work is licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only"),
    "LGPL-2.1-only": ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only"),
    "LGPL-3.0-only": ("This work is licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only"),
    "MPL-2.0": ("Licensed under the Mozilla Public License, Version 2.0.", "SPDX-License-Identifier: MPL-2.0"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"),
    "CC0-1.0": ("Released under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"),
}

#: A line that starts with a copyright sign or word and names a year or a reservation of rights, or is such a reservation.
COPYRIGHT_LINE = r"(?i)^[^\p{L}\p{N}©\n]*(?:(?:copyright\b|\(c\)|©)[^\n]*(?:[12][0-9]{3}|all rights reserved)[^\n]*|all rights reserved[^\p{L}\p{N}\n]*)$"
#: Spellings that count as one, after lower-casing.
SPELLINGS = (("licence", "license"), ("licenced", "licensed"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"), ("non-infringement", "noninfringement"), ("&", " and "), ("https:", "http:"))


def canonical(line: Column) -> Column:
    """A line as it is compared: words of letters and digits, one space apart; nothing for a copyright line."""
    line = F.when(line.rlike(COPYRIGHT_LINE), "").otherwise(F.lower(line))
    for spelling, usual in SPELLINGS:
        line = F.replace(line, F.lit(spelling), F.lit(usual))
    return F.btrim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))


def canonical_lines(text: Column) -> Column:
    """The canonical lines that hold a word. Joined by spaces, they are the canonical form of the text."""
    return F.filter(F.transform(F.split(text, "\n"), canonical), lambda line: line != "")


#: What people leave out of a licence or fill in: its title, what follows the terms, the numbers of its items, the year in its sample notice.
USUAL_CHANGES = ((r"\A\s*\S[^\n]*\n", ""), (r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1"), (r"(?m)^\s*[0-9]+\.\s", ""), (r"[\[{<](?:yyyy|year)[\]}>]", "2000"))


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of the package's licence texts, with and without each usual change. Files are named by SPDX identifier; what follows a _ tells wordings apart."""
    found = set()
    for file in files("forkline.llm").joinpath("licence_texts").iterdir():
        for made in product((False, True), repeat=len(USUAL_CHANGES)):
            text = file.read_text(encoding="utf-8")
            for (old, new), change in zip(USUAL_CHANGES, made, strict=True):
                text = re.sub(old, new, text) if change else text
            found.add((file.name.removesuffix(".txt").split("_")[0], text))
    return sorted(found)


def known_digests(spark: SparkSession, known: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(licence, size, digest) of the given texts, or else of KNOWN and the package's full texts; one licence per digest."""
    given = [(name, text) for name, texts in (KNOWN if known is None else known).items() for text in texts]
    texts = spark.createDataFrame(given + (full_texts() if known is None else []), "licence string, text string")
    text = F.array_join(canonical_lines(F.col("text")), " ")
    return texts.groupBy(F.length(text).alias("size"), F.sha2(text, 256).alias("digest")).agg(F.min("licence").alias("licence"))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per doc_id: `text_licence` if the whole text is a licence, `notices` with the licences that its lines name.

    Null and empty texts match nothing. The known digests are few, one for each text given to
    known_digests, and go to all tasks. Texts longer than any known licence are not digested.
    """
    longest = known.agg(F.max("size")).first()[0] or 0
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    texts = lines.select("doc_id", F.posexplode(F.concat(F.array(F.array_join("lines", " ")), F.col("lines"))).alias("place", "text"))
    texts = texts.where(F.length("text").between(1, longest)).select("doc_id", (F.col("place") == 0).alias("whole"), F.sha2("text", 256).alias("digest"))
    found = texts.join(F.broadcast(known), "digest").select("doc_id", "whole", "licence")
    none = docs.select("doc_id", F.lit(None).cast("boolean").alias("whole"), F.lit(None).cast("string").alias("licence"))
    return none.unionByName(found).groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences found in every document."""
    return scan(read_table(spark, folder, "documents"), known_digests(spark))
