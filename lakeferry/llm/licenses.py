"""Recognise licence texts and notices, whatever their layout and copyright holder.

Texts are reduced to a canonical form before they are hashed: lower case, no
copyright lines, one spelling for equivalent words, and single spaces in place of
punctuation and white space.  A join on the digests then finds known licences.
Whole documents are compared, and each of their lines, as notices are one line long.
File headers are longer and are sought inside the canonical text.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.tables import put, table

#: Licence ids and the names that notices give them.
NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "CC-BY-4.0": ["CC BY 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0"],
}
NOTICES = [
    "Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.",
    "This software is licensed under {}.", "This project is licensed under {}.",
]
GNU = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, {}"
#: Sentences of the usual file headers. They are sought anywhere in a text, as headers wrap over several lines.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("Apache-2.0", 'licenses this file to you under the Apache License, Version 2.0 (the "License")'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0-only", GNU.format("", "version 2")),
    ("GPL-2.0-only", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0-or-later", GNU.format("", "either version 2 of the License, or (at your option) any later version")),
    ("GPL-3.0-only", GNU.format("", "version 3")),
    ("GPL-3.0-or-later", GNU.format("", "either version 3 of the License, or (at your option) any later version")),
    ("LGPL-3.0-only", GNU.format("Lesser ", "version 3")),
    ("LGPL-3.0-or-later", GNU.format("Lesser ", "either version 3 of the License, or (at your option) any later version")),
    ("AGPL-3.0-only", GNU.format("Affero ", "version 3")),
    ("AGPL-3.0-or-later", GNU.format("Affero ", "either version 3 of the License, or (at your option) any later version")),
] + [
    (f"CC-{short}-4.0", f"licensed under {article} Creative Commons {name} 4.0 International License")
    for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial")]
    for article in ("a", "the")
]
#: Whole texts by licence id, each with its title in the first line.
TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda file: file.name)
}
TITLES = ["", "{title}\n", "The {title}\n", "{title} ({id})\n", "The {title} ({id})\n"]
#: Where the licence proper begins or ends, if its text has an introduction or instructions around it.
BEGIN = re.compile(r"(?m)^Creative Commons Attribution\S* 4\.0 International Public License$")
END = re.compile(r"(?m)^ *(APPENDIX: How to apply|How to Apply These Terms|=+\n+Creative Commons is not a party)")
#: Addresses that the Free Software Foundation has had in its licences.
ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "<https://fsf.org/>",
]
#: Equivalent spellings, applied in order to lower-case text.
SPELLINGS = [
    ("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"), ("https:", "http:"),
    ("copyright owner", "copyright holder"),
]
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(copyright\b[^\p{L}\n]*(\(c\)|©|\d|yyyy)|\(c\)\s*\d|©|all rights reserved)[^\n]*$"
#: The holder whose name must not be used for endorsement.
ENDORSER = r"neither the name of .{1,200}? nor the names of"


def canonical(text: Column) -> Column:
    """The form of a text in which licences are compared."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, usual in SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(text, ENDORSER, "neither the name of the copyright holder nor the names of")


def versions(license_id: str, text: str) -> set[str]:
    """The forms in which a licence is handed on: other titles, without what surrounds it, with bullets for numbers, other addresses."""
    title, body = text.lstrip().split("\n", 1)
    starts = [line.format(title=title.strip(), id=license_id) + body for line in TITLES]
    starts += [text[found.start():] for found in BEGIN.finditer(text)]
    forms = {form[:end] for form in starts for end in (len(form), *(found.start() for found in END.finditer(form)))}
    if license_id.startswith("BSD"):
        forms |= {re.sub(r"(?m)^\d\. ", "", form) for form in forms}
    return {form.replace(ADDRESSES[0], address) for form in forms for address in ADDRESSES}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text): whole texts in their usual versions, and one-line notices."""
    rows = [(name, form) for name, text in TEXTS.items() for form in versions(name, text)]
    rows += [(name, notice.format(said)) for name, names in NAMES.items() for said in names for notice in NOTICES]
    return spark.createDataFrame(rows, "license_id string, text string")


def _headers(text: Column) -> Column:
    """Ids of the licences whose file header is in the canonical text."""
    padded = lambda text: F.concat(F.lit(" "), text, F.lit(" "))
    found = [F.when(F.contains(padded(text), padded(canonical(F.lit(header)))), F.lit(name)) for name, header in HEADERS]
    return F.when(F.contains(text, F.lit("license")), F.array_compact(F.array(*found)))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with ``text_digest``, ``license_id`` (the whole text is that licence) and ``notices`` (licences that single lines or file headers name).

    ``known`` holds (license_id, text); of several ids with one canonical text the
    first in alphabetical order counts.  A null text, or one without letters or digits,
    matches nothing.  Rows that share a ``doc_id`` and text get equal results.
    Columns named like the results are replaced.
    """
    digest = lambda text: F.coalesce(F.sha2(canonical(text), 256), F.lit(""))
    known = known.where(canonical(F.col("text")) != "").select(digest(F.col("text")).alias("_digest"), "license_id")
    known = known.groupBy("_digest").agg(F.min("license_id").alias("_known"))
    lines = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_body"), F.explode(F.split("text", "\n")).alias("_line"))
    notices = lines.withColumn("_digest", digest(F.col("_line"))).drop("_line").join(known, "_digest")
    notices = notices.groupBy("_id", "_body").agg(F.sort_array(F.collect_set("_known")).alias("_notices"))
    whole = docs.withColumns({"_canonical": canonical(F.col("text")), "_own": F.xxhash64("text")})
    whole = whole.withColumns({"_digest": F.when(F.col("_canonical") != "", F.sha2("_canonical", 256)), "_headers": _headers(F.col("_canonical"))})
    whole = whole.drop("_canonical").join(known, "_digest", "left")
    found = whole.join(notices, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_body")), "left")
    none = F.array().cast("array<string>")
    named = F.sort_array(F.array_union(F.coalesce("_notices", none), F.coalesce("_headers", none)))
    result = put(found, text_digest=F.col("_digest"), license_id=F.col("_known"), notices=named)
    return result.drop("_digest", "_own", "_known", "_id", "_body", "_notices", "_headers")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the digest of its canonical text, the licence it is, if any, and the licences it names."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, known_licenses(spark)).drop("text")
