"""Known licences in documents, found by a digest of their canonical wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.joins import join_measured
from feedlens.session import materialize

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Licence texts and the notices that stand for a licence, by SPDX identifier.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

{_AS_IS}"""),
    ("0BSD", f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.

{_AS_IS}"""),
    ("BSD-2-Clause", f"""{_BSD_GRANT}

{_BSD_AS_IS}"""),
    ("BSD-3-Clause", f"""{_BSD_GRANT}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.

{_BSD_AS_IS}"""),
    ("MIT", "Released under the MIT License."),
    ("ISC", "Released under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\s+(?:\(c\)|©|[0-9]{4}).*|copyright\b.*[0-9]{4}.*|all rights reserved\W*)$"
LIST_MARK = r"(?m)^[^\p{L}\p{N}\n]*(?:[0-9]{1,2}[.)]|\([0-9a-z]\)|[a-z]\))\s"
# Spellings that mean the same, each with its canonical form; they apply to lower-case words.
SPELLINGS = [
    (r"\blicence", "license"), (r"\bsublicence", "sublicense"), (r"\bsub license", "sublicense"), (r"\bnon infringement\b", "noninfringement"),
    (r"\b(?:version|v) ?(?=[0-9])", "version "), (r"\borganis", "organiz"), (r"\b(?:this|the) (?:work|software|program|file|project) is ", ""),
    (r"^(?:released|distributed|available|published) under\b", "licensed under"), (r"\bcreative commons attribution\b", "cc by"),
]
# Every text in KNOWN and PASSAGES holds one of these stems.
STEMS = "(?i)licen[cs]e|permission|redistribution"
LEAST_PASSAGE = 150  # characters of canonical wording from which a known text is also looked for inside other texts
OPENING = 40
# Licences too long to carry here, from below their title to the end of their terms: name, opening, length and digest of the wording.
PASSAGES = [
    ("Apache-2.0", "terms and conditions for use reproductio", 8742, "f1ad680da632cad1d79bbae7f31fa47426293304704bbb6090c63e684eb17fd1"),
    ("GPL-2.0", "everyone is permitted to copy and distri", 14172, "515804c49698886daeb46363224bf6f0313c394c0d4cc217c64c9019f4234522"),
    ("GPL-3.0", "everyone is permitted to copy and distri", 30758, "6747dc1a06b0351a822e8d94de526b3c8f89c39dd8792b058583a2953ec46d58"),
    ("LGPL-2.1", "everyone is permitted to copy and distri", 23094, "9daf286c24fd509c269185ec81fe2dcb681798aef4442dd5da824fc03497bb7d"),
    ("MPL-2.0", "definitions 1 1 contributor means each i", 13583, "b1747ca211e28e1b46f05e6a3425e388b0d431d0b207a7d19d6a2f20672f9dd2"),
]


def canonical(text: Column) -> Column:
    """The wording alone: lower case, no copyright lines, list marks or punctuation, one spelling, single blanks."""
    text = F.lower(F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), LIST_MARK, ""))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS:
        text = F.regexp_replace(text, spelling, usual)
    return text


def passages_of(known: DataFrame) -> DataFrame:
    """(license, opening, size, digest) of known texts (license, text): how to find their canonical wording inside others."""
    wording = known.select("license", canonical(F.col("text")).alias("wording"))
    return wording.select("license", F.substring("wording", 1, OPENING).alias("opening"), F.length("wording").alias("size"), F.sha2("wording", 256).alias("digest"))


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, license, part, n): licences whose whole wording a document, or a part of it, has.

    A text is looked up as a whole, by paragraph (between empty lines) and by line. Known texts of LEAST_PASSAGE
    characters or more are also found inside longer texts, across paragraphs: wherever a text has the opening of
    one, the passage of its length from there is looked up. ``part`` is the largest unit that matched and
    ``n`` the number of such units. Null and empty texts match nothing. Repeated documents of one id are counted
    together. ``known`` (license, text), a table small enough for the driver, defaults to the texts in this module.
    """
    spark, stems = docs.sparkSession, STEMS if known is None else "."
    entries = passages_of(spark.createDataFrame(KNOWN, "license string, text string") if known is None else known)
    if known is None:
        entries = entries.union(spark.createDataFrame(PASSAGES, entries.schema))
    entries = materialize(entries.where("size > 0").distinct())
    long = entries.where(F.col("size") >= LEAST_PASSAGE).select("opening", "size").distinct().collect()

    pieces = lambda rank, parts: F.transform(parts, lambda p: F.struct(F.lit(rank).alias("rank"), p.alias("piece")))
    text = F.col("text")
    units = F.concat(pieces(0, F.array(text)), pieces(2, F.split(text, r"\n\s*\n")), pieces(3, F.split(text, "\n")))
    chosen = docs.where(text.rlike(stems))
    rows = chosen.select("doc_id", F.inline(units)).where(F.col("piece").rlike(stems)).select("doc_id", "rank", canonical(F.col("piece")).alias("piece"))
    if long:
        wording = chosen.select("doc_id", canonical(text).alias("wording"))
        # The lookahead returns the passage at every place where the opening stands.
        inside = [F.regexp_extract_all("wording", F.lit(f"(?={r.opening})(?=(.{{{r.size}}}))"), F.lit(1)) for r in long]
        inside = [F.when(F.contains("wording", F.lit(r.opening)), found) for r, found in zip(long, inside)]
        found = wording.select("doc_id", F.length("wording").alias("whole"), F.explode(F.flatten(F.array_compact(F.array(*inside)))).alias("piece"))
        rows = rows.union(found.where("length(piece) < whole").select("doc_id", F.lit(1).alias("rank"), "piece"))
    hits = join_measured(rows.select("doc_id", "rank", F.sha2("piece", 256).alias("digest")), entries.select("license", "digest"), "digest")
    found = hits.groupBy("doc_id", "license", "rank").agg(F.count("*").alias("n")).groupBy("doc_id", "license").agg(F.min(F.struct("rank", "n")).alias("m"))
    names = F.array(F.lit("text"), F.lit("passage"), F.lit("paragraph"), F.lit("line"))
    return found.select("doc_id", "license", F.get(names, F.col("m.rank")).alias("part"), "m.n")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in the documents."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
