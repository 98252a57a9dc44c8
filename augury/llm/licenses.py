"""Recognising licence texts by canonical digests.

Texts are brought into one form, in which case, punctuation, line breaks,
copyright lines and equivalent spellings don't matter, and their digests are
joined with those of known licences.  The whole document is looked up, and
each of its lines as a text of its own, as many documents carry a licence
notice in one line.  Only column functions are used.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines that differ from copy to copy of a licence.  A line of a licence's own wording can start with "copyright" too.
COPYRIGHT_LINE = (
    r"^\W*(?:(?:portions )?copyright\b\W*+(?!$|(?:notices?|holders?|owners?|licen[cs]es?|laws?|and|or|in|on|to|is|are|the (?:software|library|program)|statements?|ownership|patent|like|those|also"
    r"|interests?|rights?|treaty|disclaimers?|permission|resulting|doctrines?|status|as|for|by you|conditions?|if|line|of|does|that)\b).*"
    r"|©.*|\(c\)\s*(?:copyright\b.*|[12]\d{3}\b.*)|all rights reserved\W*)$"
)
# Spellings that mean the same, as (pattern, canonical form); applied to lower-case words.
SPELLINGS = [
    (r"\blicence", "license"),
    (r"\bsub-license|\bsub license", "sublicense"),
    (r"\bnon-commercial|\bnon commercial", "noncommercial"),
    (r"\bcopyright holder|\bcopyright owner", "copyright holder"),
    (r"\bhttps?://(?:www\.)?", ""),
]

# What differs between copies of a whole licence, as (pattern, canonical form); applied to canonical lines in one string.
VARIANTS = [
    (r"\bsub license", "sublicense"),
    (r"\bnon commercial", "noncommercial"),
    (r"\bcopyright owner", "copyright holder"),
    (
        r"^(?:the )?(?:mit|isc|zlib|(?:(?:new|revised|modified|simplified) )?bsd(?: [23] clause)?|[23] clause bsd)"
        r"(?: (?:new|revised|modified|simplified))?(?: or revised)? license(?: (?:mit|isc|zlib|bsd))?"
        r" (?=permission |redistribution and use |this software )",
        "",
    ),
    (r"\b[0-9a-z] (?=redistributions (?:of source|in binary)|neither the name|the names? of )", ""),
    (r"\bneither the names? of .{1,200}? nor the names? of (?:its|their|any|other|the)? ?contributors", "neither name nor contributors"),
    (r"\bprovided by .{1,200}? as is\b", "provided as is"),
    (r"\bin no event shall .{1,200}? be liable", "in no event shall anyone be liable"),
    (r"\b(?:51 franklin st|59 temple pl|675 mass ave)[a-z0-9 ]{1,60}? usa\b ?", ""),
    (r"\bgnu org philosophy why", "gnu org licenses why"),
]
# Licences are found with and without this line and the appendix that follows it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Known licences and notices: (name, text).  Long texts are in the folder license_texts, one file per name.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
    ("BSD-2-Clause", BSD_2 + BSD_END),
    ("BSD-3-Clause", BSD_2 + BSD_3 + BSD_END),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def long_licenses() -> list[tuple[str, str]]:
    """(name, text) of the licences in license_texts, with and without their appendices."""
    out = []
    for file in files("augury.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        out += [(name, text), (name, terms + end), (name, terms)] if end else [(name, text)]
    return out


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licences: (license, text)."""
    return spark.createDataFrame(KNOWN + long_licenses(), "license string, text string")


def canonical_line(line: Column) -> Column:
    """The canonical form of one line; empty for a copyright line."""
    out = F.regexp_replace(F.lower(line), COPYRIGHT_LINE, "")
    for pattern, form in SPELLINGS:
        out = F.regexp_replace(out, pattern, form)
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def canonical_whole(lines: Column) -> Column:
    """Canonical lines as one string, in which line breaks and names of holders don't matter."""
    joined = F.array_join(lines, " ")
    out = joined
    for pattern, form in VARIANTS:
        out = F.regexp_replace(out, pattern, form)
    # Every whole licence speaks of warranties, so other texts are spared the search.
    return F.when(F.contains(joined, F.lit("warrant")), out).otherwise(joined)


def _with_digests(df: DataFrame, text: str) -> DataFrame:
    """Add ``__lines``, the canonical lines, and ``__whole``, the digest of the whole canonical text (null if empty)."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n"), canonical_line)
    df = df.withColumn("__lines", F.filter(lines, lambda x: x != ""))
    return df.withColumn("__whole", F.when(F.size("__lines") > 0, F.sha2(canonical_whole(F.col("__lines")), 256)))


def find_licenses(
    docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Look up whole texts and their lines among ``known`` licences (license, text).

    Returns (doc_id, license, notices) for every input row: the licence that the
    whole text is, or null, and the sorted names of those that single lines state
    in full.  Texts that are null, empty or hold nothing but copyright lines match
    nothing.  Of several names for one text, the first in the alphabet counts.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    names = (
        _with_digests(known.select("license", F.col("text").alias("__text")), "__text")
        .where(F.col("__whole").isNotNull())
        .groupBy(F.col("__whole").alias("digest"))
        .agg(F.min("license").alias("name"))
    )
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("__text"))
    rows = _with_digests(rows, "__text").select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col("__whole").alias("whole"),
        F.array_distinct(F.transform("__lines", lambda x: F.sha2(x, 256))).alias("lines"),
    )
    # One row per digest and document; the join keeps few, so only these are gathered again.
    units = rows.select("row", "doc_id", "whole", F.explode_outer(F.array_union(F.array("whole"), "lines")).alias("digest"))
    found = units.join(names, "digest", "left")
    return (
        found.groupBy("row", "doc_id")
        .agg(
            F.max(F.when(F.col("digest") == F.col("whole"), F.col("name"))).alias("license"),
            F.sort_array(F.collect_set("name")).alias("notices"),
        )
        .select("doc_id", "license", "notices")
    )
