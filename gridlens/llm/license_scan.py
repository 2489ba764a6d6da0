"""Licence notices in texts, found with DataFrame functions alone.

Every line, every paragraph and the whole text is a candidate, and so is every
stretch that opens as a template does and has its length: that finds a notice
within a sentence and a licence of several paragraphs above code.  Its normalised
words are compared with licence templates by the Dice coefficient over their
sets of word pairs.  A candidate can only reach the threshold if its set is
about as large as the template's, so most templates are ruled out by size
before any pair is compared.  Texts without any of the words that a match cannot
do without are left out first.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.texts import table

MIN_DICE = 0.8

FREE_SOFTWARE = """This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {license}
    Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. {names} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
    WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Licence and wording of a notice or text.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    *((name, FREE_SOFTWARE.format(kind=kind, license=license, version=version)) for kind in ("program", "library")
      for name, license, version in (
          ("GPL-2.0-or-later", "General", "2"), ("GPL-3.0-or-later", "General", "3"), ("LGPL-2.0-or-later", "Library General", "2"),
          ("LGPL-2.1-or-later", "Lesser General", "2.1"), ("LGPL-3.0-or-later", "Lesser General", "3"),
          ("AGPL-3.0-or-later", "Affero General", "3"))),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", BSD.format(names="")),
    ("BSD-3-Clause", BSD.format(names="""3. Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.""")),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)


def template_words(text: str) -> list[str]:
    return re.sub(r"[^\w]|_", " ", text.lower()).split()


def template_pairs(text: str) -> list[str]:
    """Distinct pairs of neighbouring words, normalised as ``word_pairs`` does."""
    words = template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def needed_words(templates: list[list[str]], min_dice: float) -> list[str]:
    """Words of which a text must hold at least one to match any template.

    A match shares at least d / (2 - d) of the template's pairs.  Words are
    added until fewer pairs than that do without them, for every template.
    """
    left = [(len(pairs) * min_dice / (2 - min_dice), [p.split() for p in pairs]) for pairs in templates]
    chosen: list[str] = []
    while left := [(need, pairs) for need, pairs in left if len(pairs) >= need]:
        share = Counter()
        for _, pairs in left:
            for word in sorted({w for pair in pairs for w in pair if len(w) > 4} or {w for p in pairs for w in p}):
                share[word] += sum(word in pair for pair in pairs) / len(pairs)
        chosen.append(share.most_common(1)[0][0])
        left = [(need, [p for p in pairs if chosen[-1] not in p]) for need, pairs in left]
    return chosen


def word_pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words of an array of words."""
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1),
                                       F.slice(words, F.lit(2), F.size(words) - 1),
                                       lambda a, b: F.concat(a, F.lit(" "), b)))


def _templates(min_dice: float) -> Column:
    """All templates as one constant: name, pairs and the set sizes that can reach the threshold."""
    rows = [(name, template_pairs(text)) for name, text in TEMPLATES]
    return F.array(*[F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, p)).alias("pairs"),
                              F.lit(len(p) * min_dice / (2 - min_dice)).alias("low"),
                              F.lit(len(p) * (2 - min_dice) / min_dice).alias("high")) for name, p in rows])


def opened_stretches(flat: Column) -> Column:
    """Stretches of a text that open with the first three words of a template and have as many words as it has.

    Each comes with the hash of the words from its opening on, which those of one place share.
    """
    sizes = sorted({(" ".join(words[:3]), len(words)) for _, text in TEMPLATES for words in [template_words(text)]})
    opening = "|".join(sorted({o for o, _ in sizes}))
    rest = f"(?<![^ ])(?=((?:{opening})(?: [^ ]+){{0,{max(n for _, n in sizes) - 3}}}))"
    known = F.array(*[F.struct(F.lit(o).alias("opening"), F.lit(n).alias("words")) for o, n in sizes])
    return F.flatten(F.transform(F.regexp_extract_all(flat, F.lit(rest), F.lit(1)), lambda start: F.transform(
        F.filter(known, lambda t: start.startswith(t["opening"])),
        lambda t: F.struct(F.xxhash64(start).alias("place"),
                           F.call_function("substring_index", start, F.lit(" "), t["words"]).alias("passage")))))


def license_notices(docs: DataFrame, min_dice: float = MIN_DICE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """A row (doc_id, license, dice, words) for each licence that a document names or holds.

    Of several templates the most similar to a passage counts, the
    alphabetically first among equals, and of several passages with one licence
    the most similar, the longest among equals.  Null and empty texts have
    none; repeated rows and null ids are scanned each for itself.
    """
    plain = F.regexp_replace("low", r"[^\p{L}\p{N}\n]+", " ")
    whole = F.array_distinct(F.concat(F.split("plain", "\n"), F.split("plain", r"\n ?\n"), F.array("plain")))
    passages = F.concat(F.transform(whole, lambda p: F.struct(F.xxhash64(p).alias("place"), p.alias("passage"))),
                        opened_stretches(F.regexp_replace("plain", "[ \n]+", " ")))
    words = F.split(F.trim(F.translate("p.passage", "\n", " ")), " +")
    needed = needed_words([template_pairs(text) for _, text in TEMPLATES], min_dice)
    some = lambda text: reduce(Column.__or__, [text.contains(w) for w in needed])
    row = ["row", "doc_id"]
    # Each explode also keeps the optimizer from repeating the expression before it in all its uses.
    split_up = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                            F.explode(F.array(F.lower(F.col(text_col)))).alias("low"))
                .filter(some(F.col("low"))).select(*row, F.explode(F.array(plain)).alias("plain"))
                .select(*row, F.explode(passages).alias("p")).filter(some(F.col("p.passage")))
                .select(*row, "p.place", F.explode(F.array(words)).alias("w")).filter(F.size("w") > 1)
                .select(*row, "place", F.size("w").alias("words"), F.explode(F.array(word_pairs(F.col("w")))).alias("pairs")))
    size = F.size("pairs")
    fitting = F.filter(_templates(min_dice), lambda t: size.between(t["low"], t["high"]))
    scored = F.transform(fitting, lambda t: F.struct(
        (-2 * F.size(F.array_intersect("pairs", t["pairs"])) / (size + F.size(t["pairs"]))).alias("order"),
        t["name"].alias("license")))
    best = F.slice(F.array_sort(F.filter(scored, lambda s: s["order"] <= -min_dice)), 1, 1)
    return (split_up.select(*row, "place", "words", F.explode(best).alias("best"))
            .groupBy(*row, "place").agg(F.min(F.struct("best.order", "best.license", (-F.col("words")).alias("size"))).alias("best"))
            .groupBy(*row, "best.license").agg(F.min(F.struct("best.order", "best.size")).alias("best"))
            .select("doc_id", "license", (-F.col("best.order")).alias("dice"), (-F.col("best.size")).alias("words")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(table(spark, tables_dir, "documents"))
