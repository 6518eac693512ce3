"""Licence notices in text, by a trained paragraph classifier and a comparison with templates.

A paragraph is a line, or several where a notice is wrapped: a line is joined to
the one before when the words on both sides of the break follow each other in a
licence's wording.  Comment marks and blank lines between do not matter, and a
notice of one line stays apart from the text around it.  A paragraph's single
words and word pairs go to a logistic regression that tells licence families from
each other and from ordinary text.  It is trained on the notices below, each with
words left out in turn, on the longer texts that hold them, on lines of the given
documents, and on everyday sentences that use the same words.  Sentences kept back
from training set how much like a licence a paragraph must look.  A family is reported only when the paragraph also holds most of
one of its notices; a paragraph that looks like a licence but matches no notice is
reported as ``unknown``.

Everything runs as Spark expressions and Spark's own classifier.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import chain

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usual wordings of licence notices by family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS basis",
    ],
    "BSD-3-Clause": [
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved"],
}
# Longer texts that notices are part of, as they stand in files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
        CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS
        BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
        ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
        WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
        This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
        of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have
        received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
        the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
        notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
# Everyday sentences with words of licence notices.  Every other one is learned from, and the rest set the threshold.
EVERYDAY = """
All seats in the front row are reserved.
All tables on the terrace were reserved.
All the good rooms are reserved already.
All places are reserved for members of the club.
This table is reserved for a party of six.
The last parking space was reserved for the doctor.
Rooms must be reserved two weeks ahead.
She was quiet and reserved at the dinner.
The hotel had reserved a room with a view for us.
The film was released under a different title in Japan.
The book was released under a false name.
The single was released under the name of her sister.
The game was released under the old title in Europe.
The band released a new album in spring.
The prisoners were released after three days.
The report was released in May and nobody read it.
The museum released a statement about the missing painting.
The hawk was released into the wild this morning.
The cat sleeps under the kitchen table.
Under these circumstances we stayed at home.
The village lies under a thick layer of snow.
The work was finished under difficult conditions.
He was driving under the speed limit.
The bridge is under construction until June.
He has had a driving license since he was eighteen.
The restaurant lost its license to sell wine.
You need a fishing license for this lake.
Her license was checked at the border.
Only a licensed electrician may repair the wiring.
The bar is licensed to serve drinks until midnight.
A licensed guide will show you the old town.
The clinic employs two licensed nurses.
The trains are subject to delay because of the snow.
History was her favourite subject at school.
Prices are subject to change during the holidays.
The subject of the lecture was the migration of birds.
The leaflets were distributed to every house in the street.
The teacher distributed the copies of the test.
Food was distributed among the families.
The seeds are distributed by the wind.
The novel was published in three volumes.
Her first poem was published in a local paper.
The paper published a letter from an angry reader.
The results will be published on Friday.
The shop is open every day except Monday.
Everyone laughed except the director.
I liked everything about the house except the stairs.
All the windows were closed except one.
The following day we went to the beach.
The dog kept following the children home.
Please answer the following questions about the text.
In the following week the weather was fine.
The weather conditions were good for sailing.
Working conditions in the mine were poor.
The foundation of the house is made of stone.
The foundation gave money to the hospital.
He asked for permission to leave the room early.
Permission for the new road was refused.
Obtaining a visa took us four months.
They had trouble obtaining fresh water.
The engine needed a small modification.
The doctor advised a modification of her diet.
Smoking is associated with many diseases.
The song is associated with the summer of that year.
The documentation for the machine is missing a page.
Bring all documentation about the accident.
The discount is not applicable at weekends.
The same rule is applicable to cyclists.
The factory was inspected for compliance with safety rules.
Compliance with the diet was easy for him.
The mayor wants to redistribute the land among the farmers.
The redistribution of wealth was discussed all evening.
""".strip().splitlines()
# Notices of licences without a family here, from which the classifier learns what licences have in common.
OTHER_NOTICES = """
Licensed under the Boost Software License, Version 1.0
Distributed under the terms of the ISC License
This package is licensed under the Artistic License 2.0
Licensed under the European Union Public Licence
This program is made available under the terms of the Eclipse Public License
Released under the zlib license
Licensed under the Open Font License
This data is licensed under the Open Database License
You may use this software under the terms of the license in the file COPYING
See the LICENSE file for the terms of this software
This software is distributed under a license of its own
Released under the terms of the Unlicense
This work is licensed under the Free Art License
This file is subject to the terms and conditions of the license agreement
""".strip().splitlines()
UNKNOWN = "unknown"
# Share of a notice's words and word pairs that a paragraph must hold to confirm the family.
CONFIRMED = 0.75
# Ordinary lines of the documents that the classifier learns from, at most.
ORDINARY = 4000
# How much a written example counts against a line of the documents or a notice with a word left out.
WRITTEN_WEIGHT = 10.0


WORD = r"[a-z0-9]+(?:\.[0-9]+)*"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def grams(words: Column) -> Column:
    """The distinct words and pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))))


def _sequences() -> list[str]:
    """Every three words that follow each other in a licence's wording, and every four with one of the middle two open."""
    known = [re.findall(WORD, text.lower()) for text in [*chain(*NOTICES.values()), *HEADERS.values()]]
    found = {" ".join(t) for w in known for t in zip(w, w[1:], w[2:])}
    for w in known:
        for a, b, c, d in zip(w, w[1:], w[2:], w[3:]):
            found |= {f"{a} * {c} {d}", f"{a} {b} * {d}"}
    return sorted(found)


def paragraphs(docs: DataFrame) -> DataFrame:
    """The lines of each ``text`` that have words, with the lines of a wrapped notice as one: ``doc_id``, ``line``, ``words``."""
    known = _sequences()

    def goes_on(before: Column, after: Column) -> Column:
        """Whether the two words before a break and the two after it are in a licence's order, but for one at most."""
        a, b, c, d = F.get(before, F.size(before) - 2), F.get(before, F.size(before) - 1), F.get(after, F.lit(0)), F.get(after, F.lit(1))
        tried = [(a, b, c), (b, c, d), (a, F.lit("*"), c, d), (a, b, F.lit("*"), d)]
        return reduce(lambda x, y: x | y, [F.concat_ws(" ", *t).isin(known) for t in tried])

    numbered = F.transform(F.split("text", r"\r\n|\r|\n"), lambda text, i: F.struct(i.alias("line"), words(text).alias("words")))
    lines = docs.select("doc_id", F.filter(numbered, lambda x: F.size(x["words"]) > 0).alias("lines")).where(F.size("lines") > 0)
    at = lambda k: F.element_at("lines", k)["words"]
    first = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda k: F.when(k == 1, True).otherwise(~goes_on(at(k - 1), at(k))))
    parts = lines.select("doc_id", "lines", first.alias("first"))
    joined = F.transform("first", lambda k, i: F.struct(
        F.element_at("lines", k)["line"].alias("line"),
        F.flatten(F.slice("lines", k, F.coalesce(F.get("first", i + 1), F.size("lines") + 1) - k)["words"]).alias("words"),
    ))
    return parts.select("doc_id", F.inline(joined))


def _notices(docs: DataFrame) -> DataFrame:
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    return docs.sparkSession.createDataFrame(rows, "family string, notice string").select("family", words(F.col("notice")).alias("words"))


def anchors(notices: list[tuple[str, list[str]]]) -> list[str]:
    """Words of which every paragraph that confirms a notice holds at least one.

    For each notice, words are added, longest first, until a paragraph without
    any of them lacks too much of the notice to confirm it.
    """
    chosen: set[str] = set()
    for _, notice in notices:
        all_grams = set(notice) | {f"{a} {b}" for a, b in zip(notice, notice[1:])}
        for word in sorted(set(notice), key=lambda w: (w not in chosen, -len(w), w)):
            lost = sum(bool(chosen & set(g.split())) for g in all_grams)
            if lost > (1 - CONFIRMED) * len(all_grams):
                break
            chosen.add(word)
    return sorted(chosen)


def _holds_any(text: Column, listed: list[str]) -> Column:
    lower = F.lower(text)
    return reduce(lambda a, b: a | b, [F.contains(lower, F.lit(word)) for word in listed])


def train(docs: DataFrame, text_col: str = "text") -> tuple[CountVectorizerModel, LogisticRegressionModel, float, list[str]]:
    """The vectorizer, the classifier, the least licence probability, and the anchor words."""
    notices = _notices(docs)
    known = [(r.family, r.words) for r in notices.collect()]
    vocabulary = sorted({g for _, n in known for g in [*n, *(f"{a} {b}" for a, b in zip(n, n[1:]))]})
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features")
    vectorizer.setBinary(True)
    listed = anchors(known)
    number = F.create_map(*[F.lit(x) for i, f in enumerate([UNKNOWN, *NOTICES, "other"]) for x in (f, float(i))])
    left_out = F.explode(F.concat(F.array("words"), F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.concat(
        F.slice("words", F.lit(1), i - 1), F.slice("words", i + 1, F.size("words"))))))
    licence = notices.select("family", left_out.alias("words")).where(F.size("words") > 1)
    headers = docs.sparkSession.createDataFrame(list(HEADERS.items()), "family string, header string")
    licence = licence.unionByName(headers.select("family", words(F.col("header")).alias("words")))
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(ORDINARY // 4).distinct()
    ordinary = (
        docs.select("doc_id", F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
        .select(F.explode(F.split("text", r"[\r\n]+")).alias("line")).where(~_holds_any(F.col("line"), listed))
        .orderBy(F.xxhash64("line"), "line").limit(ORDINARY)
        .select(F.lit(UNKNOWN).alias("family"), words(F.col("line")).alias("words"))
    )
    everyday = docs.sparkSession.createDataFrame([(i % 2, UNKNOWN, text) for i, text in enumerate(EVERYDAY)], "held int, family string, text string")
    everyday = everyday.select("held", "family", words(F.col("text")).alias("words"))
    nothing = notices.limit(1).select(F.lit(UNKNOWN).alias("family"), F.array().cast("array<string>").alias("words"))
    other = docs.sparkSession.createDataFrame([("other", text) for text in OTHER_NOTICES], "family string, text string")
    written = everyday.where("held = 0").drop("held").unionByName(other.select("family", words(F.col("text")).alias("words")))
    rows = reduce(DataFrame.unionByName, [ordinary, nothing], licence).withColumn("weight", F.lit(1.0)).unionByName(written.withColumn("weight", F.lit(WRITTEN_WEIGHT)))
    rows = rows.select(number[F.col("family")].alias("label"), "weight", grams(F.col("words")).alias("grams"))
    rows = vectorizer.transform(rows).select("label", "weight", "features").coalesce(1).cache()
    model = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial", weightCol="weight").fit(rows)
    licence_like = 1 - vector_to_array("probability")[0]
    held_back = vectorizer.transform(everyday.where("held = 1").select(grams(F.col("words")).alias("grams")))
    least = model.transform(held_back).agg(F.max(licence_like)).first()[0]
    rows.unpersist()
    return vectorizer, model, max(least, 0.5), listed


def find_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``doc_id``, its first ``line`` from 0, ``family``, ``probability`` and ``overlap``.

    ``overlap`` is the largest share of a notice of that family found in the
    paragraph.  Null and empty texts have no notice; an empty table gives no rows.
    """
    vectorizer, model, least, listed = train(docs, text_col)
    families = [UNKNOWN, *NOTICES]
    templates = {r.family: r.notices for r in _notices(docs).groupBy("family").agg(F.collect_list(grams(F.col("words"))).alias("notices")).collect()}
    notices = F.array(*[F.array(*[F.array(*map(F.lit, n)) for n in templates[f]]) for f in NOTICES])
    text = docs.select("doc_id", F.col(text_col).alias("text")).where(_holds_any(F.col("text"), listed))
    likely = paragraphs(text).where(F.array_join("words", " ").rlike("|".join(map(re.escape, listed))))
    scored = model.transform(vectorizer.transform(likely.select("doc_id", "line", grams(F.col("words")).alias("grams"))))
    chances = vector_to_array("probability")
    best = F.array_max(F.slice(chances, 2, len(NOTICES)))
    ranked = scored.select("doc_id", "line", "grams", best.alias("probability"), (1 - chances[0]).alias("licence"), F.array_position(F.slice(chances, 2, len(NOTICES)), best).cast("int").alias("at"))
    held = lambda n: F.size(F.array_intersect(n, "grams")) / F.size(n)
    overlap = F.array_max(F.transform(F.element_at(notices, F.col("at")), held))
    named = F.element_at(F.array(*map(F.lit, families[1:])), F.col("at"))
    found = ranked.where(F.col("licence") >= least).withColumn("overlap", overlap)
    return found.select("doc_id", "line", F.when(F.col("overlap") >= CONFIRMED, named).otherwise(UNKNOWN).alias("family"), "probability", "overlap")
