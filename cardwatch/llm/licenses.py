"""Find licence notices in texts and name their family.

Paragraphs end at blank lines; their wrapped lines are joined, and each sentence is classified
by a logistic regression on single words and pairs.  It is trained here on the notices below,
on the same ones without the licence's name, which are ``unknown``, and on ordinary sentences.
How likely a family must be to be named is calibrated on notices that training doesn't see.
A named family counts only if the sentence is also close to one of its notices.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"
#: Usual notices of each family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.", "Apache License 2.0", "Released under Apache-2.0.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Released under the BSD 3-Clause License.", "BSD-2-Clause license", "BSD License", "Distributed under a BSD-style license.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "creative commons": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.", "Shared under CC0 1.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Creative Commons Attribution-ShareAlike"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL v2.", "License: GPLv3", "License: GPLv2",
            "GNU Lesser General Public License", "Licensed under the GPL.", "Licensed under the LGPL.", "Licensed under the AGPL.", "GPL-3.0-or-later",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.", "License: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the MPL 2.0.", "Mozilla Public License 2.0",
            "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "proprietary": ["Copyright 2020 The Authors. All rights reserved.", "All rights reserved.", "This software is proprietary and confidential.",
                    "Unauthorized copying of this file is strictly prohibited."],
}
#: Share of the words of a family's notice that a sentence must have.
CLOSE = 0.5
#: Words that name a licence.  Without them a notice may be of any other one.
NAMES = set("apache bsd cc cc0 by sa nc creative commons attribution gnu gpl gplv2 gplv3 lgpl agpl general lesser mit mozilla mpl".split())
#: Other notices, on which the least probability of a named family is calibrated.
HELD_OUT = {
    "apache": ["Distributed under the Apache License, v2.0", "This project is available under the Apache 2.0 license."],
    "bsd": ["Use of this source code is governed by a BSD-style license", "Licensed under the BSD license."],
    "creative commons": ["Available under CC BY 4.0", "Text is available under the Creative Commons Attribution-ShareAlike License"],
    "gpl": ["Distributed under the GNU GPL v3", "This program is free software under the GPL, version 2"],
    "mit": ["Distributed under the MIT license", "The code is available under the MIT License, see the file LICENSE."],
    "mpl": ["Distributed under the Mozilla Public License 2.0", "This file is available under the MPL."],
    "proprietary": ["Copyright 2015 by the publisher, all rights reserved"],
    UNKNOWN: ["Licensed under the Eclipse Public License, v. 2.0.", "Released under the ISC License.", "Distributed under the Boost Software License, Version 1.0.",
              "This work is licensed under the Open Data Commons Open Database License.", "Licensed under the zlib license."],
    NONE: ["The crown gave a licence to trade with the colonies.", "The director took some artistic license.", "Parking needs the permission of the owner.",
           "The council renewed the licence of the pub.", "Hunting without a licence is forbidden.", "The bank reserved its right to refuse loans."],
}
#: Ordinary sentences with such words.
ORDINARY = """You need a driving license to rent a car. He lost his license last year. The license plate was missing.
She asked for permission to leave the room. They gave us permission to enter. The copyright debate went on for years.
A warranty covers the engine for two years. Human rights were reserved for few. The terms of the treaty were unclear.
The police took away the license of the driver. Copying the answers of a friend is not learning.
The Apache are a people of the Southwest. An Apache helicopter flew over the source of the river. She studied physics at MIT in Boston.
Er kam mit dem Auto und mit der Familie. Das ist mit Arbeit verbunden. The House of Commons met in general session. The creative work of this project is free to use.
The new version of the software may be released in public. A gnu is a large antelope. You can obtain a copy of this file at the office.
The general public may use this form. The work was distributed to any person without charge. An international project of the authors.
Fishing without a licence costs a fine. The licence fee pays for television. A doctor can lose the licence to practice. The city gave the bar a new license""".replace("\n", " ").split(". ")
#: Too frequent in any text to hint at a notice.
EVERYDAY = set("""a all an and any are at by can code copy file for form forms free general if in is it may not of one or person project public
source style subject the this to under use was with without work you""".split())
WORD = r"[\p{L}\p{N}]+"


def words_of(sentence: str) -> list[str]:
    return re.findall(r"[^\W_]+", sentence.lower().replace("licenc", "licens"))


#: Sentences without any word of the notices, besides everyday ones and numbers, can't be notices.
CUES = sorted({w for notices in NOTICES.values() for n in notices for w in words_of(n) if not w.isdigit() and len(w) > 1} - EVERYDAY)
CUE = rf"(?i)\b(?:licen[cs]\w*|{'|'.join(CUES)})\b"


@dataclass
class NoticeModel:
    families: list[str]
    weights: dict[str, list[float]]  # of a word or pair, by family
    bias: list[float]
    sure: float = 0.0  # the least probability of a named family

    def judge(self, sentence: str) -> tuple[str, float]:
        """The most likely family and its probability."""
        z = np.array(self.bias) + sum(np.array(self.weights[g]) for g in set(grams(sentence)) if g in self.weights)
        p = np.exp(z - z.max())
        return self.families[int(p.argmax())], float(p.max() / p.sum())


def grams(sentence: str) -> list[str]:
    words = words_of(sentence)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def calibrated(model: NoticeModel) -> float:
    """The highest least probability at which as many held-out notices as possible get their family, and others none."""
    found = [(*model.judge(n), family) for family, notices in HELD_OUT.items() for n in notices]
    found = [(p, guess == family) for guess, p, family in found if guess not in (NONE, UNKNOWN)]
    return max((sum((p >= cut) == right for p, right in found), cut) for cut, _ in found)[1]


def fit(seed: int = 5, copies: int = 60, rounds: int = 300) -> NoticeModel:
    """Train on the notices, whole or with words lost and added, and on ordinary sentences."""
    rng, families = np.random.default_rng(seed), [NONE, UNKNOWN, *NOTICES]
    filler = " ".join(ORDINARY).split()
    rows = [(s, 0) for s in ORDINARY for _ in range(copies // 4)]
    rows += [(w, 0) for w in sorted({w for notices in NOTICES.values() for n in notices for w in words_of(n)}) for _ in range(copies // 10)]
    rows += [(" ".join(rng.choice(filler, rng.integers(1, 40))), 0) for _ in range(copies * 5)]

    def varied(words: list[str]) -> str:
        kept = [w for w in words if rng.random() > 0.1]
        return " ".join([*rng.choice(filler, rng.integers(0, 12)), *kept, *rng.choice(filler, rng.integers(0, 12))])

    for i, name in enumerate(NOTICES, 2):
        for notice in NOTICES[name]:
            rows += [(varied(notice.split()), i) for _ in range(copies)]
            unnamed = [w for w in words_of(notice) if w not in NAMES]
            if len(unnamed) < len(words_of(notice)) and any(w.startswith("licens") for w in unnamed):
                rows += [(varied(unnamed), 1) for _ in range(copies // 2)]
    vocabulary = {g: i for i, g in enumerate(sorted({g for s in [*ORDINARY, *sum(NOTICES.values(), [])] for g in grams(s)}))}
    x, y = np.zeros((len(rows), len(vocabulary))), np.eye(len(families))[[c for _, c in rows]]
    for row, (sentence, _) in zip(x, rows):
        for g in grams(sentence):
            if g in vocabulary:
                row[vocabulary[g]] = 1
    w, b = np.zeros((len(vocabulary), len(families))), np.zeros(len(families))
    for _ in range(rounds):
        z = x @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = y - p / p.sum(axis=1, keepdims=True)
        w += 3.0 * (x.T @ error / len(rows) - 1e-4 * w)
        b += 3.0 * error.mean(axis=0)
    model = NoticeModel(families, {g: [round(float(v), 4) for v in w[i]] for g, i in vocabulary.items()}, [*map(float, b)])
    model.sure = calibrated(model)
    return model


def scored(sentence: Column, model: NoticeModel) -> Column:
    """The sentence's most likely family, its probability, and how close the sentence is to a notice of that family."""
    templates = F.array(*(F.lit([sorted(set(words_of(n))) for n in NOTICES[f]]) if f in NOTICES else F.array().cast("array<array<string>>")
                          for f in model.families))
    weights = F.map_from_arrays(F.lit([*model.weights]), F.lit([*model.weights.values()]))

    def of(words: Column) -> Column:
        pairs = F.when(F.size(words) > 1, F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1),
                                                     lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.lit([]).cast("array<string>"))
        hits = F.filter(F.transform(F.array_distinct(F.concat(words, pairs)), lambda g: F.element_at(weights, g)), lambda w: w.isNotNull())
        sums = F.aggregate(hits, F.lit(model.bias), lambda a, w: F.zip_with(a, w, lambda x, y: x + y))
        chances = F.transform(F.array(sums), lambda z: F.transform(z, lambda v: F.exp(v - F.array_max(z))))[0]
        best = F.transform(F.array(chances), lambda p: F.struct(
            (F.array_position(p, F.array_max(p)).cast("int") - 1).alias("at"),
            (F.array_max(p) / F.aggregate(p, F.lit(0.0), lambda a, v: a + v)).alias("probability")))
        return F.transform(best, lambda b: F.struct(
            F.get(F.lit(model.families), b["at"]).alias("family"), b["probability"].alias("probability"),
            F.coalesce(F.array_max(F.transform(F.get(templates, b["at"]), lambda t: F.size(F.array_intersect(t, words)) / F.size(t))),
                       F.lit(0.0)).alias("closeness")))[0]

    return F.transform(F.array(F.regexp_extract_all(F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens")), F.lit(WORD), F.lit(0))), of)[0]


def find_notices(docs: DataFrame, model: NoticeModel) -> DataFrame:
    """Add ``notices``: sentence, family, probability and closeness of each licence notice in the text.

    Sentences may run over several lines of a paragraph, with comment marks before each.
    A notice has the family ``unknown`` if it names none, the model isn't sure enough or no notice of the family is close;
    ordinary sentences are left out.  Null and empty texts have no notices.
    """
    joined = F.transform(F.split("text", r"\n[\s#*/;-]*\n"), lambda p: F.regexp_replace(p, r"\s*\n[\s#*/;-]*", " "))
    # A full stop before a number or small letter belongs to an abbreviation, as in "v. 2.0".
    sentences = F.filter(F.flatten(F.transform(joined, lambda p: F.split(p, r"(?<=[.!?])\s+(?![\p{Ll}\p{N}])"))), lambda s: s.rlike(CUE))
    found = F.transform(sentences, lambda s: F.struct(s.alias("sentence"), scored(s, model).alias("is")))
    named = F.transform(F.filter(found, lambda x: x["is"]["family"] != NONE), lambda x: F.struct(
        x["sentence"].alias("sentence"),
        F.when((x["is"]["probability"] >= model.sure) & (x["is"]["closeness"] >= CLOSE), x["is"]["family"]).otherwise(UNKNOWN).alias("family"),
        x["is"]["probability"].alias("probability"), x["is"]["closeness"].alias("closeness")))
    return docs.withColumn("notices", F.when(F.col("text").rlike(CUE), named).otherwise(F.array().cast(
        "array<struct<sentence:string,family:string,probability:double,closeness:double>>")))
