"""Finding licence notices and licence texts in documents.

A document is normalised to lower-case words, without regard to line ends, and
compared with known notices and texts by the Dice coefficient of their sets of
word pairs.  The compared passages are all runs of words of a document that are
at most as long as the threshold allows for the template.  The best passage
starts and ends with a pair of the template, and holds a certain number of its
pairs, so only runs between such places are scored.  Of passages that overlap,
the best is kept, so a notice counts for one licence.

Everything runs as column expressions within the row, so nothing is shuffled.
Documents without any of the long pairs that a match needs are not taken apart.

Defined cases: NULL and empty texts and texts of fewer than two words match
nothing; equal scores go to the licence first in name order; repeated rows are
scanned each; other columns are kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual one-line notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
}

_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "as published by the Free Software Foundation, either version {} of the License, or (at your option) "
               "any later version.")
_CC_NOTICE = "This work is licensed under a Creative Commons {} 4.0 International License."
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Licence texts and file headers; texts of many pages are known by their openings.
TEXTS = [
    ("AGPL-3.0", _GNU_HEADER.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("CC-BY-4.0", _CC_NOTICE.format("Attribution")),
    ("CC-BY-NC-4.0", _CC_NOTICE.format("Attribution-NonCommercial")),
    ("CC-BY-NC-ND-4.0", _CC_NOTICE.format("Attribution-NonCommercial-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", _CC_NOTICE.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-ND-4.0", _CC_NOTICE.format("Attribution-NoDerivatives")),
    ("CC-BY-SA-4.0", _CC_NOTICE.format("Attribution-ShareAlike")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("GPL-2.0", _GNU_HEADER.format("General Public License", "2")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", _GNU_HEADER.format("General Public License", "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal "
                "entity that creates, contributes to the creation of, or owns Covered Software."),
]


def word_pairs(text: str) -> list[tuple[str, str]]:
    """Neighbouring words of a template."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def telling_pairs(pairs: set[tuple[str, str]], needed: int) -> list[tuple[str, str]]:
    """The longest pairs, as many that every text with ``needed`` of all pairs holds one of them."""
    return sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p))[:len(pairs) - needed + 1]


def any_pair(pairs: Iterable[tuple[str, str]]) -> str:
    """A pattern for any of the word pairs, branching at the first letter and at the first word."""
    by_letter: dict[str, dict[str, list[str]]] = {}
    for first, second in sorted(pairs):
        by_letter.setdefault(first[0], {}).setdefault(first[1:], []).append(second)
    return "|".join(f"{letter}(?:" + "|".join(rf"{rest}[^\p{{L}}\p{{N}}]+(?:{'|'.join(seconds)})"
                                             for rest, seconds in words.items()) + ")"
                    for letter, words in by_letter.items())


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def pair_marks(text: Column, holders: dict[str, list[int]]) -> Column:
    """Per word pair of a text: its place, the place of the same pair before it or -1, and the templates with it."""
    known = F.create_map(*[c for pair, numbers in holders.items()
                           for c in (F.lit(pair), F.array(*[F.lit(n) for n in numbers]))])
    words = F.split(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = let(words, lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w) - 1),
                                            lambda a, b: F.concat_ws(" ", a, b)))
    by_pair = F.array_sort(F.transform(pairs, lambda p, at: F.struct(p.alias("pair"), at.alias("at"))))
    return let(by_pair, lambda ordered: F.array_sort(F.transform(ordered, lambda p, n: F.struct(
        p["at"].alias("at"),
        F.when(F.get(ordered, n - 1)["pair"] == p["pair"], F.get(ordered, n - 1)["at"]).otherwise(-1).alias("before"),
        F.when(p["pair"].isin(list(holders)), known[p["pair"]]).otherwise(F.array().cast("array<int>")).alias("of")))))


def best_run(marks: Column, start: Column, template: Column) -> Column:
    """``(less, end)``: the negative Dice of the best run of pairs from ``start``, and its last pair."""
    def longer(run: Column, mark: Column) -> Column:
        new = mark["before"] < start
        size = run["size"] + new.cast("int")
        shared = run["shared"] + (new & F.array_contains(mark["of"], template["number"])).cast("int")
        return F.struct(size.alias("size"), shared.alias("shared"), F.least(run["best"], F.struct(
            (-2.0 * shared / (template["size"] + size)).alias("less"), mark["at"].alias("end"))).alias("best"))

    nothing = F.struct(F.lit(0).alias("size"), F.lit(0).alias("shared"),
                       F.struct(F.lit(0.0).alias("less"), F.lit(-1).alias("end")).alias("best"))
    return F.aggregate(F.slice(marks, start + 1, template["longest"]), nothing, longer, lambda run: run["best"])


def best_passages(found: Column) -> Column:
    """Passages from the best downward, without those that overlap a better one."""
    def add(kept: Column, passage: Column) -> Column:
        free = F.forall(kept, lambda k: (k["end"] < passage["start"]) | (passage["end"] < k["start"]))
        return F.when(free, F.concat(kept, F.array(passage))).otherwise(kept)

    return F.aggregate(found, F.slice(found, 1, 0), add)


def scan_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] = (*NOTICES.items(), *TEXTS),
                  threshold: float = 0.8) -> DataFrame:
    """``docs`` with the matches found in ``text``; columns of the new names are replaced.

    ``notices`` are pairs of a licence and a text that stands for it.  ``license``
    and ``dice`` are the best match, ``licenses`` all licences found,
    ``license_lines`` the number of matching passages.
    """
    least = threshold / (2 - threshold)  # of two sets' sizes, and of a template's pairs in a match
    templates, holders, telling = [], {}, set()
    for number, (name, text) in enumerate(sorted(notices)):
        pairs = word_pairs(text)
        if not pairs:
            continue
        needed = math.ceil(least * len(set(pairs)) - 1e-9)
        telling.update(telling_pairs(set(pairs), needed))
        for pair in sorted(set(pairs)):
            holders.setdefault(" ".join(pair), []).append(number)
        templates.append(F.struct(*[F.lit(v).alias(k) for k, v in {
            "name": name, "number": number, "size": len(set(pairs)), "needed": needed,
            "longest": math.floor(len(pairs) / least + 1e-9)}.items()]))

    def passages(marks: Column, shared: Column, template: Column) -> Column:
        places = F.transform(F.filter(shared, lambda m: F.array_contains(m["of"], template["number"])), lambda m: m["at"])
        starts = let(places, lambda at: F.filter(at, lambda start, n: F.get(at, n + template["needed"] - 1)
                                                 < start + template["longest"]))
        scored = F.transform(starts, lambda start: let(best_run(marks, start, template), lambda best: F.struct(
            best["less"].alias("less"), template["name"].alias("name"), start.alias("start"), best["end"].alias("end"))))
        return F.filter(scored, lambda p: p["less"] <= -threshold)

    text = F.lower("text")
    found = let(pair_marks(text, holders), lambda marks: let(
        F.filter(marks, lambda m: F.size(m["of"]) > 0), lambda shared: let(
            F.array_sort(F.flatten(F.transform(F.array(*templates), lambda t: passages(marks, shared, t)))),
            best_passages)))
    none = F.array().cast("array<struct<less:double,name:string,start:int,end:int>>")
    held = next(name for name in map("_passages{}".format, count()) if name not in docs.columns)
    best = F.array_min(F.transform(held, lambda p: F.struct(p["less"].alias("less"), p["name"].alias("name"))))
    return (docs.withColumn(held, F.when(text.rlike(any_pair(telling)), found).otherwise(none))
            .withColumns({"license": best["name"], "dice": -best["less"],
                          "licenses": F.array_sort(F.array_distinct(F.transform(held, lambda p: p["name"]))),
                          "license_lines": F.size(held).cast("long")})
            .drop(held))
