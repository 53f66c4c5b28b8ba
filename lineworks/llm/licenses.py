"""License notices and texts in documents, found by patience alignment with templates.

Words that occur once in both a template and a stretch of text are anchors; the longest run of
anchors in the same order is kept, and the gaps between them are aligned the same way.  The
share of the template's words that are matched is its coverage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lineworks.llm.batches import text_slices, texts_of, words_of

# Notices and standard headers in common use, by SPDX identifier.  Starred words tell a license from
# others with much the same notice and must be there.  Full texts lie in the folder ``license_texts``.
GNU_HEADER = (
    "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version *{2}* of the License, or (at your option) any later version."
)
NOTICES = {
    "Apache-2.0": [
        "Licensed under the *Apache* License, Version *2.0*.",
        "Licensed under the *Apache* License, Version *2.0* (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["Released under the *BSD* *2-Clause* License."],
    "BSD-3-Clause": ["Released under the *BSD* *3-Clause* License."],
    "LicenseRef-BSD": ["Released under the *BSD* License."],
    "LicenseRef-All-Rights-Reserved": ["*All* *rights* *reserved*."],
    "MIT": ["Released under the *MIT* License."],
    "MPL-2.0": [
        "Licensed under the *Mozilla* Public License, Version *2.0*.",
        "Released under the *MPL* *2.0*.",
        "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}
for _name, _title, _versions in (
    ("GPL", "*General* Public License", ("2", "3")),
    ("LGPL", "*Lesser* General Public License", ("2.1", "3")),
    ("AGPL", "*Affero* General Public License", ("3",)),
):
    for _version in _versions:
        NOTICES[f"{_name}-{_version if '.' in _version else _version + '.0'}"] = [
            f"This work is licensed under the GNU {_title}, version *{_version}*.", GNU_HEADER.format("This program", _title, _version)
        ]
for _short, _long in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _kind in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"Licensed under *CC* *{_short}* *{_version}*.",
            f"This work is licensed under a Creative Commons *{_long}* *{_version}* {_kind} License.",
        ]
LEAST_COVERAGE = 0.8
EDGES = r"^[^\pL\pN]+|[^\pL\pN]+$"
STARRED = re.compile(r"\*\w[^*]*\*")
BLANK = -2

FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
]))


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Places of matched words in ``a`` and ``b``, in order, by patience alignment."""
    matched, work = [], [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        times_a, times_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        where = {word: i for i, word in enumerate(b[b0:b1], b0) if times_b[word] == 1}
        anchors = [(i, where[word]) for i, word in enumerate(a[a0:a1], a0) if times_a[word] == 1 and word in where]
        tops, piles, before = [], [], {}  # the ends of the piles give the longest increasing run
        for anchor in anchors:
            pile = bisect_left(tops, anchor[1])
            before[anchor] = piles[pile - 1] if pile else None
            tops[pile : pile + 1], piles[pile : pile + 1] = [anchor[1]], [anchor]
        run, at = [], piles[-1] if piles else None
        while at:
            run.append(at)
            at = before[at]
        if run:
            matched += run
            edges = [(a0 - 1, b0 - 1), *reversed(run), (a1, b1)]
            work += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(matched)


@dataclass(frozen=True)
class Template:
    license: str
    words: list[int]
    must: frozenset[int]  # places of the words that have to be matched
    need: int  # how many words have to be matched


def known_texts() -> dict[str, list[str]]:
    """Notices and full texts of the common licenses."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for file in (files("lineworks.llm") / "license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


def best_match(text: np.ndarray, template: Template) -> tuple[int, int, int] | None:
    """How many of a template's words a text has in order, and the first and last word of the best stretch.

    If enough of the template is there, so is one of any few of its words.  Each place of its rarest words
    tells where the template would begin; stretches of little more than its length are aligned
    from there, so that a second copy nearby doesn't hide the first.  Texts with much put in
    between are found in stretches of several lengths.
    """
    words, size = template.words, len(template.words)
    counts = np.bincount(text[text >= 0], minlength=max(words) + 1)
    places_in: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        places_in.setdefault(word, []).append(i)
    rare, held = [], 0
    for word in sorted(places_in, key=lambda w: (counts[w], w)):
        if held > size - template.need:
            break
        rare.append(word)
        held += len(places_in[word])
    begins = [np.flatnonzero(text == word) - i for word in rare if counts[word] for i in places_in[word]]
    begins = np.unique(np.concatenate(begins)).tolist() if begins else []
    best = None
    for slack, step in ((size // 4 + 1, size // 8), (2 * size, size // 2)):
        done = None
        for begin in begins:
            if done is not None and begin <= done + step:
                continue
            done, start = begin, max(0, begin - slack)
            stretch = text[start : max(0, begin + size + slack)]
            if np.isin(words, stretch).sum() < template.need:
                continue
            matched = align(stretch.tolist(), words)
            if len(matched) >= template.need and template.must <= {j for _, j in matched} and (best is None or len(matched) > best[0]):
                best = len(matched), start + matched[0][0], start + matched[-1][0]
            if best and best[0] == size:
                return best
        if best:
            return best
    return None


def all_matches(text: np.ndarray, templates: list[Template]) -> list[tuple[Template, tuple[int, int, int]]]:
    """The best match of each license, most words first; no two share a stretch of text."""
    text, found = text.copy(), []
    open_ = {i: match for i, t in enumerate(templates) if (match := best_match(text, t))}
    while open_:
        i = max(open_, key=lambda k: (open_[k][0], open_[k][0] / len(templates[k].words), -k))
        match = open_.pop(i)
        found.append((templates[i], match))
        text[match[1] : match[2] + 1] = -1
        for k, (_, first, last) in list(open_.items()):
            if templates[k].license == templates[i].license:
                del open_[k]
            elif first <= match[2] and last >= match[1]:
                del open_[k]
                if again := best_match(text, templates[k]):
                    open_[k] = again
    return found


def find_licenses(docs: DataFrame, notices: dict[str, str | list[str]] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """Add ``licenses`` to ``docs``: every license of which a text is covered by ``least``, most words first.

    Each entry has the license's name, the coverage of its notice or full text and the numbers (from 0) of the
    first and last word of the stretch.  Whole texts are searched; case and punctuation around words don't
    matter.  A stretch counts for one license only, the one with most words in it.
    Documents without a license, and NULL or empty texts, get an empty array.  A column
    ``licenses`` of ``docs`` is replaced.
    """
    notices = known_texts() if notices is None else notices
    docs = docs.drop("licenses")
    schema = T.StructType(docs.schema.fields + [T.StructField("licenses", FOUND)])

    def plain(words: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_lower(words), EDGES, "")

    numbers: dict[str, int] = {}
    templates = []
    for name in sorted(notices):
        for text in [notices[name]] if isinstance(notices[name], str) else notices[name]:
            raw = text.split()
            pairs = [(w, STARRED.match(r) is not None) for w, r in zip(plain(pa.array(raw, pa.large_string())).to_pylist(), raw, strict=True) if w]
            if pairs:
                words = [numbers.setdefault(w, len(numbers)) for w, _ in pairs]
                must = frozenset(i for i, (_, starred) in enumerate(pairs) if starred)
                templates.append(Template(name, words, must, math.ceil(round(least * len(words), 6))))

    def run(batches):
        known = pa.array(list(numbers), pa.large_string())
        times = [np.bincount(t.words, minlength=len(numbers)) for t in templates]
        for batch in text_slices(batches):
            rows, ids, distinct = words_of(texts_of(batch))
            bare = plain(distinct)
            number = pc.fill_null(pc.index_in(bare, known), -1).to_numpy(zero_copy_only=False)
            number = np.where(pc.equal(bare, "").to_numpy(zero_copy_only=False), BLANK, number)
            word = number[ids] if len(ids) else np.zeros(0, np.int64)
            hits = word >= 0
            pairs = np.unique(rows[hits].astype(np.int64) * max(len(numbers), 1) + word[hits])
            pair_row, pair_word = np.divmod(pairs, max(len(numbers), 1))
            asked: dict[int, list[Template]] = {}
            for template, n in zip(templates, times, strict=True):
                present = np.bincount(pair_row, n[pair_word], batch.num_rows)
                for row in np.flatnonzero(present >= template.need).tolist():
                    asked.setdefault(row, []).append(template)
            found: list[list] = [[] for _ in range(batch.num_rows)]
            starts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            for row, candidates in asked.items():
                text = word[starts[row] : starts[row + 1]]
                at = np.flatnonzero(text != BLANK)  # comment signs and rules between words don't count
                for template, (n, first, last) in all_matches(text[at], candidates):
                    found[row].append({"license": template.license, "coverage": n / len(template.words), "first_word": int(at[first]), "last_word": int(at[last])})
            kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)
