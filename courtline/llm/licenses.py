"""Licence scan: normalised text compared with licence templates.

Templates are whole licence texts, the notices that stand at the top of source
files, and short statements such as "under the MIT License". A text is read in
windows as long as a template, wherever lines break, and a window matches by
the Dice coefficient over distinct word bigrams. Two sets can only be alike if
they share most of the smaller one, so a template is skipped where the text
does not hold enough of its bigrams, and windows are only compared where these
are dense.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courtline.llm import textarrays as T

#: How texts name a licence, by SPDX identifier.
NAMES = {
    "MIT": ("MIT License", "MIT licence"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL version 2", "GPL version 2",
                "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3", "GPL version 3",
                "GPL-3.0", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "LGPL-3.0", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "AGPL-3.0", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD License", "New BSD License"),
    "ISC": ("ISC License",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0", "CC0 1.0 Universal"),
}
#: The Creative Commons licences that differ in their conditions alone.
CONDITIONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
              "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
              "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = ("{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
        "published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
#: Notices that licences ask to be put into each file.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                  "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                  "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                  "permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
               "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "GPL-2.0": _GNU.format("This program", ";", "", ";", "2"),
    "GPL-3.0": _GNU.format("This program", ":", "", ",", "3"),
    "LGPL-2.1": _GNU.format("This library", ";", "Lesser ", ";", "2.1"),
    "LGPL-3.0": _GNU.format("This program", ":", "Lesser ", ",", "3"),
    "AGPL-3.0": _GNU.format("This program", ":", "Affero ", ",", "3"),
}
#: Templates with fewer bigrams must match whole, as a name is in one or two of them.
SHORT = 12
TEXTS = Path(__file__).parent / "license_texts"
_FIELDS = "doc_id long, license string, score double, licenses array<string>, matched string"

_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[:128] = [ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)]


def standard_templates() -> dict[str, list[str]]:
    """Texts, notices and short statements of the common licences."""
    names = {k: list(v) for k, v in NAMES.items()}
    for code, words in CONDITIONS.items():
        for version in ("3.0", "4.0"):
            kind = {"3.0": "Unported", "4.0": "International"}[version]
            names[f"CC-{code}-{version}"] = [f"CC {code} {version}", f"Creative Commons {words} {version}",
                                             f"Creative Commons {words} {version} {kind} License"]
    found = {}
    for name, spoken in names.items():
        found[name] = [f"SPDX-License-Identifier: {name}"]
        found[name] += [article + x for x in spoken for article in ("under ", "under a ", "under the ", "under the terms of the ", "or ", "or the ")]
        if "GPL" in name:
            found[name] += [f"SPDX-License-Identifier: {name}-{x}" for x in ("only", "or-later")]
        if name in NOTICES:
            found[name].append(NOTICES[name])
    for path in sorted(TEXTS.glob("*.txt")):
        found[path.stem].append(path.read_text())
    return found


def _bigrams(t: T.Texts) -> tuple[T.Words, np.ndarray, np.ndarray]:
    """Words of the normalised text (ASCII letters in lower case, other ASCII
    signs as spaces), the number of each word that has a next one in its text,
    and the fingerprints of these pairs."""
    plain = T.Texts(t.first, _NORMAL[t.data], t.bounds)
    w = T.words(plain)
    at = T.window_starts(w.bounds, 2)
    return w, at, T.span_hash(T.prefix_sums(T.word_hashes(plain, w)), at, at + 2)


class Templates:
    """Sets of bigrams, and which templates hold each bigram. Their size is
    that of the templates, whatever is scanned."""

    def __init__(self, templates: dict[str, list[str]]) -> None:
        grams = [(name, _bigrams(next(T.texts(pa.array([text]))))[2]) for name, texts in templates.items() for text in texts]
        grams = [(name, g) for name, g in grams if len(g)]
        self.names, self.lengths = [name for name, _ in grams], [len(g) for _, g in grams]
        self.every = np.unique(np.concatenate([g for _, g in grams]))
        self.members = [np.searchsorted(self.every, np.unique(g)) for _, g in grams]
        self.sizes = np.array([len(m) for m in self.members])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.flat = np.concatenate(self.members)


def _matches(t: T.Texts, known: Templates, threshold: float) -> Iterator[tuple[int, int, float, str, int, int]]:
    """(row, shared bigrams, score, licence, start, end) of the best windows,
    none of which overlap."""
    w, words, grams = _bigrams(t)
    number = np.searchsorted(known.every, grams)
    number[number == len(known.every)] = 0
    hits = np.flatnonzero(known.every[number] == grams)
    if not len(hits):
        return
    row = w.row[words]
    present = np.zeros(len(known.every), bool)
    present[number[hits]] = True
    needed = np.where(known.sizes < SHORT, 1, threshold)
    least = needed / (2 - needed) * known.sizes - 1e-9  # shared by all sets that are alike enough
    order = np.lexsort((np.arange(len(grams)), grams))
    before = np.full(len(grams), -1)
    same = grams[order][1:] == grams[order][:-1]
    before[order[1:][same]] = order[:-1][same]
    begin = np.searchsorted(row, row)
    found, inside = [], np.zeros(len(known.every), bool)
    for k in np.flatnonzero(np.add.reduceat(present[known.flat], known.begins) >= least):
        length, size = known.lengths[k], known.sizes[k]
        inside[known.members[k]] = True
        own = hits[inside[number[hits]]]
        inside[known.members[k]] = False
        dense = own[np.searchsorted(own, own + length) - np.arange(len(own)) >= least[k]]
        for starts in np.split(dense, np.flatnonzero(np.diff(dense) > length) + 1):
            if not len(starts):
                continue
            first, last = starts[0], min(starts[-1] + length, len(grams))
            at = np.arange(first, last)
            # a bigram is new to the windows that start after its last occurrence
            since = np.maximum.reduce([before[at] + 1, at - length + 1, begin[at], np.full(len(at), first)]) - first
            theirs = np.zeros(len(at), bool)
            theirs[own[np.searchsorted(own, first):np.searchsorted(own, last)] - first] = True
            different = lambda some: np.cumsum(np.bincount(since[some], minlength=len(at) + 1)
                                               - np.bincount(at[some] - first + 1, minlength=len(at) + 1))[starts - first]
            shared = different(theirs)
            score = 2 * shared / (different(slice(None)) + size)
            while len(starts) and score.max() >= needed[k]:
                i = np.lexsort((starts, -score))[0]
                a = int(starts[i])
                b = int(own[np.searchsorted(own, min(a + length, np.searchsorted(row, row[a], "right"))) - 1])
                found.append((-int(shared[i]), -float(score[i]), known.names[k], a, b + 1))
                apart = (np.abs(starts - a) >= length) | (row[starts] != row[a])
                starts, score, shared = starts[apart], score[apart], shared[apart]
    taken = np.zeros(len(grams), bool)
    for shared, score, name, a, b in sorted(found):
        if not taken[a:b].any():
            taken[a:b] = True
            yield int(row[a]), -shared, -score, name, int(w.start[words[a]]), int(w.end[words[b - 1] + 1])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """The licences that each text states.

    A window starts at a bigram of the template and has the template's length,
    or ends with the text. Of matches that overlap, the one that shares most
    bigrams with its template counts, then the one with the higher score, then
    the first name: a whole licence outweighs what it says about others.

    Returns a row for each row of ``docs``: doc_id, license (that of the match
    sharing most bigrams, missing if there is none), score, licenses (all
    names, sorted) and matched (the text of that match). Missing and empty
    texts state none. Without ``templates``, standard_templates() are used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(templates or standard_templates()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[int, tuple] = {}
            names: dict[int, set[str]] = {}
            for t in T.texts(batch["text"]):
                for row, _, score, name, a, b in _matches(t, shared.value, threshold):
                    names.setdefault(t.first + row, set()).add(name)
                    best.setdefault(t.first + row, (name, score, t.data[a:b].tobytes().decode("utf-8", "replace")))
            n = range(len(batch))
            column = lambda k, kind: pa.array([best[i][k] if i in best else None for i in n], kind)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()), column(0, pa.string()), column(1, pa.float64()),
                pa.array([sorted(names.get(i, ())) for i in n], pa.list_(pa.string())), column(2, pa.string()),
            ], [x.split()[0] for x in _FIELDS.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, _FIELDS)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
