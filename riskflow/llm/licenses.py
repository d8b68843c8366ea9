"""Licence notices in texts: known sentences become identifiers, ordered rules over the identifiers name licences."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentences of licence texts and notices by identifier, as published.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    # the rest of the sentence names the holders
    "bsd-endorse": "endorse or promote products derived from this software without specific prior written permission.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl-2.1-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
}
#: Names that a one-sentence notice may give after "under", by licence.
NAMES = {
    "MIT": ("MIT License", "MIT licence", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
}
#: Openings of a one-sentence notice.
OPENINGS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under", "This project is licensed under", "This software is released under")
#: A line that names a licence by its identifier, and what may follow the name of a licence there.
SPDX, SPDX_ENDINGS = "SPDX-License-Identifier:", ("", "-only", "-or-later")
#: Licences and the identifiers that must follow each other, other sentences between them allowed; longer rules win.
RULES = {
    "MIT": ("mit-grant", "mit-notice"),
    "ISC": ("isc-grant",),
    "BSD-3-Clause": ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"),
    "BSD-2-Clause": ("bsd-grant", "bsd-source", "bsd-binary"),
    "Apache-2.0": ("apache-grant", "apache-use"),
    "GPL-3.0": ("gpl-free",),
    "GPL-2.0": ("gpl-2-free",),
    "LGPL-2.1": ("lgpl-2.1-free",),
    "LGPL-3.0": ("lgpl-3-free",),
    "AGPL-3.0": ("agpl-free",),
    "MPL-2.0": ("mpl-subject",),
    "Unlicense": ("unlicense-free",),
}

SCHEMA = "doc_id long, licenses array<string>, sentence_ids array<string>, spans string, n_notices long"
WORD = re.compile(r"[^\W_]+")
#: What may follow the last word of a sentence: the rest of a line without words, a mark before white space, or an aside.
ENDING = re.compile(r"(?:[^\w\n]|_)*(?=\n|\Z)|(?:[^\w\n]|_)*?[.,;:!?](?=\s)|(?=[^\S\n]+[-\u2013\u2014(])")

Found = tuple[int, int, str]


def normal(sentence: str) -> str:
    """Lower-case words alone, so that quoting, wrapping and list marks don't matter."""
    return " ".join(WORD.findall(sentence)).lower()


class Recognizer:
    """Sentences and rules ready for matching; both may be replaced by a caller's own."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: dict[str, tuple[str, ...]] = RULES, names: dict[str, tuple[str, ...]] = NAMES) -> None:
        self.known = {normal(text): name for name, text in sentences.items()}
        self.rules = dict(rules)
        for license_name in {**rules, **names}:
            forms = names.get(license_name, ())
            self.rules[f"notice:{license_name}"] = (f"notice-{license_name}",)
            for ending in SPDX_ENDINGS:
                self.known[normal(f"{SPDX} {license_name}{ending}")] = f"notice-{license_name}"
            for opening in OPENINGS:
                for form in forms:
                    for article in ("", "the "):
                        self.known[normal(f"{opening} {article}{form}")] = f"notice-{license_name}"
        self.order = sorted(self.rules, key=lambda name: -len(self.rules[name]))
        self.automaton = ahocorasick.Automaton()
        for sentence, name in self.known.items():
            self.automaton.add_word(f" {sentence} ", (len(sentence.split()), name))
        self.automaton.make_automaton()
        #: No text holds a sentence without its longest word.
        self.longest_words = ahocorasick.Automaton()
        for sentence in self.known:
            self.longest_words.add_word(max(sentence.split(), key=len), True)
        self.longest_words.make_automaton()

    def sentences(self, text: str) -> list[Found]:
        """Known sentences in order, the longest of those that start together.

        All words of a sentence are compared, whatever marks and line breaks lie between them. It must end with a line or
        with a mark before white space, so that "under the MIT rules" names no licence.
        """
        if next(self.longest_words.iter(text.lower()), None) is None:  # most texts
            return []
        words = f" {normal(text)} "
        gaps = [m.start() for m in re.finditer(" ", words)]
        matches = [(bisect_left(gaps, last), *known) for last, known in self.automaton.iter(words)]
        places, found, end = [m.span() for m in WORD.finditer(text)], [], 0
        for stop, length, name in sorted(matches, key=lambda m: (m[0] - m[1], -m[1])):
            start = places[stop - length][0]
            if start >= end and (ending := ENDING.match(text, places[stop - 1][1])):
                end = ending.end()
                found.append((start, end, name))
        return found

    def licenses(self, found: list[Found]) -> list[Found]:
        """Spans of licences: each rule takes its identifiers in order from the sentences that no longer rule took."""
        used, spans = [False] * len(found), []
        for rule in self.order:
            wanted = self.rules[rule]
            ahead = [0] * len(wanted)  # no earlier sentence can serve a later notice of the same rule
            while True:
                at, taken = 0, []
                for k, name in enumerate(wanted):
                    at = next((i for i in range(max(at, ahead[k]), len(found)) if found[i][2] == name and not used[i]), len(found)) + 1
                    ahead[k] = at
                    taken.append(at - 1)
                if at > len(found):
                    break
                for i in taken:
                    used[i] = True
                spans.append((found[taken[0]][0], found[taken[-1]][1], rule.removeprefix("notice:")))
        return sorted(spans)


def find_licenses(docs: DataFrame, recognizer: Recognizer | None = None) -> DataFrame:
    """One row per document: its licences, the identifiers of its licence sentences, and spans name:start:end.

    Spans are in code points, end exclusive. A null or empty text has no licences; repeated rows are searched one by
    one; an empty table gives an empty table.
    """
    rules = recognizer or Recognizer()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = rules.sentences(text)
                spans = rules.licenses(found)
                rows.append((sorted({s[2] for s in spans}), [f[2] for f in found], ",".join(f"{n}:{a}:{b}" for a, b, n in spans), len(spans)))
            columns = pd.DataFrame(rows, columns=["licenses", "sentence_ids", "spans", "n_notices"], index=batch.index)
            yield pd.concat([batch[["doc_id"]].astype("Int64"), columns], axis=1)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(search, SCHEMA)
