"""Licence recognition by sentences.

Sentences of licence texts and notices are known by an identifier. A document becomes the sequence of identifiers found
in it, and ordered rules over such sequences name the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

#: Licence sentences by identifier, compared without case, punctuation and line breaks.
SENTENCES = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is-software": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    "apache-2-licensed": "Licensed under the Apache License, Version 2.0.",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-2-compliance": "you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-3-licensed": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free-software": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "gpl-version-3": "either version 3 of the License, or (at your option) any later version.",
    "gpl-version-2": "either version 2 of the License, or (at your option) any later version.",
    "gpl-version-2-only": "version 2 of the License",
    "gpl-2-licensed": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-2-terms": "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "lgpl-free-software": "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "lgpl-version-2.1": "either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-licensed": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-free-software": "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "agpl-3-licensed": "This work is licensed under the GNU Affero General Public License, version 3.",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-licensed": "Licensed under the ISC License.",
    "bsd-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-sa-4-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nd-4": "Licensed under CC BY-ND 4.0.",
    "cc-by-nd-4-long": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "cc0-licensed": "Licensed under CC0 1.0.",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to this work",
    "cc0-waiver-long": "has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

#: (licence, sentence identifiers in order). A rule fits where they follow one another; the longest rule wins.
RULES = [
    ("MIT", ("mit-released",)), ("MIT", ("mit-licensed",)), ("MIT", ("mit-permission",)),
    ("MIT", ("mit-permission", "mit-notice")), ("MIT", ("mit-permission", "mit-notice", "as-is-software")),
    ("Apache-2.0", ("apache-2-licensed",)), ("Apache-2.0", ("apache-2-notice",)),
    ("Apache-2.0", ("apache-2-notice", "apache-2-compliance")),
    ("Apache-2.0", ("apache-2-notice", "apache-2-compliance", "apache-2-copy")),
    ("GPL-3.0", ("gpl-3-licensed",)), ("GPL-3.0-or-later", ("gpl-free-software", "gpl-version-3")),
    ("GPL-2.0-or-later", ("gpl-free-software", "gpl-version-2")), ("GPL", ("gpl-free-software",)),
    ("GPL-2.0-only", ("gpl-free-software", "gpl-version-2-only")), ("GPL-2.0-only", ("gpl-2-terms",)),
    ("GPL-2.0", ("gpl-2-licensed",)),
    ("LGPL-2.1-or-later", ("lgpl-free-software", "lgpl-version-2.1")), ("LGPL", ("lgpl-free-software",)),
    ("LGPL-3.0-or-later", ("lgpl-free-software", "gpl-version-3")), ("LGPL-3.0", ("lgpl-3-licensed",)),
    ("AGPL-3.0-or-later", ("agpl-free-software", "gpl-version-3")), ("AGPL", ("agpl-free-software",)),
    ("AGPL-3.0", ("agpl-3-licensed",)), ("ISC", ("isc-permission",)), ("ISC", ("isc-licensed",)),
    ("BSD-2-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("CC-BY-4.0", ("cc-by-4",)), ("CC-BY-4.0", ("cc-by-4-long",)), ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-long",)), ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-long",)), ("CC-BY-ND-4.0", ("cc-by-nd-4",)), ("CC-BY-ND-4.0", ("cc-by-nd-4-long",)),
    ("CC0-1.0", ("cc0-licensed",)), ("CC0-1.0", ("cc0-waiver",)), ("CC0-1.0", ("cc0-waiver-long",)), ("MPL-2.0", ("mpl-2-notice",)),
    ("Unlicense", ("unlicense",)),
]

_OTHER = re.compile(r"[^a-z0-9]+")


def normalise(text: str) -> str:
    """Lower-case words of ASCII letters and digits, with one space around each."""
    return " " + _OTHER.sub(" ", text.lower()).strip() + " "


@lru_cache(maxsize=1)
def _sentences() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for name, sentence in SENTENCES.items():
        found.add_word(normalise(sentence), (name, len(normalise(sentence))))
    found.make_automaton()
    return found


def known_sentences(text: str) -> list[tuple[str, int]]:
    """Identifiers of the known sentences of a text in order, each with the place of its first word. A sentence that
    starts within a longer one is part of it."""
    text = normalise(text)
    hits = sorted(((end - size + 1, -size, name) for end, (name, size) in _sentences().iter(text)))
    out, after = [], -1
    for begin, size, name in hits:
        if begin >= after:
            out.append((name, begin))
            after = begin - size - 1
    return [(name, text.count(" ", 0, begin)) for name, begin in out]


def match_rules(names: list[str]) -> list[tuple[str, int, int]]:
    """(licence, first, number of sentences) of the rules that fit, from left to right, without overlaps."""
    out, i = [], 0
    while i < len(names):
        fits = [(len(rule), name) for name, rule in RULES if tuple(names[i:i + len(rule)]) == rule]
        if fits:
            size, name = max(fits, key=lambda f: f[0])
            out.append((name, i, size))
            i += size
        else:
            i += 1
    return out


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, sentences, first_word) for every licence statement in docs (doc_id, text, ...).

    sentences lists the identifiers of the matched rule, first_word is the place of its first word in the text.
    Documents without a licence statement and null texts give no row, repeated rows give theirs again. Whole texts are
    read, each on its own, so nothing is shuffled.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                found = known_sentences(text) if isinstance(text, str) else []
                names = [n for n, _ in found]
                rows += [(doc_id, name, names[i:i + size], found[i][1]) for name, i, size in match_rules(names)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "sentences", "first_word"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, license string, sentences array<string>, first_word int")
