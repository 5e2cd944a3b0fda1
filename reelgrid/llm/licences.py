"""Recognise licences by the order of their sentences.

Every sentence of a text is normalised to lower-case words and looked up among known
licence sentences. The identifiers found, in the order of the text, are then matched
against licence rules, each an ordered list of identifiers. So a licence is found in
whole texts, in notices and in texts that wrap lines or add punctuation, while a
single sentence that several licences share does not decide alone.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = {"GPL": ("general public license", ("2", "3")), "LGPL": ("lesser general public license", ("2.1", "3")), "AGPL": ("affero general public license", ("3",))}
_LATER = (" or later", " or later version", " or any later version", " or at your option any later version")
_CC = {"BY": "attribution", "NC": "noncommercial", "SA": "sharealike", "ND": "noderivatives"}
_CC_LICENCES = {"BY": "permissive", "BY-SA": "copyleft", "BY-ND": "no-derivatives", "BY-NC": "non-commercial", "BY-NC-SA": "non-commercial", "BY-NC-ND": "non-commercial"}


def _gnu_names(short: str, version: str) -> list[str]:
    """Usual ways to name a GNU licence: by its full name or initials, with 'version 3', 'v3', '3.0' and so on."""
    long, number = _GNU[short][0], version.replace(".", " ")
    numbers = (number,) if " " in number else (number, f"{number} 0")
    names = (f"gnu {long}", long, f"gnu {short.lower()}", short.lower())
    return [f"{name}{joint}{n}" for name in names for joint in (" version ", " v", " ", "v") for n in numbers]


def _gnu_licences() -> dict[str, tuple[str, list[str]]]:
    licences = {}
    for short, (_, versions) in _GNU.items():
        for version in versions:
            names = _gnu_names(short, version)
            full = version if "." in version else f"{version}.0"
            licences[f"{short}-{full}-only"] = ("copyleft", names + [f"{name} only" for name in names])
            licences[f"{short}-{full}-or-later"] = ("copyleft", [name + later for name in names for later in _LATER])
    return licences


def _cc_names(parts: str) -> list[str]:
    words = " ".join(_CC[part] for part in parts.split("-"))
    names = [f"cc {parts.lower().replace('-', ' ')} 4 0", f"creative commons {words} 4 0", f"creative commons {words} 4 0 international".replace("sharealike", "share alike")]
    return names + [f"{name} international" for name in names[:2]]


# Use class of each licence, by its SPDX identifier, and its names in notices, normalised.
LICENCES = {
    "MIT": ("permissive", ["mit", "mit open source", "mit expat", "expat"]),
    "Apache-2.0": ("permissive", ["apache 2", "apache 2 0", "apache v2", "apache v2 0", "apache version 2 0", "apache license 2 0", "apache license v2 0", "apache license version 2", "apache license version 2 0", "apache software license version 2 0"]),
    "BSD-2-Clause": ("permissive", ["bsd 2 clause", "2 clause bsd", "two clause bsd", "simplified bsd", "bsd 2 clause simplified"]),
    "BSD-3-Clause": ("permissive", ["bsd 3 clause", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd", "bsd 3 clause new or revised"]),
    "ISC": ("permissive", ["isc"]),
    "0BSD": ("permissive", ["0bsd", "bsd zero clause", "zero clause bsd"]),
    "BSL-1.0": ("permissive", ["boost software license version 1 0", "boost software license 1 0", "bsl 1 0"]),
    "MPL-2.0": ("copyleft", ["mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v2 0", "mpl 2 0", "mpl v2 0", "mpl version 2 0"]),
    "EPL-2.0": ("copyleft", ["eclipse public license version 2 0", "eclipse public license 2 0", "eclipse public license v2 0", "epl 2 0"]),
    "Unlicense": ("public-domain", ["unlicense"]),
    "CC0-1.0": ("public-domain", ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero v1 0 universal", "creative commons zero 1 0", "creative commons cc0 1 0 universal"]),
    **{f"CC-{parts}-4.0": (use, _cc_names(parts)) for parts, use in _CC_LICENCES.items()},
    **_gnu_licences(),
}


def notice(licence: str) -> str:
    """Sentence identifier of a notice that names a licence."""
    return f"{licence.lower()}-notice"


NAMES = {name: notice(licence) for licence, (_, names) in LICENCES.items() for name in names}

_ENDORSE = "may be used to endorse or promote products derived from this software without specific prior written permission"
_ISC_GRANT = "permission to use copy modify {} distribute this software for any purpose with or without fee is hereby granted"
_VERSIONS = sorted({version for _, versions in _GNU.values() for version in versions})


def _gnu_sentences() -> dict[str, str]:
    """Grants of the GNU notices. The version follows a comma, or a semicolon, which ends a sentence here."""
    sentences = {}
    versions = {f"version {v}{of}": f"version-{v}" for v in _VERSIONS for of in ("", " of the license")}
    versions |= {f"either {words} or at your option any later version": f"{name}-or-later" for words, name in versions.items()}
    for short, (long, own) in _GNU.items():
        grant = f"you can redistribute it and or modify it under the terms of the gnu {long} as published by the free software foundation"
        sentences[grant] = f"{short.lower()}-grant"
        for words, name in versions.items():
            version, _, later = name.removeprefix("version-").partition("-")
            if version in own:
                full = version if "." in version else f"{version}.0"
                sentences[f"{grant} {words}"] = notice(f"{short}-{full}-{later or 'only'}")
    return versions | sentences


# Known sentences and their identifiers.
SENTENCES = {
    **{f"SPDX-License-Identifier: {licence}": notice(licence) for licence in LICENCES},
    # Older identifiers of the GNU licences have no 'only'.
    **{f"SPDX-License-Identifier: {licence.removesuffix('-only')}": notice(licence) for licence in LICENCES if licence.endswith("-only")},
    **_gnu_sentences(),
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "licensed under the apache license version 2 0 the license": notice("Apache-2.0"),
    "the asf licenses this file to you under the apache license version 2 0 the license": notice("Apache-2.0"),
    "you may not use this file except in compliance with the license": "apache-condition",
    **{f"{_ISC_GRANT.format(joint)} provided that the above copyright notice and this permission notice appear in all copies": notice("ISC") for joint in ("and", "and or")},
    **{_ISC_GRANT.format(joint): notice("0BSD") for joint in ("and", "and or")},
    # The official notice says 'v. 2.0', whose first point ends a sentence here.
    "this source code form is subject to the terms of the mozilla public license v": notice("MPL-2.0"),
    "this is free and unencumbered software released into the public domain": notice("Unlicense"),
    "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work": notice("CC0-1.0"),
    **{
        f"by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons {' '.join(_CC[part] for part in parts.split('-'))} 4 0 international public license public license": notice(f"CC-{parts}-4.0")
        for parts in _CC_LICENCES
    },
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    **{f"neither the name of the {holder} nor the names of its contributors {_ENDORSE}": "bsd-endorsement" for holder in ("copyright holder", "copyright owner", "author", "university", "organization", "project")},
    # The end of the sentence after a holder such as 'Example Inc.'
    f"nor the names of its contributors {_ENDORSE}": "bsd-endorsement",
    "all rights reserved": "rights-reserved",
}

_BSD_2 = ("bsd-grant", "bsd-source", "bsd-binary")
_BSD_3 = (*_BSD_2, "bsd-endorsement")

# Licence and use class of each ordered list of sentence identifiers. A rule that is
# longer wins over one that it contains.
RULES = {
    **{(notice(licence),): (licence, use) for licence, (use, _) in LICENCES.items()},
    **{
        (f"{short.lower()}-grant", f"version-{version}{later}"): (f"{short}-{version if '.' in version else version + '.0'}{later or '-only'}", "copyleft")
        for short, (_, versions) in _GNU.items() for version in versions for later in ("", "-or-later")
    },
    ("mit-grant", "mit-condition"): ("MIT", "permissive"),
    (notice("Apache-2.0"), "apache-condition"): ("Apache-2.0", "permissive"),
    _BSD_2: ("BSD-2-Clause", "permissive"),
    _BSD_3: ("BSD-3-Clause", "permissive"),
    # The usual header above terms that do grant rights.
    ("rights-reserved", *_BSD_2): ("BSD-2-Clause", "permissive"),
    ("rights-reserved", *_BSD_3): ("BSD-3-Clause", "permissive"),
    ("rights-reserved", "mit-grant", "mit-condition"): ("MIT", "permissive"),
    ("rights-reserved",): ("LicenseRef-all-rights-reserved", "reserved"),
}

_SENTENCE_END = re.compile(r"(?<=[.!?:;])(?<!SPDX-License-Identifier:)\s+|\n\s*\n")
# A notice: its subject, the licence's name and a pointer to the licence file.
_NOTICE = re.compile(
    r"(?:(?:this|the|our) (?:source |sample )?(?:project|software|program|library|package|module|tool|code|repository|repo|file|work|material|document|content|dataset|data|app|application|plugin|article|book|text) is |it is )?"
    r"(?:licensed|released|distributed|published|available|made available|provided) under (?:the terms of the |the |an? )?(.+?)(?: licen[sc]e)?"
    r"(?:(?: please)? (?:see|refer to) (?:the )?(?:accompanying |included )?(?:license|licence|copying)(?: md| txt| rst)?(?: file)?(?: for [a-z ]{1,40})?)?"
)
_NOTICE_ROOM = 200  # more than a notice can hold besides the licence's name
_NOT_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def normalised(sentence: str) -> str:
    """Lower-case words with one space between them. A plus sign, as in 'GPLv3+', stands for later versions."""
    return b" ".join(sentence.replace("+", " or later ").encode("utf-8", "surrogatepass").translate(_NOT_WORDS).split()).decode("utf-8", "surrogatepass")


class LicenceRules:
    """Known sentences, names of licences in notices, and ordered rules, ready to be matched."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: dict[tuple[str, ...], tuple[str, str]] = RULES, names: dict[str, str] = NAMES):
        self.sentences = {normalised(sentence): name for sentence, name in sentences.items()}
        self.names = names
        self.longest = max(max(map(len, self.sentences), default=0), max(map(len, names), default=0) + _NOTICE_ROOM)
        self.rules = sorted(rules.items(), key=lambda rule: (-len(rule[0]), rule[0]))

    def identifier(self, words: str) -> str | None:
        """Identifier of a normalised sentence, if it is known or a notice that names a licence."""
        if name := self.sentences.get(words):
            return name
        found = _NOTICE.fullmatch(words) if " under " in words and len(words) <= self.longest else None
        return self.names.get(found[1]) if found else None

    def identifiers(self, text: str | None) -> list[str]:
        """Identifiers of the known sentences in the order of the text. A sentence may wrap over lines or share them with others."""
        found = []
        for sentence in _SENTENCE_END.split(text or ""):
            lines = [words for line in sentence.split("\n") if (words := normalised(line))]
            left = sum(map(len, lines)) + len(lines) - 1
            for i, line in enumerate(lines):
                # A line break may end a heading or wrap a sentence: a known sentence is a line, or runs on to the end.
                if left <= self.longest and (name := self.identifier(" ".join(lines[i:]))):
                    found.append(name)
                    break
                if name := self.identifier(line):
                    found.append(name)
                left -= len(line) + 1
        return found

    def match(self, identifiers: list[str]) -> list[tuple[str, str]]:
        """Licences whose rules occur as consecutive identifiers, in the order of the text; the longest rule takes its identifiers."""
        found, at = [], 0
        while at < len(identifiers):
            for sequence, licence in self.rules:
                if tuple(identifiers[at : at + len(sequence)]) == sequence:
                    found.append(licence)
                    at += len(sequence) - 1
                    break
            at += 1
        return list(dict.fromkeys(found))


def scan_licences(docs: DataFrame, rules: LicenceRules | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `docs`: (doc_id, sentences, licences, uses).

    `sentences` lists the identifiers of known licence sentences and `licences` the
    licences whose rules they fulfil, both in the order of the text; `uses` are the
    licences' distinct use classes, sorted. All are empty for null and empty texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rules or LicenceRules())

    @F.pandas_udf("sentences array<string>, licences array<string>, uses array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            names = shared.value.identifiers(value)
            licences = shared.value.match(names)
            rows.append((names, [name for name, _ in licences], sorted({use for _, use in licences})))
        return pd.DataFrame(rows, columns=["sentences", "licences", "uses"])

    return docs.select(F.col(doc_id), scan(F.col(text)).alias("_found")).select(doc_id, "_found.*")
