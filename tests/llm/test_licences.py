import time

import pytest

from reelgrid.llm.licences import LICENCES, LicenceRules, scan_licences
from tests.llm.helpers import documents, odd_texts

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""

BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""

BSD_3 = f"""{BSD_2}
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""

GPL_2 = """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,"""

GPL_3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""

LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""

CC0 = """To the extent possible under law, the person who associated CC0 with
this work has waived all copyright and related or neighboring
rights to this work."""

OFFICIAL = {
    "MIT": [MIT, f"Copyright (c) 2020 Example. All rights reserved.\n\n{MIT}"],
    "Apache-2.0": [APACHE],
    "BSD-2-Clause": [BSD_2, f"Copyright (c) 2020, Example\nAll rights reserved.\n\n{BSD_2}"],
    "BSD-3-Clause": [BSD_3, f"Copyright (c) 2020, Example\nAll rights reserved.\n\n{BSD_3}", BSD_3.replace("the copyright holder", "Example Inc.")],
    "GPL-2.0-or-later": [GPL_2, GPL_2.replace("Foundation;", "Foundation,")],
    "GPL-2.0-only": [GPL_2.replace("either version 2 of the License, or\n    (at your option) any later version", "version 2 of the License")],
    "GPL-3.0-or-later": [GPL_3],
    "LGPL-2.1-or-later": [LGPL],
    "LGPL-3.0-or-later": [LGPL.replace("2.1", "3")],
    "AGPL-3.0-or-later": [GPL_3.replace("GNU General", "GNU Affero General")],
    "ISC": [ISC],
    "0BSD": [ISC.split(", provided")[0] + "."],
    "MPL-2.0": [MPL],
    "CC0-1.0": [CC0],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def licences_in(text):
    rules = LicenceRules()
    return [name for name, _ in rules.match(rules.identifiers(text))]


@pytest.mark.parametrize("licence", OFFICIAL)
def test_official_notices(licence):
    for text in OFFICIAL[licence]:
        assert licences_in(f"A heading\n\n{text}\n\nMore text.") == [licence]
        # In comments, and indented however far.
        assert licences_in("\n".join(f" *{' ' * 300}{line}" for line in text.split("\n"))) == [licence]


@pytest.mark.parametrize("licence", LICENCES)
def test_every_licence_is_found_by_its_identifier_and_names(licence):
    assert licences_in(f"// SPDX-License-Identifier: {licence}\n#include <stdio.h>") == [licence]
    for name in LICENCES[licence][1]:
        assert licences_in(f"A heading\nThis project is licensed under the {name} license - see the LICENSE file for details.") == [licence]


def test_time_follows_the_length_of_a_text():
    """Lines that end no sentence, some of them without words."""
    rules = LicenceRules()
    start = time.process_time()
    assert rules.identifiers("a line of words\n***\n" * 100_000 + "Licensed under the MIT License") == ["mit-notice"]
    assert time.process_time() - start < 10


@pytest.mark.parametrize("text, licence", [
    ("The code is released under the Apache 2.0 license, see LICENSE for details.", ["Apache-2.0"]),
    ("// SPDX-License-Identifier: MIT\n#include <stdio.h>", ["MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0+ */", ["GPL-2.0-or-later"]),
    ("Licensed under the GPLv3+.", ["GPL-3.0-or-later"]),
    ("It is available under the terms of the GNU General Public License v2.0 or later.", ["GPL-2.0-or-later"]),
    (BSD_3.replace("the copyright holder", "Example Inc."), ["BSD-3-Clause"]),
    ("This project is not licensed under the MIT License.", []),
    ("Licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0-only"]),
    ("It is distributed under the GPL-2.0 license.", ["GPL-2.0-only"]),
    ("Licensed under CC BY-SA 4.0", ["CC-BY-SA-4.0"]),
    ("Licensed under the terms of our agreement.", []),
    ("Der Film\nmit\nMusik", []),
])
def test_usual_wordings(text, licence):
    assert licences_in(text) == licence


def test_licences_are_found_in_order(spark):
    texts = [
        f"A heading\n{MIT}\n", "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text.", "A title\nLicensed under CC BY-NC 4.0.\nfollows. All rights reserved.",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "We discuss the MIT License here.",
    ]
    found = {r.doc_id: (r.licences, r.uses) for r in scan_licences(documents(spark, texts)).collect()}
    assert found == {
        0: (["MIT"], ["permissive"]), 1: (["Apache-2.0"], ["permissive"]),
        2: (["CC-BY-NC-4.0", "LicenseRef-all-rights-reserved"], ["non-commercial", "reserved"]), 3: ([], []), 4: ([], []),
    }


def test_longer_rules_win():
    rules = LicenceRules()
    assert rules.match(["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]) == [("BSD-3-Clause", "permissive")]
    assert rules.match(["bsd-grant", "bsd-source", "bsd-binary", "mit-notice", "mit-notice"]) == [("BSD-2-Clause", "permissive"), ("MIT", "permissive")]
    assert rules.match(["bsd-source", "bsd-grant"]) == []


def test_odd_rows(spark):
    found = scan_licences(documents(spark, odd_texts()).withColumnRenamed("lang", "licences"))
    assert found.where("size(sentences) > 0").count() == 0 and found.count() == len(odd_texts())
