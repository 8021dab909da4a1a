"""Built-in catalogue of well-known licences and notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files

# Standard texts of short public licences. Longer ones are stored as files in `long_licences`.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": f"{ISC_GRANT}{ISC_CONDITION}.\n\n{ISC_DISCLAIMER}",
    "0BSD": f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{BSD_TWO_CLAUSES}\n\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_TWO_CLAUSES}\n\n{BSD_THIRD_CLAUSE}\n\n{BSD_DISCLAIMER}",
}

# Text after this marker only explains how to apply the licence and is often omitted.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# The opening paragraphs of the standard file headers.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms
of the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
GNU_LICENCES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Aliases that notices use for each licence, in addition to its SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
NOTICE_VERBS = ["licensed under", "released under", "distributed under"]
ARTICLES = ["", "the", "a"]


def _build_licence_aliases() -> dict[str, list[str]]:
    gnu = {
        licence: [
            f"GNU {kind} Public License{prefix}{version}"
            for prefix in (", version ", " v")
        ]
        for licence, (kind, version) in GNU_LICENCES.items()
    }
    commons = {
        f"CC-{code}-4.0": [f"Creative Commons {terms} 4.0 International License"]
        for code, terms in CREATIVE_COMMONS_TERMS.items()
    }
    return {
        licence: [licence, *names] for licence, names in (NAMES | gnu | commons).items()
    }


def long_texts() -> dict[str, str]:
    """Load the full text of each licence in `long_licences`."""
    paths = (files("gridledger.llm") / "long_licences").iterdir()
    return {
        path.name.removesuffix(".txt"): path.read_text(encoding="utf-8")
        for path in paths
    }


def known_texts() -> Iterator[tuple[str, str]]:
    """Yield a (licence, text) pair for every known full text, file header and short notice."""
    for licence, text in FULL_TEXTS.items():
        yield licence, text
        for title in NAMES[licence]:
            yield from (
                (licence, f"{article} {title}\n\n{text}") for article in ("", "The")
            )
    for licence, text in long_texts().items():
        yield licence, text
        terms, end_marker, _ = text.partition(END_OF_TERMS)
        if end_marker:
            yield from ((licence, terms), (licence, terms + end_marker))
    for licence in ("MIT", "ISC"):
        yield licence, FULL_TEXTS[licence].partition("\n\n")[0]
    yield "Apache-2.0", APACHE_HEADER
    for licence, (kind, version) in GNU_LICENCES.items():
        for subject in ("program", "library"):
            yield f"{licence}-or-later", GNU_HEADER.format(subject, kind, version)
    prefixes = [
        f"{s} {v} {a}" for s in NOTICE_SUBJECTS for v in NOTICE_VERBS for a in ARTICLES
    ]
    for licence, names in _build_licence_aliases().items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        yield from (
            (licence, f"{prefix} {name}.") for prefix in prefixes for name in names
        )
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
