"""Default licence texts and short notices for licence scanning, named by SPDX identifier."""

import re
from dataclasses import dataclass
from functools import cached_property

WORD_PATTERN = re.compile(r"[^\W_]+")

# Equivalent spellings, mapped to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}


def normalize_word(word: str) -> str:
    """Lowercase a word and canonicalize its spelling for comparison."""
    return SPELLING_VARIANTS.get(word.lower(), word.lower())


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence's reference text. A match must align all ``required`` words, which distinguish similar licences.

    The first required word is the keyword around which alignments are searched, so it should be rare in ordinary text.
    """

    license: str
    required: tuple[str, ...]
    text: str

    def __post_init__(self) -> None:
        if not self.required or not set(self.required) <= set(self.words):
            raise ValueError(
                f"a template of {self.license} must require some of its own words, in their normal form"
            )

    @cached_property
    def words(self) -> list[str]:
        return [normalize_word(word) for word in WORD_PATTERN.findall(self.text)]


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
Public License as published by the Free Software Foundation, either version {version} of the License"""

_GNU_NOTICE = "licensed under the GNU {kind} General Public License, version {version}"

_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("lesser", "2.1"),
    "LGPL-3.0": ("lesser", "3"),
    "AGPL-3.0": ("affero", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "attribution",
    "NC": "noncommercial",
    "SA": "sharealike",
    "ND": "noderivatives",
}
_CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _build_gnu_templates(name: str, kind: str, version: str) -> list[LicenseTemplate]:
    required = ("gnu", *kind.split(), *version.split("."))
    return [
        LicenseTemplate(name, required, text.format(kind=kind, version=version))
        for text in (_GNU_HEADER, _GNU_NOTICE)
    ]


def _build_creative_commons_templates(code: str) -> list[LicenseTemplate]:
    name = f"CC-{code}-4.0"
    terms = [_CREATIVE_COMMONS_TERMS[term] for term in code.split("-")]
    return [
        LicenseTemplate(
            name,
            ("cc", "under", *code.lower().split("-"), "4"),
            f"licensed under CC {code} 4.0",
        ),
        LicenseTemplate(
            name,
            ("commons", *terms, "4"),
            f"Creative Commons {'-'.join(terms)} 4.0 International License",
        ),
    ]


DEFAULT_TEMPLATES = (
    LicenseTemplate("MIT", ("sublicense", "included"), _MIT),
    LicenseTemplate("MIT", ("mit", "license"), "released under the MIT License"),
    LicenseTemplate("ISC", ("fee", "appear"), _ISC),
    LicenseTemplate("BSD-2-Clause", ("reproduce", "retain"), _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause",
        ("reproduce", "retain", "endorse"),
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
    ),
    LicenseTemplate("Apache-2.0", ("apache", "2"), _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0",
        ("apache", "license", "2"),
        "licensed under the Apache License, Version 2.0",
    ),
    LicenseTemplate("MPL-2.0", ("mozilla", "2"), _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", ("unencumbered",), _UNLICENSE),
    LicenseTemplate("CC0-1.0", ("cc0",), "CC0 1.0 Universal"),
    *(
        template
        for name, (kind, version) in _GNU_LICENSES.items()
        for template in _build_gnu_templates(name, kind, version)
    ),
    *(
        template
        for code in _CREATIVE_COMMONS_LICENSES
        for template in _build_creative_commons_templates(code)
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        ("reserved", "rights", "all"),
        "All rights reserved.",
    ),
)
