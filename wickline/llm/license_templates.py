"""Templates for licence detection: one-line notices, headers and short licence texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a licence, labelled with its SPDX identifier if it has one."""

    license: str
    category: str
    text: str


# Format strings for one-line licence notices.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

# Identifier, category and common names of each licence outside the GNU and CC families.
_NAMED_LICENSES = (
    ("MIT", "permissive", ["the MIT License"]),
    (
        "Apache-2.0",
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    ("BSD-2-Clause", "permissive", ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", ["the BSD 3-Clause License"]),
    ("ISC", "permissive", ["the ISC License"]),
    ("BSL-1.0", "permissive", ["the Boost Software License, Version 1.0"]),
    ("MPL-2.0", "copyleft", ["the Mozilla Public License, Version 2.0"]),
    ("EPL-2.0", "copyleft", ["the Eclipse Public License, Version 2.0"]),
    ("CC0-1.0", "public_domain", ["CC0 1.0"]),
    ("Unlicense", "public_domain", ["the Unlicense"]),
)
_GNU = (
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC-ND": "noncommercial",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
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

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""


def _templates() -> Iterator[Template]:
    named_licenses = list(_NAMED_LICENSES)
    for short_name, variant, version in _GNU:
        identifier = f"{short_name}-{float(version)}"
        full_name = f"the GNU {variant} General Public License, version {version}"
        named_licenses.append(
            (identifier, "copyleft", [full_name, f"the GNU {short_name} v{version}"])
        )
        yield Template(identifier, "copyleft", _GNU_HEADER.format(variant, version))
    for code, category in _CC_CATEGORIES.items():
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        full_name = f"a Creative Commons {terms} 4.0 International License"
        named_licenses.append(
            (f"CC-{code}-4.0", category, [full_name, f"CC {code} 4.0"])
        )
    for identifier, category, names in named_licenses:
        for name in names:
            yield from (
                Template(identifier, category, fmt.format(name))
                for fmt in _NOTICE_FORMATS
            )
    yield Template("MIT", "permissive", _MIT)
    yield Template("ISC", "permissive", _ISC)
    yield Template("BSD-2-Clause", "permissive", _BSD_2)
    yield Template("BSD-3-Clause", "permissive", _BSD_3)
    yield Template("Unlicense", "public_domain", _UNLICENSE)
    yield Template("Apache-2.0", "permissive", _APACHE_HEADER)
    yield Template("MPL-2.0", "copyleft", _MPL_HEADER)
    yield Template("All-Rights-Reserved", "proprietary", "All rights reserved")


TEMPLATES = tuple(_templates())
