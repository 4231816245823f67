"""Licence texts and notices to look for.

Full texts lie in the folder ``licenses``, one file to a licence.  Notices are
the usual openings joined to the names of the licences.
"""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """A wording of a licence; the ``needed`` phrases must be there word for word."""

    license: str
    form: str
    text: str
    needed: tuple[str, ...] = ()


OPENINGS = ["licensed under", "released under", "distributed under", "available under", "under the terms of"]

# How notices name each licence.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSD": ["the BSD License", "the 2-Clause BSD License", "the 3-Clause BSD License", "a BSD-style license"],
    "ISC": ["the ISC License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU General Public License v2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU General Public License v3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Unlicense": ["the Unlicense license"],
}

# Licences whose texts and file headers differ in little but name and version.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met"""


def templates() -> list[Template]:
    """All wordings: full texts, file headers, short notices and SPDX tags."""
    found = [Template("ISC", "text", ISC), Template("BSD", "text", BSD)]
    for file in sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt")
        title = (f"{GNU[name][0]} Version {GNU[name][1]}",) if name in GNU else ()
        found.append(Template(name, "text", file.read_text("utf-8"), title))
    for name, (title, version) in GNU.items():
        terms, which = f"under the terms of the {title}", f"version {version} of the License"
        found.append(Template(name, "notice", f"you can redistribute it and/or modify it {terms} as published by the Free "
                                              f"Software Foundation, either {which}, or (at your option) any later version",
                              (terms, which)))
    short = [(name, f"{opening} {called}") for name, wordings in NAMES.items() for called in wordings for opening in OPENINGS]
    short += [(name, f"subject to the terms of {called}") for name in ("MPL-2.0",) for called in NAMES[name]]
    short += [(name, f"SPDX-License-Identifier: {name}") for name in NAMES]
    return found + [Template(name, "notice", text, (text,)) for name, text in short]
