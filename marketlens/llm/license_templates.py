"""Wordings of license notices, by SPDX identifier.

Braces enclose the words that name the license. They must stand unbroken in a
text, so that "CC BY-ND 4.0" is never taken for "CC BY 4.0". The folder
``license_texts`` holds full texts. Names that SPDX has no identifier for begin
with ``LicenseRef-``; among them are notices that name no version.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from pathlib import Path

GNU = [
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)),
    ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3")),
]
OR_LATER = ("or later", "or any later version", "or (at your option) any later version")
CC_PARTS = {
    "BY": ("Attribution", "Attribution"), "SA": ("ShareAlike", "Share Alike"),
    "NC": ("NonCommercial", "Non Commercial"), "ND": ("NoDerivatives", "No Derivatives"),
}
CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Names that follow "licensed under".
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero Clause BSD License", "0BSD License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache Software License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Two-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "Three-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Four-Clause BSD", "Original BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0", "Creative Commons Zero"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
    "MIT-0": ["MIT No Attribution", "MIT-0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License v1.1", "Mozilla Public License, v. 1.1", "Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "LicenseRef-Apache": ["Apache License", "Apache Software License"],
    "LicenseRef-BSD": ["BSD License"],
    "LicenseRef-MPL": ["Mozilla Public License"],
}
SENTENCES = {
    "Apache-2.0": ["licenses this file to you under the {Apache License, Version 2.0}"],
    "Apache-2.0 OR MIT": [
        "Licensed under either of Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0) "
        "MIT license (LICENSE-MIT or http://opensource.org/licenses/MIT) at your option."
    ],
    "AGPL-3.0-only": ["{GNU Affero General Public License Version 3}, 19 November 2007"],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
    # All BSD licenses begin so; where the rest follows, the longer match counts.
    "LicenseRef-BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ],
    "LicenseRef-All-Rights-Reserved": [
        "{All rights reserved}", "{Alle Rechte vorbehalten}", "{Tous droits réservés}", "{Todos los derechos reservados}", "{Все права защищены}",
    ],
}


def _gnu_notices(found: dict[str, list[str]]) -> None:
    program = "This program is free software: you can redistribute it and/or modify it under the terms of the"
    document = "Permission is granted to copy, distribute and/or modify this document under the terms of the"
    for short, title, versions in GNU:
        name, start = f"GNU {title}", document if short == "GFDL" else program
        published = f"{name} as published by the Free Software Foundation"
        for version, spoken in ((v, s) for v in versions for s in dict.fromkeys((v, v.removesuffix(".0")))):
            names = [
                f"{name} version {spoken}", f"{name} v{spoken}", f"{name} {spoken}", f"{name} ({short}) version {spoken}",
                f"version {spoken} of the {name}", f"{short} version {spoken}", f"{short}v{spoken}", f"{short} v{spoken}", f"{short} {spoken}",
            ]
            wordings = [("licensed under", n) for n in names] + [
                ("This work is licensed under the", names[0]), (start, names[0]), (start, f"{published}, version {spoken}"),
                (start, f"{published}, version {spoken} of the License"),
            ]
            found[f"{short}-{version}-only"] += [f"{opening} {{{n}}}" for opening, n in wordings]
            wordings += [(start, f"{published}, either version {spoken}"), (start, f"{published}, either version {spoken} of the License")]
            found[f"{short}-{version}-or-later"] += [f"{opening} {{{n} {later}}}" for opening, n in wordings for later in OR_LATER]
        found[f"LicenseRef-{short}"] += [f"licensed under {{{name}}}", f"licensed under {{{short}}}"]


def _creative_commons_notices(found: dict[str, list[str]]) -> None:
    for kind, version in product(CC_KINDS, (*CC_VERSIONS, "")):
        license_name = f"CC-{kind}-{version}" if version else f"LicenseRef-CC-{kind}"
        found[license_name].append(f"licensed under {{CC {kind} {version}}}")
        for spelling in (0, 1):
            title = "Creative Commons " + " ".join(CC_PARTS[part][spelling] for part in kind.split("-"))
            found[license_name] += [f"licensed under {{{title} {version}}}", f"licensed under {{{title} License {version}}}"]
        if version:
            found[license_name].append(f"terms and conditions of this {{{title} {version} International Public License}}")
            title = " ".join(CC_PARTS[part][0] for part in kind.split("-"))
            found[license_name].append(f"{{Creative Commons Legal Code {title} {version}}}")


def _notices() -> dict[str, list[str]]:
    found = defaultdict(list)
    for name, titles in NAMES.items():
        found[name] += [f"licensed under {{{title}}}" for title in titles]
    for name, sentences in SENTENCES.items():
        found[name] += sentences
    _gnu_notices(found)
    _creative_commons_notices(found)
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found[path.stem].append(path.read_text(encoding="utf-8"))
    return {name: list(dict.fromkeys(texts)) for name, texts in found.items()}


NOTICES = _notices()
