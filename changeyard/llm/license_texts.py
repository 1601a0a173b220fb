"""Wording of common licenses: short notices, standard headers and texts, by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

#: One short notice of each of the most frequent licenses.  The BSD sentence alone does not tell which.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "LicenseRef-BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "LicenseRef-all-rights-reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

_AS_IS = """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_AS_IS = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE"""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Texts and standard headers.
_TEXTS = [
    ("MIT", _MIT + _MIT_CONDITION + _AS_IS),
    ("MIT", _MIT + _MIT_CONDITION),
    ("MIT-0", _MIT + "." + _AS_IS),
    ("BSD-2-Clause", _BSD_2 + _BSD_AS_IS),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_AS_IS),
    ("BSD-3-Clause", _BSD_2 + _BSD_3),
    ("0BSD", _ISC),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
]
#: Names in "Licensed under the ... License" and the like.
_NAMED = {
    "MIT": ("MIT",), "ISC": ("ISC",), "Apache-2.0": ("Apache 2.0",), "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"), "CC0-1.0": ("CC0", "CC0 1.0"), "Unlicense": ("Unlicense",), "Zlib": ("zlib",),
}
#: Family, name, versions and the date in the title of each version's text.
_GNU = [
    ("GPL", "GNU General Public License", {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"}),
    ("LGPL", "GNU Lesser General Public License", {"2.0": "June 1991", "2.1": "February 1999", "3.0": "29 June 2007"}),
    ("LGPL", "GNU Library General Public License", {"2.0": "June 1991"}),
    ("AGPL", "GNU Affero General Public License", {"3.0": "19 November 2007"}),
]
#: Every version has its notice with each of these, since one word tells versions apart and the longest match counts.
_STARTS = ("", "licensed under the ", "This work is licensed under the ", "This program is licensed under the ")
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for family, name, versions in _GNU:
        for version, date in versions.items():
            short = version.removesuffix(".0")
            only, later = f"{family}-{version}-only", f"{family}-{version}-or-later"
            header = f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
            yield later, f"{header}, either version {short} of the License, or (at your option) any later version"
            yield only, f"{header}, version {short} of the License"
            yield only, f"{header}, version {short}"
            yield only, f"{name} as published by the Free Software Foundation, version {short}"
            yield later, f"{name} as published by the Free Software Foundation, version {short} or any later version"
            yield later, (
                f"{name} as published by the Free Software Foundation, either version {short} of the License, "
                "or (at your option) any later version"
            )
            yield only, f"{name} Version {short}, {date}"
            for number in {short, version}:
                forms = [f"{start}{name} {v}{number}" for start in _STARTS for v in ("version ", "v")]
                for form in (*forms, f"under the {family}v{number}", f"under {family}v{number}"):
                    yield only, form
                    yield from ((later, f"{form} {end}") for end in ("or later", "or any later version", "or at your option any later version"))
                yield later, f"under the {family}v{number}+ license"
            yield only, f"SPDX-License-Identifier: {family}-{version}"
            yield later, f"SPDX-License-Identifier: {later}"
            yield only, f"SPDX-License-Identifier: {only}"


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, name in _CREATIVE_COMMONS.items():
        for version, kind in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
            license = f"CC-{short}-{version}"
            yield license, f"Creative Commons {name} {version}"
            yield license, f"licensed under a Creative Commons {name} {version} {kind} License"
            yield license, f"licensed under the Creative Commons {name} {version} {kind} License"
            yield license, f"CC {short} {version}"
            yield license, f"creativecommons.org/licenses/{short}/{version}"


def common_notices() -> list[tuple[str, str]]:
    """License and wording of every known notice, each wording once."""
    rows = [*NOTICES.items(), *_TEXTS, *_gnu_notices(), *_creative_commons_notices()]
    for license, names in _NAMED.items():
        for name in names:
            rows += [(license, f"{verb} under {the}{name}{end}") for verb in ("licensed", "released", "distributed", "available")
                     for the in ("", "the ") for end in ("", " License")]
            rows.append((license, f"{name} License Copyright"))
    gnu = [license for license, _ in _gnu_notices()]
    plain = {license for license, _ in rows if not license.startswith("LicenseRef") and license != "MIT-permission"} - {*gnu}
    rows += [(license, f"SPDX-License-Identifier: {license}") for license in sorted(plain)]
    return list({wording: (license, wording) for license, wording in reversed(rows)}.values())
