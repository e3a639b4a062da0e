"""Templates for detecting common licenses: one-line notices, file headers and full texts.

Full texts are stored in the ``license_texts`` directory, as published by the license stewards.
"""

import re
from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference ``text`` and the SPDX identifier of the ``license`` it indicates."""

    license: str
    text: str
    marker: str = ""
    """The words that name the license and version. A match must contain all of their bigrams."""


# Matches the title of a full license text, through the end of the version and date line.
_TITLE = re.compile(r"(?s:.{0,200}?)\bVersion \d.*")

_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# License names as they appear after "Licensed under" in notices, keyed by SPDX identifier.
_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "Zlib": ["zlib"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
}

# Versioned license families, as (short name, full name, versions).
_VERSIONED = [
    ("Apache", "Apache License", ["2.0"]),
    ("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "GNU Library General Public License", ["2.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.0", "2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("MPL", "Mozilla Public License", ["1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
    ("CC-BY", "Creative Commons Attribution", _CC_VERSIONS),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", _CC_VERSIONS),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", _CC_VERSIONS),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", _CC_VERSIONS),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        _CC_VERSIONS,
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        _CC_VERSIONS,
    ),
]

# Excerpts from the licenses and their standard headers, as published by the license stewards.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_APACHE_OPENING = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_CLOSING = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the"""
_GNU_PUBLISHER = "as published by the Free Software Foundation"
_GNU_LATER = "of the License, or (at your option) any later version."


def build_full_text_template(license: str, text: str) -> LicenseTemplate:
    """Build a full-text template whose title and version, if found, are required for a match."""
    title_match = _TITLE.match(text)
    return LicenseTemplate(license, text, title_match[0] if title_match else "")


def standard_templates() -> list[LicenseTemplate]:
    """Return the built-in templates. "All rights reserved" maps to ``LicenseRef-Proprietary``."""
    templates = [
        LicenseTemplate("LicenseRef-Proprietary", "All rights reserved."),
        LicenseTemplate("MIT", _MIT_GRANT),
        LicenseTemplate("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
        LicenseTemplate("ISC", _ISC_GRANT),
        LicenseTemplate("BSD-2-Clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
        LicenseTemplate(
            "BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"
        ),
        LicenseTemplate("Apache-2.0", _APACHE_OPENING, "Apache 2.0"),
        LicenseTemplate(
            "Apache-2.0", f"{_APACHE_OPENING} {_APACHE_CLOSING}", "Apache 2.0"
        ),
        LicenseTemplate("MPL-2.0", _MPL_HEADER, "Mozilla Public License 2.0"),
        LicenseTemplate(
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
    ]
    names = [(spdx_id, name) for spdx_id, aliases in _NAMES.items() for name in aliases]
    for short_name, full_name, versions in _VERSIONED:
        for version in versions:
            spdx_id = f"{short_name}-{version}"
            names += [(spdx_id, spdx_id), (spdx_id, f"{full_name} {version}")]
            if short_name.endswith("GPL"):
                names.append((spdx_id, f"GNU {spdx_id}"))
                for marker, suffix in (
                    (
                        f"{full_name} {_GNU_PUBLISHER}, either version {version}",
                        _GNU_LATER,
                    ),
                    (f"{full_name} version {version}", _GNU_PUBLISHER),
                ):
                    templates.append(
                        LicenseTemplate(
                            spdx_id, f"{_GNU_GRANT} {marker} {suffix}", marker
                        )
                    )
    for spdx_id, name in dict.fromkeys(names):
        templates.append(LicenseTemplate(spdx_id, f"Licensed under {name}", name))
    license_files = files(__package__).joinpath("license_texts").iterdir()
    full_text_templates = (
        build_full_text_template(
            file.name.removesuffix(".txt"), file.read_text("utf-8")
        )
        for file in license_files
    )
    return templates + sorted(full_text_templates)
