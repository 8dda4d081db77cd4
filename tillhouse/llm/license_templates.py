"""Templates for the published text and standard notices of common licenses.

Labels are lowercase SPDX identifiers, or the license family name when the text does not specify a version. Long
licenses are matched by their notices and headings only; use `read_templates` to load their full texts from a directory.
"""

from dataclasses import dataclass
from pathlib import Path

# Confidence that a text is under a license, by match type: a name mention, a licensing statement, or the full text.
NAME, STATEMENT, FULL_TEXT = 0.4, 0.8, 1.0


@dataclass(frozen=True)
class Template:
    label: str
    markup: str
    confidence: float = FULL_TEXT


def read_templates(directory: str) -> list[Template]:
    """Load each `<label>.template.txt` or `<label>.txt` in a local directory as a full-text template, sorted by name.

    File names follow the SPDX license list convention. Plain text without markup is treated as entirely required.
    """
    files = sorted(Path(directory).glob("*.txt"))
    if not files:
        raise FileNotFoundError(f"There is no template in {directory}.")
    return [
        Template(
            file.stem.removesuffix(".template").lower(), file.read_text("utf-8-sig")
        )
        for file in files
    ]


def optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


def free(name: str) -> str:
    return f'<<var;name="{name}";match=".+">>'


LICENSE_NAMES = (
    Template("mit", "MIT License", NAME),
    Template("apache", "Apache License", NAME),
    Template("gpl", "General Public License", NAME),
)

_LICENSE_WORD = one_of("License", "Licence")
_LICENSED_UNDER = f"""{one_of("licensed", "licenced", "released", "distributed", "published", "available")} under
    {optional("the terms of")} {one_of("the", "a", "an", "")}"""
_COPYRIGHT = optional(f"Copyright {free('holder')}")
_PUBLISHED_BY_FSF = "as published by the Free Software Foundation"


def _version_pattern(major: int, minor: int = 0) -> str:
    numbers = [f"{major} {minor}", *([] if minor else [str(major)])]
    return one_of(
        *(
            f"{prefix}{number}"
            for number in numbers
            for prefix in ("version ", "v ", "v", "")
        )
    )


def _clause_marker(*numbers: int) -> str:
    """Return markup for an optional clause marker: one of `numbers` or its corresponding letter."""
    return one_of(*map(str, numbers), *("abcd"[number - 1] for number in numbers), "")


def _statement_template(label: str, name: str) -> Template:
    return Template(label, f"{_LICENSED_UNDER} {name}", STATEMENT)


def _gnu_templates(
    acronym: str, variant: str, major: int, minor: int = 0, abbreviated: bool = True
) -> list[Template]:
    label = f"{acronym}-{major}.{minor}"
    name = f"{variant} General Public {_LICENSE_WORD}"
    version = _version_pattern(major, minor)
    grant = (
        "is free software: you can redistribute it and/or modify it under the terms of"
    )
    or_later = optional(f"or {optional('(at your option)')} any later version")
    short_names = (
        [f"{acronym} {version}", f"{acronym}v{major} {minor or ''}"]
        if abbreviated
        else []
    )
    return [
        Template(
            label,
            f"""{grant} the GNU {name} {_PUBLISHED_BY_FSF}, {one_of("either", "in", "")} {version}
            {optional("of the License")} {or_later}""",
        ),
        Template(
            label,
            f"{grant} the GNU {name} {version} {one_of('only', 'or later', '')} {_PUBLISHED_BY_FSF}",
        ),
        Template(label, f"{grant} {version} of the GNU {name} {_PUBLISHED_BY_FSF}"),
        _statement_template(
            label, f"{optional('GNU')} {name} {optional(acronym)} {version}"
        ),
        *(
            _statement_template(label, f"{optional('GNU')} {short_name}")
            for short_name in short_names
        ),
    ]


# Creative Commons license conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": one_of("NonCommercial", "Non-Commercial"),
    "nd": one_of("NoDerivatives", "NoDerivs", "No Derivatives"),
    "sa": one_of("ShareAlike", "Share-Alike"),
}


def _creative_commons_templates(conditions: str, version: str) -> list[Template]:
    label = f"cc-{conditions}-{version}"
    long_form = " ".join(_CC_CONDITIONS[name] for name in conditions.split("-"))
    names = (
        f"CC {conditions} {version}",
        f"Creative Commons {long_form} {optional(_LICENSE_WORD)} {version}",
    )
    return [
        template
        for name in names
        for template in (Template(label, name, NAME), _statement_template(label, name))
    ]


_MIT = f"""{optional(f"{optional('The')} MIT License {optional('(MIT)')}")} {_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice {optional("(including the next paragraph)")} shall be
    included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND {one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}.
    IN NO EVENT SHALL {free("holders")} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
    THE SOFTWARE."""

_APACHE_NOTICE = f"""{_COPYRIGHT} Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License {free("place")}
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""


def _bsd_text(*extra_clauses: str) -> str:
    return f"""{_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met:
    {_clause_marker(1)} Redistributions of source code must retain the above copyright notice, this list of conditions and
    the following disclaimer.
    {_clause_marker(2)} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution.
    {" ".join(extra_clauses)}
    THIS SOFTWARE IS PROVIDED {optional(f"BY {free('holders')}")} "AS IS" AND ANY {one_of("EXPRESS", "EXPRESSED")} OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {free("holders")} BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
    LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
    OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


_ADVERTISING_CLAUSE = f"""{_clause_marker(3)} All advertising materials mentioning features or use of this software must display the
    following {one_of("acknowledgement", "acknowledgment")}: This product includes software developed by
    {free("organization")}"""
_NO_ENDORSEMENT_CLAUSES = [
    f"""{_clause_marker(3, 4)} {subject} be used to endorse or promote products derived from this software without specific prior
    written permission."""
    for subject in (
        f"Neither {free('name')} nor {free('contributors')} may",
        f"The {one_of('name', 'names')} of {free('authors')} may not",
    )
]


def _isc_text(condition: str) -> str:
    return f"""{_COPYRIGHT} Permission to use, copy, modify, and{optional("/or")} distribute this software for any
    purpose with or without fee is hereby granted{condition}.
    THE SOFTWARE IS PROVIDED "AS IS" AND {free("author")} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {free("author")} BE LIABLE FOR
    ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
    OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


_KEEP_NOTICE_CLAUSE = ", provided that the above copyright notice and this permission notice appear in all copies"

_ZLIB = f"""{_COPYRIGHT} This software is provided 'as-is', without any express or implied warranty. In no event will
    {free("authors")} be held liable for any damages arising from the use of this software.
    Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
    alter it and redistribute it freely, subject to the following restrictions:
    {_clause_marker(1)} The origin of this software must not be misrepresented; you must not claim that you wrote the original
    software. If you use this software in a product, an {one_of("acknowledgment", "acknowledgement")} in the product
    documentation would be appreciated but is not required.
    {_clause_marker(2)} Altered source versions must be plainly marked as such, and must not be misrepresented as being the
    original software.
    {_clause_marker(3)} This notice may not be removed or altered from any source distribution."""

_BOOST = f"""Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
    software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
    distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
    third-parties to whom the Software is furnished to do so, all subject to the following:
    The copyright notices in the Software and this entire statement, including the above license grant, this restriction
    and the following disclaimer, must be included in all copies of the Software, in whole or in part, and all
    derivative works of the Software, unless such copies or derivative works are solely in the form of
    machine-executable object code generated by a source language processor.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL
    {free("holders")} OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
    THE SOFTWARE."""

# Headings of the long licenses. A heading identifies the license but does not guarantee that its text is unmodified.
_HEADINGS = {
    "agpl-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-2.0": "Apache License Version 2.0, January 2004",
    "cc0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "gfdl-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "gfdl-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "gpl-1.0": "GNU General Public License Version 1, February 1989",
    "gpl-2.0": "GNU General Public License Version 2, June 1991",
    "gpl-3.0": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.0": "GNU Library General Public License Version 2, June 1991",
    "lgpl-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "mpl-1.1": "Mozilla Public License Version 1.1 1. Definitions",
    "mpl-2.0": "Mozilla Public License Version 2.0 1. Definitions",
}

_MOZILLA_NOTICE = f"""This Source Code Form is subject to the terms of the Mozilla Public License, {_version_pattern(2)}.
    {optional("If a copy of the MPL was not distributed with this file, You can obtain one at")}"""

_TEXT_TEMPLATES = (
    Template("mit", _MIT),
    Template("apache-2.0", _APACHE_NOTICE),
    Template("bsd-2-clause", _bsd_text()),
    *(
        Template("bsd-3-clause", _bsd_text(clause))
        for clause in _NO_ENDORSEMENT_CLAUSES
    ),
    *(
        Template("bsd-4-clause", _bsd_text(_ADVERTISING_CLAUSE, clause))
        for clause in _NO_ENDORSEMENT_CLAUSES
    ),
    Template("isc", _isc_text(_KEEP_NOTICE_CLAUSE)),
    Template("0bsd", _isc_text("")),
    Template("zlib", _ZLIB),
    Template("bsl-1.0", _BOOST),
    *(Template(label, heading, STATEMENT) for label, heading in _HEADINGS.items()),
    Template("mpl-2.0", _MOZILLA_NOTICE),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        STATEMENT,
    ),
    _statement_template("mit", f"MIT {_LICENSE_WORD}"),
    _statement_template("isc", f"ISC {_LICENSE_WORD}"),
    _statement_template(
        "apache-2.0",
        f"Apache {optional('Software')} {optional(_LICENSE_WORD)} {_version_pattern(2)}",
    ),
    _statement_template(
        "bsd-2-clause", one_of("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")
    ),
    _statement_template(
        "bsd-3-clause",
        one_of("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
    ),
    _statement_template(
        "mpl-2.0", f"{one_of('Mozilla Public License', 'MPL')} {_version_pattern(2)}"
    ),
    _statement_template(
        "cc0-1.0", f"{optional('Creative Commons')} CC0 {optional('1.0')}"
    ),
    *(
        _statement_template(
            f"gfdl-1.{minor}",
            f"GNU Free Documentation {_LICENSE_WORD} {_version_pattern(1, minor)}",
        )
        for minor in (1, 2, 3)
    ),
    *_gnu_templates("gpl", "", 1),
    *_gnu_templates("gpl", "", 2),
    *_gnu_templates("gpl", "", 3),
    # Skip the abbreviated form, because "LGPL 2" is a prefix of "LGPL 2.1".
    *_gnu_templates("lgpl", "Library", 2, abbreviated=False),
    *_gnu_templates("lgpl", "Lesser", 2, 1),
    *_gnu_templates("lgpl", "Lesser", 3),
    *_gnu_templates("agpl", "Affero", 3),
    *(
        template
        for conditions in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("2.0", "2.5", "3.0", "4.0")
        for template in _creative_commons_templates(conditions, version)
    ),
)

TEMPLATES = (
    *LICENSE_NAMES,
    *_TEXT_TEMPLATES,
    *(
        Template(label, f"SPDX-License-Identifier: {label}")
        for label in sorted({t.label for t in _TEXT_TEMPLATES})
    ),
    Template("all-rights-reserved", "All rights reserved.", NAME),
)
