"""Default licence templates: name mentions, standard notices and the full texts of short licences.

The wording comes from the published licences. Notices and full texts are labelled with lowercase SPDX identifiers.
"""

from typing import NamedTuple

# Confidence that the licence applies to the text, by kind of match.
CONFIDENCE_BY_KIND = {"mention": 0.5, "notice": 0.9, "text": 1.0}


class Template(NamedTuple):
    label: str
    kind: str
    markup: str


def _optional(wording: str) -> str:
    return f"<<beginOptional>>{wording}<<endOptional>>"


def _one_of(*phrases: str) -> str:
    return f'<<var;name="wording";match="{"|".join(phrases)}">>'


_COPYRIGHT_HOLDER = '<<var;name="holder";match=".{1,80}">>'
_COPYRIGHT = _optional(f"Copyright {_COPYRIGHT_HOLDER}")
_LICENSED_UNDER = (
    f"{_one_of('licensed', 'licenced', 'released', 'distributed', 'published', 'available')} under "
    f"{_optional('the terms of')} {_optional(_one_of('the', 'a'))}"
)
_PROGRAM = _one_of("program", "library", "file", "software")

_MENTIONS = (
    Template("mit", "mention", "MIT License"),
    Template("apache", "mention", "Apache License"),
    Template("gpl", "mention", "General Public License"),
)

_MIT = f"""{_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
{_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_COPYRIGHT}
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_COPYRIGHT_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
{_optional("1.")} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = f"""
{_optional("3.")} Neither the name of {_COPYRIGHT_HOLDER} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_COPYRIGHT_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL {_COPYRIGHT_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_FULL_TEXTS = (
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)

_APACHE_COMPLIANCE = (
    '(the "License"); you may not use this file except in compliance with the License.'
)
_NOTICES = (
    Template("mit", "notice", f"{_LICENSED_UNDER} MIT {_one_of('License', 'Licence')}"),
    Template(
        "apache-2.0",
        "notice",
        f"{_LICENSED_UNDER} Apache License, {_optional('Version')} 2.0 {_optional(_APACHE_COMPLIANCE)}",
    ),
    Template(
        "mpl-2.0",
        "notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0-1.0",
        "notice",
        f"{_LICENSED_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0')}",
    ),
    Template("all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved."),
)

_GNU_LICENSES = (
    ("gpl-2.0", "General", "2"),
    ("gpl-3.0", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3.0", "Lesser General", "3"),
    ("agpl-3.0", "Affero General", "3"),
)
_GNU_NOTICES = tuple(
    Template(
        label,
        "notice",
        f"""{_optional(f"This {_PROGRAM} is free software: you can redistribute it and/or modify it")}
        under {_optional("the terms of")} the GNU {name} Public License
        {_optional("as published by the Free Software Foundation")}, {_optional("either")} version {version}
        {_optional("of the License")}, {_optional("or (at your option) any later version")}.""",
    )
    for label, name, version in _GNU_LICENSES
)

_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
}


def _build_cc_notice(terms: str, version: str) -> Template:
    expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
    name = _one_of(f"CC {terms}", f"Creative Commons {expanded_terms}")
    scope = _optional(_one_of("International", "Unported"))
    return Template(
        f"cc-{terms}-{version}",
        "notice",
        f"{_LICENSED_UNDER} {name} {version} {scope} {_optional('License')}",
    )


_CC_NOTICES = tuple(
    _build_cc_notice(terms, version)
    for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for version in ("3.0", "4.0")
)

TEMPLATES = (*_MENTIONS, *_NOTICES, *_GNU_NOTICES, *_CC_NOTICES, *_FULL_TEXTS)
