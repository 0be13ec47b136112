"""Labelled templates for common licenses and license notices, in the markup defined by ``licenses``."""

# Phrases that are reported wherever they occur, regardless of context.
LICENSE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_LICENSED_UNDER = """<<var;match="licensed|licenced|released|distributed|published|available">> under
    <<beginOptional>> the terms of <<endOptional>> <<beginOptional>> <<var;match="the|a|an">> <<endOptional>>"""
_LICENSE = '<<var;match="license|licence">>'
_COPYRIGHT = (
    '<<beginOptional>> Copyright <<var;name="holder";match=".+">> <<endOptional>>'
)


def _optional(text: str) -> str:
    return f"<<beginOptional>> {text} <<endOptional>>"


def _version(number: str) -> str:
    return f'<<var;name="version";match="version {number}|v{number}|v. {number}|{number}">>'


def _gnu_template(variant: str, version: str) -> str:
    name = f"{variant} General Public"
    title = (
        f'<<var;name="title";match="{name} License|{name} Licence|{variant[:1]}GPL">>'
    )
    publisher = _optional(
        f"as published by the Free Software Foundation, {_optional('either')}"
    )
    return f"GNU {title} {publisher} {_version(version)}"


# Creative Commons license names by code, and the versions in which all six were issued.
_CC_NAMES = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _cc_template(code: str, version: str) -> tuple[str, str]:
    name = (
        _CC_NAMES[code]
        if version == "4.0"
        else _CC_NAMES[code].replace("NoDerivatives", "NoDerivs")
    )
    title = f'<<var;name="title";match="CC {code}|Creative Commons {name}">>'
    jurisdiction = _optional(_CC_VERSIONS[version])
    return (
        f"cc-{code}-{version}",
        f"{_LICENSED_UNDER} {title} {version} {jurisdiction} {_optional(_LICENSE)}",
    )


_MIT = f"""{_optional("MIT License")} {_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;name="work";match=".+">> (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
    of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
    shall be included in all copies or substantial portions of the Software.
    {_optional('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND')}"""

_ISC = f"""{_optional("ISC License")} {_COPYRIGHT}
    Permission to use, copy, modify, and {_optional("/or")} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

_BSD_THIRD_CLAUSE = f"""{_optional("3.")} Neither the name of <<var;name="holder";match=".+">> nor the names of its
    contributors may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_ZLIB = f"""{_COPYRIGHT}
    This software is provided 'as-is', without any express or implied warranty. In no event will
    <<var;name="holder";match=".+">> be held liable for any damages arising from the use of this software.
    Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
    alter it and redistribute it freely, subject to the following restrictions:
    {_optional("1.")} The origin of this software must not be misrepresented; you must not claim that you wrote the
    original software. If you use this software in a product, an acknowledgment in the product documentation would be
    appreciated but is not required.
    {_optional("2.")} Altered source versions must be plainly marked as such, and must not be misrepresented as being
    the original software.
    {_optional("3.")} This notice may not be removed or altered from any source distribution."""

TEMPLATES = (
    ("agpl-3.0", _gnu_template("Affero", "3")),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_version('2.0')} {_optional('(the License)')}",
    ),
    ("bsd-2-clause", f"{_BSD_TWO_CLAUSES} THIS SOFTWARE IS PROVIDED"),
    ("bsd-3-clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    ("bsl-1.0", f"{_LICENSED_UNDER} Boost Software {_LICENSE} {_version('1.0')}"),
    *(_cc_template(code, version) for code in _CC_NAMES for version in _CC_VERSIONS),
    (
        "cc0-1.0",
        f"{_LICENSED_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0')} {_optional('Universal')}",
    ),
    ("epl-2.0", f"{_LICENSED_UNDER} Eclipse Public {_LICENSE} {_version('2.0')}"),
    ("gfdl-1.3", f"GNU Free Documentation {_LICENSE} {_version('1.3')}"),
    ("gpl-2.0", _gnu_template("", "2")),
    ("gpl-3.0", _gnu_template("", "3")),
    ("isc", _ISC),
    ("lgpl-2.1", _gnu_template("Lesser", "2.1")),
    ("lgpl-3.0", _gnu_template("Lesser", "3")),
    ("mit", _MIT),
    ("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    (
        "mpl-2.0",
        f"{_optional('subject to the terms of the')} Mozilla Public {_LICENSE} {_version('2.0')}",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("zlib", _ZLIB),
)
