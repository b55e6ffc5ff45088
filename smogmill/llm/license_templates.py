"""Templates for common public licences and notices, written in the token automaton's markup.

Matching ignores case and punctuation, so "2.0" is tokenized as the two words 2 and 0.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A named text pattern and the label of the licence it identifies."""

    name: str
    label: str
    markup: str


# Short phrases that identify a licence regardless of the surrounding text.
PHRASE_TEMPLATES = (
    LicenseTemplate("mit phrase", "mit", "under the MIT license"),
    LicenseTemplate("apache phrase", "apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

_LICENSED_UNDER_PREFIX = "{{licensed|released|distributed|published|available}} under [[the terms of]] [[the|a]]"
_SPDX_TAG = "SPDX-License-Identifier:"

_MIT = """
    [[[[The]] MIT License [[(MIT)]]]] [[Copyright <<holder:12>>]]
    Permission is hereby granted, free of charge, to any person obtaining a copy of this
    <<work:2>> and associated documentation files (the <<work:2>>), to deal in the <<work:2>>
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the <<work:2>>, and to permit persons to
    whom the <<work:2>> {{is|are}} furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice [[(including the next paragraph)]] shall
    be included in all copies or substantial portions of the <<work:1>>.
"""
_ISC = """
    Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: [[<<bullet:1>>]] Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    [[<<bullet:1>>]] Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    [[<<bullet:1>>]] Neither the name of <<holder:10>> nor the names of {{its|their}} contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use <<work:4>>
    except in compliance with the License.
"""
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_ALL_RIGHTS_RESERVED = "[[Copyright <<holder:8>>]] All rights reserved."
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# GNU licence variants: (abbreviation, qualifier before "General Public License", versions).
_GNU_VARIANTS = [
    ("gpl", "", ["2", "3"]),
    ("lgpl", "Lesser", ["2.1", "3"]),
    ("agpl", "Affero", ["3"]),
]

# Creative Commons terms keyed by abbreviation, and the licences that combine them.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "{{NonCommercial|Non Commercial}}",
    "nd": "{{NoDerivatives|NoDerivs}}",
    "sa": "{{ShareAlike|Share Alike}}",
}
_CC_VARIANTS = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]


def _one_of(*alternatives: str) -> str:
    return "{{" + "|".join(alternatives) + "}}"


def _build_notice_template(label: str, *names: str) -> LicenseTemplate:
    return LicenseTemplate(
        f"{label} notice",
        label,
        _one_of(_LICENSED_UNDER_PREFIX, _SPDX_TAG) + _one_of(*names),
    )


def _build_gnu_template(
    short_name: str, qualifier: str, version: str
) -> LicenseTemplate:
    version_markup = _one_of(f"[[either]] [[version|v]] {version}", f"v{version}")
    publisher = "[[as published by the Free Software Foundation]]"
    full_name = f"GNU {qualifier} General Public License [[{short_name}]] {publisher} {version_markup}"
    abbreviated_name = "[[GNU]]" + _one_of(
        f"{short_name} {version_markup}", f"{short_name}v{version}"
    )
    return _build_notice_template(
        f"{short_name}-{version}", full_name, abbreviated_name
    )


def _build_cc_template(terms: str) -> LicenseTemplate:
    expanded_terms = " ".join(_CC_TERMS[term] for term in terms.split("-"))
    name = _one_of(f"CC {terms}", f"Creative Commons {expanded_terms}")
    return LicenseTemplate(
        f"cc-{terms} name", f"cc-{terms}", name + "{{2.0|2.5|3.0|4.0|license}}"
    )


TEMPLATES = (
    *PHRASE_TEMPLATES,
    LicenseTemplate("mit text", "mit", _MIT),
    LicenseTemplate("isc text", "isc", _ISC),
    LicenseTemplate("bsd-2 text", "bsd-2-clause", _BSD + "THIS SOFTWARE IS PROVIDED"),
    LicenseTemplate("bsd-3 text", "bsd-3-clause", _BSD + _BSD_NO_ENDORSEMENT),
    LicenseTemplate("apache header", "apache-2", _APACHE),
    LicenseTemplate("mpl header", "mpl-2", _MPL),
    LicenseTemplate("unlicense text", "unlicense", _UNLICENSE),
    LicenseTemplate("reservation", "all-rights-reserved", _ALL_RIGHTS_RESERVED),
    _build_notice_template("mit", "MIT {{license|licence}}"),
    LicenseTemplate("mit tag", "mit", f"{_SPDX_TAG} MIT"),
    _build_notice_template(
        "apache-2", "Apache [[License]] [[version]] {{2|v2}} [[.0]]"
    ),
    _build_notice_template("bsd-2-clause", "BSD 2-Clause", "2-Clause BSD"),
    _build_notice_template("bsd-3-clause", "BSD 3-Clause", "3-Clause BSD"),
    _build_notice_template("mpl-2", "{{MPL|Mozilla Public License}} [[version|v]] 2.0"),
    _build_notice_template("cc0", "CC0", "Creative Commons Zero"),
    *(
        _build_gnu_template(short_name, qualifier, version)
        for short_name, qualifier, versions in _GNU_VARIANTS
        for version in versions
    ),
    *map(_build_cc_template, _CC_VARIANTS),
)
