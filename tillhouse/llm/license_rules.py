"""Sentence patterns for licence detection, and rules that map sentence sequences to licences."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES

# A sentence counts as legal text if it contains any of these keywords. Every known sentence contains one.
LEGAL_KEYWORDS = (
    "licen, copyright, ©, rights, permission, redistribut, warrant, liable, public domain, creative commons, cc by, "
    "cc-by, cc0, gpl, released under, distributed under, advertising, misrepresent, unencumbered, non-commercial"
).split(", ")

_LICENSED_UNDER = (
    "(?<!not |never |longer )"
    "(?:(?:licensed|released|distributed|published|provided|available|shared|modify it|file to you) under"
    "|(?:governed|covered) by) (?:the terms (?:and conditions )?of )?(?:both |either (?:of )?)?(?:the |an? )?"
)
_LICENSE_PREFIX = (
    f"(?:{_LICENSED_UNDER}|spdx license identifier |(?<=^ )license (?:identifier )?)"
)
_VERSION = "(?:version |v ?)?"
_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = "(?:of the license )?or (?:at your option )?(?:any )?later"

# Name pattern and category for each licence family.
_GNU = {
    "AGPL": ("(?:gnu )?(?:affero general public license |agpl ?)", COPYLEFT),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license |lgpl ?)",
        WEAK_COPYLEFT,
    ),
    "GPL": ("(?:gnu )?(?:general public license |gpl ?)", COPYLEFT),
}
_VERSIONED = {
    "Apache": ("apache (?:software )?(?:license )?", PERMISSIVE),
    "BSL": ("(?:boost software license|bsl) ", PERMISSIVE),
    "MPL": ("(?:mozilla public license|mpl) ", WEAK_COPYLEFT),
    "EPL": ("(?:eclipse public license|epl) ", WEAK_COPYLEFT),
}
_NC = "(?:nc|non ?commercial) "
_ND = "(?:nd|no ?deriv(?:ative)?s) "
_SA = "(?:sa|share ?alike) "
_CREATIVE_COMMONS = {
    "CC-BY-NC-ND": (_NC + _ND, RESTRICTED),
    "CC-BY-NC-SA": (_NC + _SA, RESTRICTED),
    "CC-BY-NC": (_NC, RESTRICTED),
    "CC-BY-ND": (_ND, RESTRICTED),
    "CC-BY-SA": (_SA, COPYLEFT),
    "CC-BY": ("", PERMISSIVE),
}
_CC = "(?:cc|creative commons) (?:by|attribution) "
_FAMILIES = (
    _GNU
    | _VERSIONED
    | {
        name: (_CC + terms, category)
        for name, (terms, category) in _CREATIVE_COMMONS.items()
    }
)

# A grant sentence may list several licences, e.g. "MIT or Apache 2.0". Each is treated as a separate grant.
GRANT_PATTERN = f" {_LICENSE_PREFIX}"
_ANY_LICENSE_NAME = "|".join(
    [*(pattern for pattern, _ in _FAMILIES.values()), "(?:mit|isc|bsd|cc0|unlicense) "]
)
ADDITIONAL_GRANT_REPLACEMENT = (
    f" (?:and|or) (?:under )?(?=(?:the )?(?:{_ANY_LICENSE_NAME}))",
    " licensed under ",
)

# (sentence ID, regex) pairs matched against normalised text. The first match takes precedence; $1 is the version.
SENTENCE_PATTERNS = (
    *[
        (
            f"{name}_OR_LATER:$1",
            rf"{_LICENSE_PREFIX}{pattern}{_FSF}{_VERSION}(\d\.\d) {_OR_LATER}",
        )
        for name, (pattern, _) in _GNU.items()
    ],
    *[
        (f"{name}:$1", rf"{_LICENSE_PREFIX}{pattern}{_FSF}{_VERSION}(\d\.\d)")
        for name, (pattern, _) in _FAMILIES.items()
    ],
    *[
        (name, rf"{_LICENSE_PREFIX}(?={pattern})\S+")
        for name, (pattern, _) in _FAMILIES.items()
    ],
    (
        "MPL:$1",
        rf"subject to the terms of the mozilla public license {_VERSION}(\d\.\d)",
    ),
    ("Apache:$1", r"(?<=^ )apache license version (\d\.\d) january 2004"),
    *[
        (f"{name}:$1", rf"(?<=^ ){pattern}version (\d\.\d) (?:\d+ )?[a-z]+ \d{{4}}")
        for name, (pattern, _) in _GNU.items()
    ],
    ("MIT_0_NAMED", rf"{_LICENSE_PREFIX}mit (?:0\.0|no attribution)"),
    ("MIT_NAMED", f"{_LICENSE_PREFIX}(?:mit|expat)"),
    ("ISC_NAMED", f"{_LICENSE_PREFIX}isc"),
    (
        "BSD_NAMED:$1$2",
        rf"{_LICENSE_PREFIX}(?:bsd ([234])\.0 clause|([234])\.0 clause bsd)",
    ),
    ("BSD_NAMED:3", f"{_LICENSE_PREFIX}(?:new|modified|revised) bsd"),
    ("BSD_NAMED:2", f"{_LICENSE_PREFIX}simplified bsd"),
    ("BSD_NAMED", f"{_LICENSE_PREFIX}bsd"),
    ("CC0_NAMED", f"{_LICENSE_PREFIX}(?:cc0|creative commons (?:zero|cc0))"),
    ("UNLICENSE_NAMED", f"{_LICENSE_PREFIX}unlicense"),
    (
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "MIT_NOTICE",
        "the above copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "ISC_GRANT",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    ),
    (
        "BSD_GRANT",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD_SOURCE",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD_BINARY",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BSD_ENDORSEMENT",
        "be used to endorse or promote products derived from this software without specific prior",
    ),
    (
        "ZLIB_GRANT",
        "permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("ZLIB_ORIGIN", "the origin of this software must not be misrepresented"),
    ("ZLIB_ALTERED", "altered source versions must be plainly marked as such"),
    (
        "UNLICENSE_RELEASE",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "UNLICENSE_GRANT",
        "anyone is free to copy modify publish use compile sell or distribute this software",
    ),
    (
        "DEDICATION",
        "(?<!not |never )(?:dedicated|released|placed) (?:in|into|to) the public domain",
    ),
    ("AS_IS", "software is provided (?:by (?:[a-z0-9.]+ ){1,12})?as is"),
    ("RIGHTS_RESERVED", "all rights reserved"),
    ("COPYRIGHT", r"copyright (?:c |copyright )?(?:19|20)\d\d"),
)


class LicenseRule(NamedTuple):
    """Maps a sequence of ``sentences`` to a ``license``. ``#`` captures a version and ``$1`` references it."""

    license: str
    category: str
    sentences: str


# Licences use SPDX identifiers. A rule consumes the sentences it matches, so longer overlapping rules come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("BSD-$1-Clause", PERMISSIVE, "BSD_NAMED:#"),
    LicenseRule("LicenseRef-BSD-Unversioned", PERMISSIVE, "BSD_NAMED"),
    LicenseRule("MIT", PERMISSIVE, "MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", PERMISSIVE, "MIT_GRANT AS_IS"),
    LicenseRule("MIT", PERMISSIVE, "MIT_NAMED"),
    LicenseRule("MIT-0", PERMISSIVE, "MIT_0_NAMED"),
    LicenseRule("ISC", PERMISSIVE, "ISC_GRANT AS_IS"),
    LicenseRule("ISC", PERMISSIVE, "ISC_NAMED"),
    LicenseRule("Zlib", PERMISSIVE, "ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "UNLICENSE_RELEASE UNLICENSE_GRANT"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "UNLICENSE_NAMED"),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "CC0_NAMED"),
    LicenseRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, "DEDICATION"),
    *[
        LicenseRule(f"{name}-$1-or-later", category, f"{name}_OR_LATER:#")
        for name, (_, category) in _GNU.items()
    ],
    *[
        LicenseRule(f"{name}-$1" + "-only" * (name in _GNU), category, f"{name}:#")
        for name, (_, category) in _FAMILIES.items()
    ],
    *[
        LicenseRule(f"LicenseRef-{name}-Unversioned", category, name)
        for name, (_, category) in _FAMILIES.items()
    ],
)

# Many licence texts start with "All rights reserved", so this rule applies only when no other licence matches.
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "LicenseRef-All-Rights-Reserved", PROPRIETARY, "RIGHTS_RESERVED"
)
