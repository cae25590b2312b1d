"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lower case, "license" spelt with an s, and single spaces for all punctuation.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "reserved",
)

# Pre-filter: sentences that contain none of these stems are skipped as unrelated to licensing.
LEGAL_STEMS = (
    "licens",
    "licenc",
    "copyright",
    "©",
    "reserved",
    "warrant",
    "permission",
    "redistribut",
    "acknowledg",
    "misrepresent",
    "distribut",
    "released",
    "available",
    "published",
    "domain",
)
# Unrecognised sentences that contain one of these keywords are flagged as unknown for manual review.
LICENSING_KEYWORD_PATTERN = r"\b(?:license[ds]?|redistribut\w+|permission)\b"

# Sentences with standard wording, each matched by a fragment that uniquely identifies it.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights-reserved": "all rights reserved",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "dedication": "(?:is|are|been|hereby) (?:dedicated to|released into|placed in(?:to)?) the public domain",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-limits": "see the license for the specific language governing permissions",
    "gnu-details": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu-copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "no-warranty": "(?:provided|distributed) .{0,120}(?:as is|without any warranty)",
}

# Matches a licence grant phrase, unless it closely follows a negation.
GRANT_PATTERN = (
    r"(?<!\b(?:not|never|no longer|isn t|aren t|cannot) (?:\w{1,12} )?)"
    r"\b(?:(?:licensed|released|distributed|published|available|modify it) under"
    r"|subject to the terms of|spdx license identifier)\b"
)

_VERSION_PREFIX_PATTERN = "(?:license )?(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
# GNU licence family -> (full name pattern, versions, terms).
_GNU_FAMILIES = {
    "GPL": ("gnu general public", ("2.0", "3.0"), "copyleft"),
    "LGPL": (
        "gnu (?:lesser|library) general public",
        ("2.0", "2.1", "3.0"),
        "weak-copyleft",
    ),
    "AGPL": ("gnu affero general public", ("3.0",), "copyleft"),
}
# Creative Commons licences: element patterns, the terms of each element combination, and versions.
_CC_ELEMENTS = {
    "BY": "by|attribution",
    "NC": "nc|non ?commercial",
    "ND": r"nd|no ?deriv\w*",
    "SA": "sa|share ?alike",
}
_CC_KINDS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_NAME_PATTERN = "cc|creative commons|creativecommons org licenses"


class LicenceRule(NamedTuple):
    """Maps a sequence of consecutive sentence ids to a licence, named by its SPDX identifier if it has one."""

    licence: str
    terms: str
    sentences: tuple[str, ...]


def _numbered(name_pattern: str, version: str) -> str:
    major, minor = version.split(".")
    version_pattern = (
        rf"{major}(?: 0|(?! \d\b))" if minor == "0" else f"{major} {minor}"
    )
    return f"(?:{name_pattern}) ?{_VERSION_PREFIX_PATTERN}{version_pattern}"


def _build_cc_pattern(kind: str) -> str:
    elements = "".join(f" (?:{_CC_ELEMENTS[element]})" for element in kind.split("-"))
    return (
        rf"(?:{_CC_NAME_PATTERN}){elements}(?! (?:{'|'.join(_CC_ELEMENTS.values())})\b)"
    )


# Licences that can be identified from a single grant sentence: licence -> (name pattern, terms).
_NAMED_LICENCES = {
    "MIT": ("mit", "permissive"),
    "ISC": ("isc", "permissive"),
    "Apache-2.0": (_numbered("apache(?: software)?", "2.0"), "permissive"),
    "BSD-2-Clause": ("bsd 2 clause|2 clause bsd|simplified bsd", "permissive"),
    "BSD-3-Clause": ("bsd 3 clause|3 clause bsd|new bsd", "permissive"),
    "MPL-2.0": (_numbered("mpl|mozilla public", "2.0"), "weak-copyleft"),
    "EPL-2.0": (_numbered("epl|eclipse public", "2.0"), "weak-copyleft"),
    "CC0-1.0": ("cc0|creative commons zero", "public-domain"),
    "Unlicense": ("unlicense", "public-domain"),
} | {
    f"CC-{kind}-{version}": (_numbered(_build_cc_pattern(kind), version), terms)
    for kind, terms in _CC_KINDS.items()
    for version in _CC_VERSIONS
}
_NAMED_GNU_LICENCES = {
    f"{family}-{version}": (_numbered(f"{family.lower()}|{full_name}", version), terms)
    for family, (full_name, versions, terms) in _GNU_FAMILIES.items()
    for version in versions
}
# Families whose versions all have the same terms, so they can be classified without a version number.
_LICENCE_FAMILIES = {
    "Apache": ("apache(?: software)? license", "permissive"),
    "BSD": ("bsd", "permissive"),
    "MPL": ("mpl|mozilla public", "weak-copyleft"),
    "EPL": ("epl|eclipse public", "weak-copyleft"),
    **{
        family: (f"{family.lower()}|{full_name}", terms)
        for family, (full_name, _, terms) in _GNU_FAMILIES.items()
    },
    **{
        f"CC-{kind}": (_build_cc_pattern(kind), terms)
        for kind, terms in _CC_KINDS.items()
    },
}

# Grant sentence id -> pattern to match in the text that follows `GRANT_PATTERN`.
GRANTS = {
    f"under-{licence}": pattern
    for licence, (pattern, _) in (
        _NAMED_LICENCES | _NAMED_GNU_LICENCES | _LICENCE_FAMILIES
    ).items()
} | {"or-later": "or (?:at your option )?(?:any )?later"}

_BSD_BASE_CLAUSES = ("bsd-grant", "bsd-source", "bsd-binary")

# Rules are applied in order and consume the sentences they match, so more specific rules must come first.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_BASE_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenceRule("BSD-3-Clause", "permissive", (*_BSD_BASE_CLAUSES, "bsd-endorsement")),
    LicenceRule("BSD-2-Clause", "permissive", _BSD_BASE_CLAUSES),
    LicenceRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenceRule("ISC", "permissive", ("isc-grant", "isc-notice")),
    LicenceRule("0BSD", "permissive", ("isc-grant", "no-warranty")),
    LicenceRule("Zlib", "permissive", ("zlib-grant", "zlib-origin", "zlib-altered")),
    LicenceRule("Unlicense", "public-domain", ("unlicense-grant",)),
    *(
        LicenceRule(f"{name}-or-later", terms, (f"under-{name}", "or-later"))
        for name, (_, terms) in _NAMED_GNU_LICENCES.items()
    ),
    *(
        LicenceRule(f"{name}-only", terms, (f"under-{name}",))
        for name, (_, terms) in _NAMED_GNU_LICENCES.items()
    ),
    *(
        LicenceRule(name, terms, (f"under-{name}",))
        for name, (_, terms) in (_NAMED_LICENCES | _LICENCE_FAMILIES).items()
    ),
    LicenceRule("Public-Domain", "public-domain", ("dedication",)),
    LicenceRule("All-Rights-Reserved", "reserved", ("rights-reserved",)),
)
