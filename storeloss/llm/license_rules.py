"""Patterns for known license sentences, and rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercase words and numbers with one space around each, so
"Version 2.0" becomes " version 2 0 ". Licenses are named by their SPDX identifiers.
"""

# Prefilter substrings. Every known or suspected license sentence contains at least one.
KEYWORDS = (
    "licens licenc copyright © rights permission redistribut warrant liable domain endorse"
    " advertising under subject governed covered"
).split()

# Words that flag an unrecognized sentence for manual review.
LICENSE_HINT_PATTERN = (
    " (licens(e|ed|es|ing)|copyrighted|redistribut\\w+|public domain) "
)

# The phrase that precedes the license name in a one-sentence grant.
GRANT_PREFIX_PATTERN = (
    "(?<! not)(?<! never)(?<! longer)"
    " (?:(?:licensed|released|distributed|published|available|provided|offered|modify it) under"
    "|(?:subject to|governed by|covered by)|spdx license identifier)"
    "(?: the terms(?: and conditions)? of)?(?: the| a| an)?"
)

# Arbitrary text within a known sentence, such as the names of the copyright holders. Its length is
# bounded so that matching takes linear time even in a text without periods.
_GAP_PATTERN = "(?:.{0,300} )?"
_OR_LATER_PATTERN = f"(?= {_GAP_PATTERN}or (?:at your option )?(?:any )?later )"

_GNU_FAMILIES = {
    "AGPL": ("(?:affero general public|agpl)", ("3.0",)),
    "LGPL": ("(?:(?:lesser|library) general public|lgpl)", ("2.1", "2.0", "3.0")),
    "GPL": ("(?:general public|gpl)", ("1.0", "2.0", "3.0")),
    "GFDL": ("(?:free documentation|g?fdl)", ("1.1", "1.2", "1.3")),
}
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv\\w*(?: works)?)",
}
_CC_LICENSE_TYPES = ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY")
_CC_VERSIONS = ("1.0", "2.5", "2.0", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    minor_pattern = "(?: 0|(?! \\d ))" if minor == "0" else f" {minor}"
    return f"(?: license)?(?: version)? {major}{minor_pattern}"


def _build_gnu_patterns() -> dict[str, str]:
    patterns = {}
    for family, (name_pattern, versions) in _GNU_FAMILIES.items():
        name_pattern = f"(?:gnu )?{name_pattern}"
        fsf_pattern = (
            "(?: license as published by the free software foundation)?(?: either)?"
        )
        for version in versions:
            versioned_pattern = (
                name_pattern + fsf_pattern + _build_version_pattern(version)
            )
            patterns[f"{family}-{version}-or-later"] = (
                versioned_pattern + _OR_LATER_PATTERN
            )
            patterns[f"{family}-{version}-only"] = versioned_pattern
        patterns[family] = name_pattern
    return patterns


def _build_cc_patterns() -> dict[str, str]:
    patterns = {}
    for license_type in _CC_LICENSE_TYPES:
        name_pattern = " ".join(
            ["(?:cc|creative commons)", *map(_CC_TERMS.get, license_type.split("-"))]
        )
        patterns |= {
            f"CC-{license_type}-{version}": name_pattern
            + _build_version_pattern(version)
            for version in _CC_VERSIONS
        }
        patterns[f"CC-{license_type}"] = name_pattern
    return patterns


# Each license's name as written in a one-sentence grant. The first matching pattern is used.
_LICENSE_NAME_PATTERNS = {
    "MIT": "(?:mit|expat)",
    "ISC": "isc",
    "Apache-2.0": "apache(?: software)?" + _build_version_pattern("2.0"),
    "Apache-1.1": "apache(?: software)?" + _build_version_pattern("1.1"),
    "BSD-4-Clause": "(?:bsd 4 clause|4 clause bsd|original bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "BSD": "bsd",
    "BSL-1.0": "(?:boost software|bsl)" + _build_version_pattern("1.0"),
    "MPL-2.0": "(?:mozilla public|mpl)" + _build_version_pattern("2.0"),
    "MPL-1.1": "(?:mozilla public|mpl)" + _build_version_pattern("1.1"),
    "EPL-2.0": "(?:eclipse public|epl)" + _build_version_pattern("2.0"),
    "EPL-1.0": "(?:eclipse public|epl)" + _build_version_pattern("1.0"),
    "CC0-1.0": "(?:(?:creative commons )?cc ?0|creative commons zero)",
    "Unlicense": "unlicense",
    **_build_gnu_patterns(),
    **_build_cc_patterns(),
}

# Patterns keyed by sentence ID. A sentence gets the ID of the first pattern it matches.
GRANT_PATTERNS = {
    f"Grant:{license_id}": f"{GRANT_PREFIX_PATTERN} {name_pattern} "
    for license_id, name_pattern in _LICENSE_NAME_PATTERNS.items()
}
CLAUSE_PATTERNS = {
    "MitPermission": " permission is hereby granted free of charge to any person obtaining a copy ",
    "MitNotice": f" the above copyright notice and this permission notice {_GAP_PATTERN}shall be included ",
    "IscPermission": " permission to use copy modify and (?:or )?distribute this software for any"
    " purpose with or without fee is hereby granted provided that ",
    "BsdPermission": " redistribution and use in source and binary forms with or without"
    " modification are permitted provided that ",
    "BsdSource": " redistributions of source code must retain the above copyright notice ",
    "BsdBinary": " redistributions in binary form must reproduce the above copyright notice ",
    "BsdAdvertising": " all advertising materials mentioning features or use of this software ",
    "BsdEndorsement": " be used to endorse or promote products derived from this software ",
    "ApacheCopy": " you may obtain a copy of the license at ",
    "ApacheAsIs": " distributed under the license is distributed on an as is basis ",
    "ApacheSee": " see the license for the specific language governing ",
    "GnuNoWarranty": " in the hope that it will be useful but without any warranty ",
    "GnuSee": " see the gnu (?:\\w+ )?general public license for more details ",
    "GnuCopy": " you should have received a copy of the gnu (?:\\w+ )?general public license ",
    "Unencumbered": " this is free and unencumbered software released into the public domain ",
    "PublicDomain": "(?<! not) (?:is|released|placed|dedicated) (?:in|into|to) the public domain ",
    "AsIs": f" is provided (?:by {_GAP_PATTERN})?as is {_GAP_PATTERN}warrant",
    "NoLiability": f" in no event shall {_GAP_PATTERN}be liable for ",
    "AllRightsReserved": " all rights reserved ",
    "Copyright": " copyright (?:c |copyright )?\\d{4} ",
}

# Licenses and the consecutive sentence IDs that identify them. Rules are applied in order and
# consume the sentences they match, so a longer license does not also match a rule for its prefix.
RULES = (
    ("BSD-4-Clause", "BsdPermission BsdSource BsdBinary BsdAdvertising BsdEndorsement"),
    ("BSD-3-Clause", "BsdPermission BsdSource BsdBinary BsdEndorsement"),
    ("BSD-2-Clause", "BsdPermission BsdSource BsdBinary"),
    ("MIT", "MitPermission MitNotice"),
    ("MIT-0", "MitPermission AsIs"),
    ("ISC", "IscPermission"),
    ("Unlicense", "Unencumbered"),
    ("$1", "Grant:(\\S+)"),
    ("Public-Domain", "PublicDomain"),
    ("All-Rights-Reserved", "AllRightsReserved"),
)

# "All rights reserved" in a license's copyright header does not make the text proprietary.
PREAMBLE_PATTERN = (
    "(?:Copyright AllRightsReserved |AllRightsReserved (?=\\w+Permission ))?"
)

# License ID prefixes for each category, from most to least restrictive.
CATEGORY_PATTERNS = {
    "proprietary": "All-Rights-Reserved",
    "restricted": "CC-BY-N[CD]",
    "copyleft": "[AL]?GPL|GFDL|MPL|EPL|CC-BY-SA",
    "permissive": "MIT|ISC|Apache|BSD|BSL|CC-BY",
    "public_domain": "CC0|Unlicense|Public-Domain",
}
