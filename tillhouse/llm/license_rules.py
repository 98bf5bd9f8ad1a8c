"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised text: lower-case words and numbers separated by single spaces, with "licence" rewritten as
"license" and "v2" as "version 2". Licences are named by their SPDX identifier where they have one.
"""

from typing import NamedTuple

# Ordered from most to least restrictive for use as training data.
CATEGORIES = (
    "proprietary",
    "noncommercial",
    "no-derivatives",
    "unknown",
    "copyleft",
    "permissive",
    "public-domain",
)

# Prefilter: every known sentence contains one of these keywords, so sentences without any can be skipped.
LICENSE_KEYWORDS = "licen copyright reserved domain permission redistribut warrant liable endorse misrepresent notice under".split()


class LicenseRule(NamedTuple):
    """A rule that assigns `license` when `sentences` appear consecutively. A name ending in ? is optional."""

    license: str
    category: str
    sentences: str


def _build_gnu_patterns(
    prefix: str, variant_pattern: str, versions: list[str]
) -> dict[str, tuple[str, str]]:
    name_pattern = (
        f"(?:gnu )?(?:{variant_pattern}general public license|{prefix.lower()})"
    )
    patterns = {}
    for version in versions:
        version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
        versioned_name_pattern = f"{name_pattern} (?:as published by the free software foundation )?(?:either )?(?:version )?{version_pattern}"
        patterns[f"{prefix}-{version}-or-later"] = (
            f"{versioned_name_pattern} (?:of the license )?or (?:at your option )?(?:any )?later"
        )
        patterns[f"{prefix}-{version}-only"] = versioned_name_pattern
    return {
        license: ("copyleft", pattern)
        for license, pattern in {**patterns, prefix: name_pattern}.items()
    }


def _build_creative_commons_patterns(
    terms: str, category: str
) -> dict[str, tuple[str, str]]:
    term_patterns = {
        "BY": "attribution",
        "NC": "non ?commercial",
        "ND": "no ?deriv\\w*",
        "SA": "share ?alike",
    }
    name_pattern = "(?:cc|creative commons)" + "".join(
        f" (?:{term.lower()}|{term_patterns[term]})" for term in terms.split("-")
    )
    version_patterns = {
        f"-{major}.0": f"(?: license)?(?: version)? {major} 0" for major in (4, 3, 2)
    }
    return {
        f"CC-{terms}{suffix}": (category, name_pattern + version_pattern)
        for suffix, version_pattern in {**version_patterns, "": ""}.items()
    }


# Licences that a single sentence can grant by name, mapped to their category and name pattern. Longest names first.
_LICENSE_NAME_PATTERNS = {
    **_build_gnu_patterns("AGPL", "affero ", ["3.0"]),
    **_build_gnu_patterns("LGPL", "(?:lesser|library) ", ["3.0", "2.1", "2.0"]),
    **_build_gnu_patterns("GPL", "", ["3.0", "2.0"]),
    **_build_creative_commons_patterns("BY-NC-ND", "noncommercial"),
    **_build_creative_commons_patterns("BY-NC-SA", "noncommercial"),
    **_build_creative_commons_patterns("BY-NC", "noncommercial"),
    **_build_creative_commons_patterns("BY-ND", "no-derivatives"),
    **_build_creative_commons_patterns("BY-SA", "copyleft"),
    **_build_creative_commons_patterns("BY", "permissive"),
    "CC0-1.0": ("public-domain", "(?:creative commons )?(?:cc0|cc zero)"),
    "Apache-2.0": ("permissive", "apache (?:software )?(?:license )?(?:version )?2"),
    "MIT": ("permissive", "mit"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|revised|modified) bsd)",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSD": ("permissive", "bsd"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSL-1.0": ("permissive", "(?:boost software license|bsl 1 0)"),
    "MPL-2.0": ("copyleft", "(?:mozilla public license|mpl) (?:version )?2"),
    "EPL-2.0": ("copyleft", "(?:eclipse public license|epl) (?:version )?2"),
    "GFDL": ("copyleft", "(?:gnu free documentation license|gfdl)"),
    "Unlicense": ("public-domain", "unlicense"),
}

_GRANT_PATTERN = (
    "(?:(?<!not )(?<!never )(?<!longer )(?:licensed|released|distributed|available|published|provided|modify it)"
    "(?: to you)? under|(?:governed by|subject to)(?=.{0,200} license)|spdx license identifier|^license) "
    "(?:the terms (?:and conditions )?of )?(?:the |an? )?"
)

# Order matters: a sentence is labelled with the first pattern that matches it.
SENTENCE_PATTERNS = {
    **{
        f"grants-{license}": f"{_GRANT_PATTERN}{name}"
        for license, (_, name) in _LICENSE_NAME_PATTERNS.items()
    },
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice .{0,200}shall be included in all copies",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd-permission": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "origin of this software must not be misrepresented",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "unlicense-release": "free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "gnu-no-warranty": "distributed in the hope that it will be useful but without any warranty",
    "as-is": "provided .{0,200}as is .{0,200}warrant(?:y|ies)",
    "no-liability": "in no event (?:shall|will) .{0,200} liable",
    "no-copying": "(?:no part of .{0,200} may|may not) be (?:reproduced|copied) .{0,200}without .{0,200}permission",
    "all-rights-reserved": "all rights reserved",
    "grants-other": "(?<!not )(?<!never )(?<!longer )licensed under|spdx license identifier",
    "copyright": "^copyright",
}

# Rules are applied in order, and each consumes the sentences it matches. This stops BSD-3-Clause from also matching
# as BSD-2-Clause, and "All rights reserved" in the header of an open licence from being classified as proprietary.
_OPTIONAL_HEADER = "all-rights-reserved? copyright?"
RULES = [
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        f"{_OPTIONAL_HEADER} bsd-permission bsd-source bsd-binary bsd-endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        f"{_OPTIONAL_HEADER} bsd-permission bsd-source bsd-binary",
    ),
    LicenseRule("MIT", "permissive", f"{_OPTIONAL_HEADER} mit-permission mit-notice"),
    LicenseRule("MIT-0", "permissive", f"{_OPTIONAL_HEADER} mit-permission as-is"),
    LicenseRule("ISC", "permissive", f"{_OPTIONAL_HEADER} isc-permission as-is?"),
    LicenseRule(
        "Zlib",
        "permissive",
        f"{_OPTIONAL_HEADER} as-is? no-liability? zlib-permission zlib-origin",
    ),
    LicenseRule("Unlicense", "public-domain", "unlicense-release"),
    *(
        LicenseRule(license, category, f"{_OPTIONAL_HEADER} grants-{license}")
        for license, (category, _) in _LICENSE_NAME_PATTERNS.items()
    ),
    LicenseRule("Public-Domain", "public-domain", "public-domain"),
    LicenseRule("Unrecognised", "unknown", "grants-other"),
    LicenseRule("Unrecognised", "unknown", "mit-permission"),
    LicenseRule("Unrecognised", "unknown", "bsd-permission"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all-rights-reserved"),
    LicenseRule("All-Rights-Reserved", "proprietary", "no-copying"),
]
