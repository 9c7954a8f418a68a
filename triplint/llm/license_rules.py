"""Sentence patterns for well-known licences and notices, and the rules that map sentence sequences to licences.

Patterns are regular expressions over normalised sentences: lowercase, with one space between alphanumeric tokens, and
``licence`` spelled ``license``. They match distinctive phrases from the published licence texts.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. ``sentences`` lists sentence ids in their required order; a ``?`` suffix makes one optional."""

    license: str
    category: str
    sentences: str


class LicenseCatalogue(NamedTuple):
    """Sentence patterns and rules. If several match at the same position, the first one listed takes precedence."""

    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]
    cues: tuple[
        str, ...
    ]  # Pre-filter keywords: every known sentence contains one, so others skip normalisation.


_GRANT_PATTERN = (
    "(?:(?:licensed|released|distributed|available|published|provided|modify it|to you) under (?:the terms of )?"
    "(?:the |an? )?|spdx license identifier |license )"
)
_VERSION_PATTERN = "(?:license )?(?:version |v ?)?"


def _build_gnu_pattern(variant: str, abbreviation: str, version: str) -> str:
    full_name = f"gnu {variant}general public license (?:as published by the free software foundation )?(?:either )?"
    return f"(?:{full_name}|(?:gnu )?{abbreviation} ?){_VERSION_PATTERN}{version}"


# Creative Commons licence terms: abbreviation -> pattern for the full name.
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:ative)?s",
}
_CC_CATEGORIES = {
    "by nc nd": "non_commercial",
    "by nc sa": "non_commercial",
    "by nc": "non_commercial",
    "by nd": "no_derivatives",
    "by sa": "copyleft",
    "by": "permissive",
}


def _build_cc_license(terms: str, version: str) -> tuple[str, str, str]:
    terms_pattern = " ".join(f"(?:{term}|{_CC_TERMS[term]})" for term in terms.split())
    name_pattern = f"(?:cc|creative commons) {terms_pattern} {_VERSION_PATTERN}{version.replace('.', ' ')}"
    return (
        f"CC-{terms.upper().replace(' ', '-')}-{version}",
        _CC_CATEGORIES[terms],
        name_pattern,
    )


# Licences that a single sentence can grant by name: (SPDX identifier, category, name pattern).
_NAMED_LICENSES = (
    ("Apache-2.0", "permissive", f"apache (?:software )?{_VERSION_PATTERN}2"),
    ("MIT", "permissive", "mit(?: license|$)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("ISC", "permissive", "isc"),
    ("MPL-2.0", "copyleft", f"(?:mozilla public|mpl) {_VERSION_PATTERN}2"),
    ("AGPL-3.0", "copyleft", _build_gnu_pattern("affero ", "agpl", "3")),
    ("LGPL-3.0", "copyleft", _build_gnu_pattern("lesser ", "lgpl", "3")),
    ("LGPL-2.1", "copyleft", _build_gnu_pattern("lesser ", "lgpl", "2 1")),
    ("GPL-3.0", "copyleft", _build_gnu_pattern("", "gpl", "3")),
    ("GPL-2.0", "copyleft", _build_gnu_pattern("", "gpl", "2")),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
    *(
        _build_cc_license(terms, version)
        for terms in _CC_CATEGORIES
        for version in ("4.0", "3.0")
    ),
)

_SENTENCE_PATTERNS = {
    "denial": "(?:not|never|no longer) (?:licensed|released|distributed|available|published|provided) under",
    **{
        f"grant_{spdx_id}": _GRANT_PATTERN + name_pattern
        for spdx_id, _, name_pattern in _NAMED_LICENSES
    },
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "software_as_is": "(?:the|this) software is provided (?:by [a-z0-9 ]{1,80} )?as is",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "mpl_notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense_notice": "this is free and unencumbered software released into the public domain",
    "rights_reserved": "all rights reserved",
    "other_grant": "(?:licensed under|spdx license identifier)",
}

_BSD_CLAUSES = "bsd_permission bsd_source bsd_binary"
_GRANT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement software_as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd_endorsement software_as_is?"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_CLAUSES} software_as_is?"),
    LicenseRule("MIT", "permissive", "mit_permission mit_notice software_as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_permission software_as_is"),
    LicenseRule("ISC", "permissive", "isc_permission software_as_is?"),
    LicenseRule("MPL-2.0", "copyleft", "mpl_notice"),
    LicenseRule("Unlicense", "public_domain", "unlicense_notice software_as_is?"),
    *(
        LicenseRule(spdx_id, category, f"grant_{spdx_id}")
        for spdx_id, category, _ in _NAMED_LICENSES
    ),
)

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "unknown",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

CATALOGUE = LicenseCatalogue(
    _SENTENCE_PATTERNS,
    (
        # "All rights reserved" directly before a grant is part of that licence's copyright line.
        *(
            rule._replace(sentences=f"rights_reserved? {rule.sentences}")
            for rule in _GRANT_RULES
        ),
        LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
        LicenseRule("Unrecognised", "unknown", "other_grant"),
    ),
    ("licen", "under", "software", "copyright", "redistribution", "reserved"),
)
