"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

# Prefilter: a sentence is classified only if its lowercase form contains one of these stems.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "distribut",
    "warrant",
    "liable",
    "advertising materials",
    "public domain",
    "creative commons",
    "creativecommons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "released under",
    "available under",
    "vorbehalten",
    "réservés",
    "reservados",
)

# Grant phrases that precede a licence name, such as "licensed under".
_GRANT_PHRASE_PATTERN = (
    r"\b(?<!not |never |no longer )(?:(?:licensed|released|distributed|published|available"
    r"|provided|offered|modify it) under|governed by|subject to|covered by|^license)\b"
)

# (pattern, replacement) pairs that normalise spelling in lowercase, space-separated alphanumeric text.
NORMALIZATION_RULES = (
    (r"\blicenc", "licens"),
    (r"\bcreative ?commons(?: org (?:licenses|publicdomain))?", "cc"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bcc (?:zero|0)\b", "cc0"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
    (r"\b(?:lesser|library) (?:general public license|gpl)\b", "lgpl"),
    (r"\baffero (?:general public license|gpl)\b", "agpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"(?<=gpl)v?(?=\d)| (?:version|ver|v) ?(?=\d)", " "),
    (r" as published by the free software foundation(?: either)?", ""),
    # Tag grant phrases once so that each licence pattern does not have to search for them again.
    (_GRANT_PHRASE_PATTERN, "$0 GRANT"),
)

_GRANT_PREFIX = r"GRANT(?: \w+){0,6}? "
_OR_LATER_PATTERN = r"(?: of the license)? or(?: at your option)?(?: any)? later"

_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _words(license_id: str) -> str:
    """Build a regex for the normalised form of an ID like ``GPL-2.0``; a trailing 0 is optional."""
    pattern = (
        license_id.lower().replace("-", " ").replace(".0", "(?: 0)?+").replace(".", " ")
    )
    return rf"{pattern}(?! ?\d)"


# Name patterns for licences that a single sentence can grant, keyed by SPDX ID where one exists.
LICENSE_NAME_PATTERNS = {
    **{
        f"{family}-{v}-or-later": _words(f"{family}-{v}") + _OR_LATER_PATTERN
        for family, v in _GNU_VERSIONS
    },
    **{f"{family}-{v}-only": _words(f"{family}-{v}") for family, v in _GNU_VERSIONS},
    **{f"CC-{t}-{v}": _words(f"CC-{t}-{v}") for t in _CC_TERMS for v in _CC_VERSIONS},
    "CC0-1.0": "cc0",
    "Apache-2.0": "apache(?: software)?(?: license)? 2",
    "MIT": "(?:mit|expat)(?: style)?(?: license|$)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "ISC": "isc(?: license|$)",
    "MPL-2.0": "mpl 2",
    "EPL-2.0": "epl 2",
    "BSL-1.0": "boost software license",
    "Zlib": "zlib license",
    "Unlicense": "unlicense",
}

# Start and end markers of full licence texts, as (title pattern, closing sentence ID).
FULL_TEXT_MARKERS = {
    "Apache-2.0": ("apache license 2 0 january 2004", "apache-end"),
    "GPL-1.0-only": ("gnu gpl 1 february 1989", "gnu-end"),
    "GPL-2.0-only": ("gnu gpl 2 june 1991", "gnu-end"),
    "GPL-3.0-only": ("gnu gpl 3 29 june 2007", "gnu-end"),
    "LGPL-2.0-only": ("gnu lgpl 2 june 1991", "gnu-end"),
    "LGPL-2.1-only": ("gnu lgpl 2 1 february 1999", "gnu-end"),
    "LGPL-3.0-only": ("gnu lgpl 3 29 june 2007", "lgpl-3-end"),
    "AGPL-3.0-only": ("gnu agpl 3 19 november 2007", "gnu-end"),
    "GFDL-1.2-only": ("gnu free documentation license 1 2 november 2002", "gfdl-end"),
    "GFDL-1.3-only": ("gnu free documentation license 1 3 3 november 2008", "gfdl-end"),
    "MPL-1.1": ("^mpl 1 1$", "mpl-1-end"),
    "MPL-2.0": ("^mpl 2 0$", "mpl-2-end"),
    "PSF-2.0": ("^python software foundation license 2$", "psf-end"),
    "Artistic-1.0": ("^the artistic license$", "as-is"),
}

# Patterns keyed by sentence ID. Order matters: a sentence gets the ID of the first that matches.
SENTENCE_PATTERNS = {
    **{
        f"grant:{name}": rf"{_GRANT_PREFIX}{pattern}\b"
        for name, pattern in LICENSE_NAME_PATTERNS.items()
    },
    **{f"title:{name}": title for name, (title, _) in FULL_TEXT_MARKERS.items()},
    "apache-end": "by reason of your accepting any such warranty or additional liability",
    "gnu-end": "to sign a copyright disclaimer for the",
    "lgpl-3-end": "permanent authorization for you to choose that version for the library",
    "gfdl-end": "to permit their use in free software",
    "mpl-1-end": "a recipient may use your version of this file under either the mpl",
    "mpl-2-end": "^this source code form is incompatible with secondary licenses",
    "psf-end": "by copying installing or otherwise using python licensee agrees",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "above copyright notice and this permission notice.{0,40} shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "unlicense-release": "free and unencumbered software released into the public domain",
    "unlicense-freedom": "anyone is free to copy modify publish use compile sell or distribute",
    "as-is": r"\b(?:provided|distributed)\b.{0,80}\bas is\b",
    "no-liability": r"\bin no event (?:shall|will)\b.{0,100}\bliable\b",
    "no-warranty": "in the hope that it will be useful but without any warranty",
    "license-copy": "(?:you (?:should have received|may obtain)|if) a copy of the",
    "see-license": r"^see the(?: gnu)? (?:license|[al]?gpl)\b",
    "public-domain": r"(?<!not )\b(?:released|placed|dedicated) (?:into|in|to) the public domain",
    "rights-reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados",
    "copyright": r"^copyright\b",
    "other-grant": rf"\blicensed under GRANT|{_GRANT_PREFIX}(?:license|[al]?gpl|cc by)\b",
}

# Rules in priority order, each a sequence of sentence IDs. "?" marks an optional sentence, and
# "..." matches any sentences in between. Matched sentences are consumed and hidden from later
# rules, so the sample notice inside a full licence text does not count as a grant.
LICENSE_RULES = (
    *(
        (name, f"title:{name} ... {end_id}")
        for name, (_, end_id) in FULL_TEXT_MARKERS.items()
    ),
    *((name, f"title:{name} copyright|unknown") for name in FULL_TEXT_MARKERS),
    (
        "BSD-4-Clause",
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    ("BSD-3-Clause", "bsd-permission bsd-source bsd-binary bsd-endorsement"),
    ("BSD-2-Clause", "bsd-permission bsd-source bsd-binary as-is"),
    ("MIT", "mit-permission mit-notice as-is?"),
    ("ISC", "isc-permission as-is"),
    ("Unlicense", "unlicense-release unlicense-freedom"),
    *((name, f"grant:{name}") for name in LICENSE_NAME_PATTERNS),
    ("LicenseRef-Public-Domain", "public-domain"),
    ("LicenseRef-Unknown", "other-grant|mit-permission|bsd-permission|isc-permission"),
    ("LicenseRef-All-Rights-Reserved", "rights-reserved"),
)

# Sentences treated as part of the licence that immediately follows them.
PREAMBLE_SENTENCE_IDS = ("copyright", "rights-reserved")
