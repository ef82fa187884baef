"""Licence detection rules. Each table is an ordered sequence of (result, Java regex) pairs."""

# A sentence with one of these keywords gets an ID in the sequence even if it matches no pattern.
NOTICE_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "redistribut",
    "permission",
    "warrant",
    "liable",
    "advertising",
    "domain",
    "under",
)

# Prefilter keywords, matched against the lowercased sentence. Every grant phrase must contain one.
# They are single words because a line break may occur anywhere in a phrase.
LEGAL_KEYWORDS = (*NOTICE_KEYWORDS, "covered", "governed", "subject")

# Sentence normalisation: strip punctuation and articles, abbreviate licence names, and format
# version numbers like "2.0".
NORMALIZATION_RULES = (
    (" copyright ", r"©"),
    (" or later ", r"(?<=\d)\+"),
    (" ", r"(?<!\d)\.|\.(?!\d)"),
    (" ", r"[^\p{L}\d.]+"),
    ("license", r"licence"),
    ("", r"\b(?:the|an?|gnu) "),
    ("gpl", r"general public license"),
    ("agpl", r"affero gpl"),
    ("lgpl", r"(?:lesser|library) gpl"),
    ("gfdl", r"free documentation license"),
    ("mpl", r"mozilla public license"),
    ("epl", r"eclipse public license"),
    ("cc", r"creative commons"),
    ("cc0", r"cc zero"),
    ("by", r"attribution"),
    ("nc", r"non ?commercial"),
    ("sa", r"share ?alike"),
    ("nd", r"no ?deriv\w*(?: works)?"),
    (" ", r"(?<=gpl)v?(?=\d)"),
    ("", r"\b(?:version |v ?)(?=\d)"),
    ("$1.0", r"(?<!\S)(\d)(?!\S| clause)"),
)

# Phrases that introduce a licence grant.
_GRANT_PATTERN = (
    r"(?<!not |no longer |never |not be )\b(?:"
    r"(?:licensed|released|distributed|published|available|provided|shared|to you"
    r"|modify it|modify this document) under"
    r"|governed by|covered by|subject to terms of|file are subject to"
    r"|spdx license identifier|^license)"
)
GRANT_PREFIX_PATTERN = rf"{_GRANT_PATTERN} "


def _build_grant_pattern(name_pattern: str) -> str:
    """Build a regex that matches a licence name shortly after a grant phrase."""
    return rf"(?<!\S)(?:{name_pattern})(?!\S)(?<={_GRANT_PATTERN} .{{0,120}})"


# IDs for normalised sentences. They are uppercased and hyphenated in the ID sequence.
SENTENCE_PATTERNS = (
    (
        "mit grant",
        r"permission is hereby granted free of charge to any person obtaining copy",
    ),
    (
        "mit notice",
        r"above copyright notice and this permission notice .{0,40}shall be included",
    ),
    (
        "boost grant",
        r"permission is hereby granted free of charge to any person or organization",
    ),
    ("boost notice", r"copyright notices in software and this entire statement"),
    (
        "isc grant",
        r"permission to use copy modify and (?:or )?distribute this software for any",
    ),
    (
        "isc notice",
        r"above copyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd grant",
        r"redistribution and use in source and binary forms .{0,40}are permitted",
    ),
    (
        "bsd source",
        r"redistributions of source code must retain (?:above )?copyright notice",
    ),
    (
        "bsd binary",
        r"redistributions in binary form must reproduce (?:above )?copyright notice",
    ),
    (
        "bsd advertising",
        r"all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd endorse",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "zlib grant",
        r"permission is granted to anyone to use this software for any purpose",
    ),
    ("unlicense", r"free and unencumbered software released into public domain"),
    (
        "public domain",
        r"(?:(?:dedicated|released|placed) (?:to|in|into)|work is in) public domain",
    ),
    ("apache $1", _build_grant_pattern(r"apache (?:software )?(?:license )?(\d\.\d)")),
    (
        "$1 $2",
        _build_grant_pattern(r"([al]?gpl|gfdl)(?: (?!or |and )[a-z]+){0,8}? (\d\.\d)"),
    ),
    ("$2 $1", _build_grant_pattern(r"(\d\.\d) of ([al]?gpl|gfdl)")),
    ("$1 $2", _build_grant_pattern(r"([me]pl) (?:license )?(\d\.\d)")),
    ("$0", _build_grant_pattern(r"cc by(?: nc)?(?: sa| nd)?(?: \d\.\d)?")),
    ("bsd $1$2", _build_grant_pattern(r"bsd ([234]) clause|([234]) clause bsd")),
    (
        "$0",
        _build_grant_pattern(
            r"mit(?= license| style| or | and |$)|isc|zlib|cc0|unlicense"
        ),
    ),
    ("$0", _build_grant_pattern(r"apache|[al]?gpl|gfdl|[me]pl|bsd")),
    (
        "title $1 $2",
        r"\b([al]?gpl|gfdl|apache) (?:license )?(\d\.\d) (?:[\d.]+ )?[a-z]+ \d{4}\b",
    ),
    ("title $1 $2", r"^([me]pl) (\d\.\d)$"),
    ("artistic$1", r"^artistic license( \d\.\d)?$"),
    ("or later", r"\bor (?:at your option )?(?:any )?later\b"),
    (
        "other grant",
        r"(?<!not |no longer )(?:licensed under|spdx license identifier)(?!.{0,120}<)",
    ),
    ("as is", r"\b(?:provided|distributed) .{0,80}\bas is\b|without any warranty"),
    ("no liability", r"in no event (?:shall|will) .{0,80}be (?:held )?liable"),
    ("rights reserved", r"all rights reserved"),
    ("copyright", r"\bcopyright (?:c\b|copyright\b|\d{4})"),
)

# Matches the rest of a notice that names the copyright holder after the licence.
_HOLDER_PATTERN = r"(?: (?:OTHER|AS-IS|COPYRIGHT)){1,8} RIGHTS-RESERVED"

# Consumes a full licence text through its closing sample notice, so other licences it mentions are
# not treated as grants. The limit of 400 legal sentences is over twice that of the longest texts.
_BODY_PATTERN = r"(?:(?: (?!TITLE)[^ <]++){0,400}? \1(?: OR-LATER)?)?"

# Licences and the sentence ID sequences that identify them. Longer sequences come first.
RULES = (
    ("BSD-4-Clause", r"BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ADVERTISING BSD-ENDORSE"),
    ("BSD-3-Clause", r"BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ENDORSE"),
    ("BSD-2-Clause", r"BSD-GRANT BSD-SOURCE BSD-BINARY"),
    ("BSD-$1-Clause", r"BSD-(\d)"),
    ("MIT", r"MIT-GRANT MIT-NOTICE|MIT"),
    ("MIT-0", r"MIT-GRANT AS-IS"),
    ("ISC", r"ISC-GRANT ISC-NOTICE|ISC"),
    ("0BSD", r"ISC-GRANT AS-IS"),
    ("Zlib", r"AS-IS NO-LIABILITY ZLIB-GRANT|ZLIB"),
    ("BSL-1.0", r"BOOST-GRANT BOOST-NOTICE"),
    ("$1-only", rf"TITLE-((?:[AL]?GPL|GFDL)-\S+){_BODY_PATTERN}"),
    ("$1", rf"TITLE-(MPL-1\S+){_BODY_PATTERN}(?:{_HOLDER_PATTERN})?"),
    ("$1", rf"TITLE-([ME]PL-\S+){_BODY_PATTERN}"),
    ("$1", rf"(MPL-1\S+){_HOLDER_PATTERN}"),
    ("Apache$1", r"(?:TITLE-)?APACHE(-\S+)?"),
    ("Artistic$1", r"ARTISTIC(-\S+)?"),
    ("$1-or-later", r"((?:[AL]?GPL|GFDL)-\S+) OR-LATER"),
    ("$1-only", r"((?:[AL]?GPL|GFDL)-\S+)"),
    ("$0", r"[AL]?GPL|GFDL|BSD|[ME]PL\S*|CC-BY\S*"),
    ("CC0-1.0", r"(?:PUBLIC-DOMAIN )?CC0"),
    ("Unlicense", r"UNLICENSE"),
    ("LicenseRef-Public-Domain", r"PUBLIC-DOMAIN"),
    ("LicenseRef-Unknown", r"\S+-GRANT"),
    # "All rights reserved" between a copyright line and a licence is part of that licence's header.
    (
        "LicenseRef-All-Rights-Reserved",
        r"(?<!COPYRIGHT )RIGHTS-RESERVED|RIGHTS-RESERVED(?! <)",
    ),
)

# Categories by licence name prefix, from most to least restrictive.
CATEGORIES = (
    ("proprietary", r"LicenseRef-All-Rights-Reserved"),
    ("non-commercial", r"CC-BY-NC"),
    ("no-derivatives", r"CC-BY-ND"),
    ("unknown", r"LicenseRef-Unknown"),
    ("copyleft", r"A?GPL|GFDL|CC-BY-SA"),
    ("weak-copyleft", r"LGPL|[ME]PL|Artistic"),
    ("permissive", r"MIT|0?BSD|BSL|ISC|Zlib|Apache|CC-BY"),
    ("public-domain", r"CC0|Unlicense|LicenseRef-Public-Domain"),
    ("unknown", r"."),
)
