"""Rule-based license detection using only built-in Spark functions.

Each text is split into normalized sentences. License-related sentences are mapped to the IDs of known sentence
patterns, and the resulting ID sequence is matched against an ordered list of rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    arrays_overlap,
    coalesce,
    concat,
    create_map,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from ratecast.functions.binding import let
from ratecast.llm.frames import clean_text, with_fields

UNKNOWN = "Unknown"

# License categories, ordered from most to least restrictive.
TERMS = (
    "reserved",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)


class Rule(NamedTuple):
    """A rule that maps a sequence of sentence IDs to a license.

    ``sequence`` lists the IDs in order. ``A|B`` matches either ID, and a trailing ``?`` makes a step optional.
    """

    license: str
    terms: str
    sequence: str


# A sentence containing any of these keywords is license-related even if it matches no known pattern.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "warrant",
    "permission",
    "redistribut",
    "liable",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
    "gfdl",
    "odbl",
    "advertising materials",
)

_GRANT = (
    r"(?:(?:licensed|released|distributed|published|available|provided|governed|covered|subject"
    r"|modify it|modify this document)"
    r" (?:under|by|to)(?: the terms(?: and conditions)? of)?(?: the| an?)?|spdx license identifier|license)"
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_GPL = r"(?:gnu )?(?:general public license|gpl)(?: gpl)?"
_CREATIVE_COMMONS = r"(?:cc|creative commons)(?: cc)? (?:by|attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"

# Known sentences as regexes over normalized text. If several match at the same position, the first takes precedence.
SENTENCES = {
    "Denial": rf"(?:not|never|no longer)(?: be| been)? {_GRANT}",
    "ApacheGrant": rf"{_GRANT} apache(?: software)?{_VERSION}2",
    "ApacheComply": r"you may not use this file except in compliance with the license",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "ApacheAsIs": r"distributed under the license is distributed on an as is basis",
    "ApacheSee": r"see the license for the specific language governing permissions",
    "MitGrant": rf"{_GRANT} mit",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": r"the above copyright notice and this permission notice shall be included",
    "IscGrant": rf"{_GRANT} isc",
    "IscPermission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "Bsd3Grant": rf"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "Bsd2Grant": rf"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BsdPreamble": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorse": r"be used to endorse or promote products derived from this software without specific prior",
    "ZlibGrant": rf"{_GRANT} zlib",
    "ZlibPermission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "BoostGrant": rf"{_GRANT} (?:boost software license|bsl 1 0)",
    "BoostPermission": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "AgplGrant": rf"{_GRANT} (?:gnu )?(?:affero general public license|agpl)(?:{_VERSION}3)?",
    "Lgpl3Grant": rf"{_GRANT} (?:gnu )?(?:lesser general public license|lgpl){_VERSION}3",
    "Lgpl2Grant": rf"{_GRANT} (?:gnu )?(?:lesser general public license|lgpl){_VERSION}2 1",
    "Gpl3Grant": rf"{_GRANT} {_GPL}{_VERSION}3",
    "Gpl2Grant": rf"{_GRANT} {_GPL}{_VERSION}2",
    "GplGrant": rf"{_GRANT} {_GPL}",
    "OrLater": r"or (?:at your option )?(?:any )?later",
    "GplNoWarranty": r"in the hope that it will be useful but without any warranty",
    "GplImplied": r"without even the implied warranty of merchantability",
    "GplSee": r"see the gnu (?:lesser |affero )?general public license for more details",
    "GplCopy": r"you should have received a copy of the gnu",
    "MplGrant": rf"{_GRANT} (?:mozilla public license|mpl){_VERSION}2",
    "Epl2Grant": rf"{_GRANT} (?:eclipse public license|epl){_VERSION}2",
    "Epl1Grant": rf"{_GRANT} (?:eclipse public license|epl){_VERSION}1",
    "GfdlGrant": rf"{_GRANT} (?:gnu )?(?:free documentation license|gfdl)",
    "OdblGrant": rf"{_GRANT} (?:open database license|odbl)",
    "CcByNcSaGrant": rf"{_GRANT} {_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    "CcByNcNdGrant": rf"{_GRANT} {_CREATIVE_COMMONS} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    "CcByNcGrant": rf"{_GRANT} {_CREATIVE_COMMONS} {_NON_COMMERCIAL}",
    "CcBySaGrant": rf"{_GRANT} {_CREATIVE_COMMONS} {_SHARE_ALIKE}",
    "CcByNdGrant": rf"{_GRANT} {_CREATIVE_COMMONS} {_NO_DERIVATIVES}",
    "CcByGrant": rf"{_GRANT} {_CREATIVE_COMMONS}",
    "Version4": r"4 0",
    "Version3": r"3 0",
    "Version25": r"2 5",
    "Version2": r"2 0",
    "Cc0Grant": rf"{_GRANT} (?:creative commons )?(?:cc0|zero)",
    "Unlicense": r"free and unencumbered software released into the public domain",
    "PublicDomain": r"(?:dedicated to|released into|placed in(?:to)?|work is in) the public domain",
    "AsIs": r"software is provided(?: \w+){0,8}? as is",
    "NoLiability": r"in no event shall",
    "RightsReserved": r"all rights reserved",
    "Copyright": r"copyright(?: copyright){0,2} \d{4}",
}

# These also occur in ordinary text (e.g. "sooner or later"), so they only count within a license-related sentence.
_QUALIFIERS = ("Denial", "OrLater", "Version4", "Version3", "Version25", "Version2")
# Likewise for grant-like phrases that name an institution or a number: "published by MIT Press", "subject to zero tax".
_NON_LICENSE_GRANT = rf"(?:(?:released|distributed|published|available|provided) (?:by|to)(?: the| an?)? (?:mit|isc)|{_GRANT} zero)\b"

_CC_VARIANTS = (
    ("CC-BY-NC-SA", "non_commercial", "CcByNcSaGrant"),
    ("CC-BY-NC-ND", "non_commercial", "CcByNcNdGrant"),
    ("CC-BY-NC", "non_commercial", "CcByNcGrant"),
    ("CC-BY-SA", "copyleft", "CcBySaGrant"),
    ("CC-BY-ND", "no_derivatives", "CcByNdGrant"),
    ("CC-BY", "permissive", "CcByGrant"),
)
_CC_VERSIONS = {
    "4.0": "Version4",
    "3.0": "Version3",
    "2.5": "Version25",
    "2.0": "Version2",
}
_GNU_VARIANTS = (
    ("AGPL-3.0", "AgplGrant"),
    ("LGPL-3.0", "Lgpl3Grant"),
    ("LGPL-2.1", "Lgpl2Grant"),
    ("GPL-3.0", "Gpl3Grant"),
    ("GPL-2.0", "Gpl2Grant"),
)

# Each rule consumes the sentences it matches, so the longer of two related rules must come first.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "RightsReserved? BsdPreamble BsdSource BsdBinary BsdAdvertising",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "RightsReserved? BsdPreamble BsdSource BsdBinary BsdEndorse",
    ),
    Rule(
        "BSD-2-Clause", "permissive", "RightsReserved? BsdPreamble BsdSource BsdBinary"
    ),
    Rule("BSD-3-Clause", "permissive", "RightsReserved? Bsd3Grant"),
    Rule("BSD-2-Clause", "permissive", "RightsReserved? Bsd2Grant"),
    Rule("Apache-2.0", "permissive", "RightsReserved? ApacheGrant ApacheComply"),
    Rule("Apache-2.0", "permissive", "ApacheGrant"),
    Rule("MIT", "permissive", "RightsReserved? MitPermission MitNotice"),
    Rule("MIT", "permissive", "MitGrant"),
    Rule("ISC", "permissive", "IscGrant|IscPermission"),
    Rule("Zlib", "permissive", "ZlibGrant|ZlibPermission"),
    Rule("BSL-1.0", "permissive", "BoostGrant|BoostPermission"),
    *(
        Rule(f"{name}-or-later", "copyleft", f"{grant} OrLater")
        for name, grant in _GNU_VARIANTS
    ),
    *(Rule(name, "copyleft", grant) for name, grant in _GNU_VARIANTS),
    Rule("GPL", "copyleft", "GplGrant"),
    Rule("MPL-2.0", "copyleft", "MplGrant"),
    Rule("EPL-2.0", "copyleft", "RightsReserved? Epl2Grant"),
    Rule("EPL-1.0", "copyleft", "RightsReserved? Epl1Grant"),
    Rule("GFDL", "copyleft", "GfdlGrant"),
    Rule("ODbL-1.0", "copyleft", "OdblGrant"),
    *(
        Rule(f"{name}-{version}", terms, f"{grant} {sentence_id}")
        for version, sentence_id in _CC_VERSIONS.items()
        for name, terms, grant in _CC_VARIANTS
    ),
    *(Rule(*variant) for variant in _CC_VARIANTS),
    Rule("CC0-1.0", "public_domain", "Cc0Grant"),
    Rule("Unlicense", "public_domain", "Unlicense"),
    Rule("Public-Domain", "public_domain", "PublicDomain"),
    Rule("All-Rights-Reserved", "reserved", "RightsReserved"),
)

# Terminal punctuation followed by whitespace (except in "v." and "ver."), or a line that is blank apart from
# comment markers.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.)\s|\n[ \t\r#*/;%-]*+\n"


def scan_licenses(
    documents: DataFrame,
    *,
    text: str = "text",
    keywords: Sequence[str] = KEYWORDS,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Detect licenses in the full text of each document, without a shuffle, and add these columns:

    - ``sentence_ids``: the IDs of the license-related sentences in order, with ``Unknown`` for keyword-only matches.
    - ``licenses``: the distinct licenses whose rules match, in order of appearance.
    - ``license`` and ``terms``: the most restrictive license according to ``TERMS``, with ties broken by first
      appearance. If no rule matches, ``license`` is null, and ``terms`` is ``unknown`` if the text has
      license-related sentences and ``none`` otherwise.

    Null or empty text yields no sentences.
    """
    terms_by_license = {rule.license: rule.terms for rule in rules}

    def classify(sentence_ids: Column) -> Column:
        licenses = when(
            size(sentence_ids) > 0, _match_rules(sentence_ids, rules)
        ).otherwise(sentence_ids)
        rank = create_map(
            *(
                lit(x)
                for name, terms in terms_by_license.items()
                for x in (name, TERMS.index(terms))
            )
        )
        ranked = transform(
            licenses,
            lambda name, idx: struct(
                rank[name].alias("terms"), idx, name.alias("name")
            ),
        )
        strictest = array_min(ranked)
        fallback_terms = when(size(sentence_ids) > 0, "unknown").otherwise("none")
        return struct(
            strictest["name"].alias("license"),
            coalesce(get(lit(list(TERMS)), strictest["terms"]), fallback_terms).alias(
                "terms"
            ),
            licenses.alias("licenses"),
            sentence_ids.alias("sentence_ids"),
        )

    return with_fields(
        documents,
        let(_extract_sentence_ids(clean_text(text), keywords, sentences), classify),
    )


def _extract_sentence_ids(
    text: Column, keywords: Sequence[str], patterns: Mapping[str, str]
) -> Column:
    def has_keyword(lowered: Column) -> Column:
        return reduce(or_, (lowered.contains(keyword) for keyword in keywords))

    def is_license_related(lowered: Column) -> Column:
        return has_keyword(lowered) | _normalise(lowered).rlike(
            _build_statement_pattern(patterns)
        )

    def lookup_id(phrase: Column) -> Column:
        return coalesce(
            *(
                when(phrase.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in patterns.items()
            )
        )

    def sentence_to_ids(sentence: Column) -> Column:
        phrases = regexp_extract_all(
            _normalise(sentence), lit(rf"\b(?:{'|'.join(patterns.values())})\b"), 0
        )
        matched_ids = transform(phrases, lookup_id)
        return let(
            matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN]))
        )

    def text_to_ids(lowered: Column) -> Column:
        relevant = F.filter(split(lowered, _SENTENCE_END), is_license_related)
        return when(
            is_license_related(lowered), flatten(transform(relevant, sentence_to_ids))
        ).otherwise(array())

    return let(lower(text), text_to_ids)


def _build_statement_pattern(sentence_patterns: Mapping[str, str]) -> str:
    """Build a regex that matches any known sentence other than a qualifier.

    The regex runs against all input text, so the common grant prefix is factored out for performance.
    """
    patterns = [
        pattern
        for name, pattern in sentence_patterns.items()
        if name not in _QUALIFIERS
    ]
    alternatives = [pattern for pattern in patterns if not pattern.startswith(_GRANT)]
    if grant_suffixes := [
        pattern.removeprefix(_GRANT)
        for pattern in patterns
        if pattern.startswith(_GRANT)
    ]:
        alternatives.append(
            rf"(?={_GRANT})(?!{_NON_LICENSE_GRANT}){_GRANT}(?:{'|'.join(grant_suffixes)})"
        )
    return rf"\b(?! )(?:{'|'.join(alternatives) or '(?!)'})\b"


def _normalise(sentence: Column) -> Column:
    """Standardize spelling and collapse punctuation, comment markers and line breaks into single spaces."""
    standardized = regexp_replace(
        regexp_replace(sentence, r"©|\(c\)", " copyright "), "licenc", "licens"
    )
    return regexp_replace(standardized, r"[^\p{L}\p{N}]+", " ")


def _match_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the distinct licenses whose rules match the sentence IDs.

    The IDs are serialized as ``(A)(B)``, then each rule in turn replaces its matches with ``<license>``.
    """

    def build_regex(rule: Rule) -> str:
        return "".join(
            rf"(?:\((?:{step.rstrip('?')})\)){'?' * step.endswith('?')}"
            for step in rule.sequence.split()
        )

    def apply_rule(sequence: Column, rule: Column) -> Column:
        return regexp_replace(sequence, rule[0], rule[1])

    # Fold over the rules as an array literal so that query plan depth does not grow with the number of rules.
    # Only rules that reference one of the text's sentence IDs are evaluated.
    rule_table = lit(
        [
            [build_regex(rule), f"<{rule.license}>", *re.findall(r"\w+", rule.sequence)]
            for rule in rules
        ]
    )
    relevant = F.filter(rule_table, lambda rule: arrays_overlap(rule, sentence_ids))
    sequence = array_join(
        transform(sentence_ids, lambda name: concat(lit("("), name, lit(")"))), ""
    )
    return array_distinct(
        regexp_extract_all(
            aggregate(relevant, sequence, apply_rule), lit("<([^>]+)>"), 1
        )
    )
