"""License detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, each sentence is normalised and mapped to the identifiers of the known license
sentences it contains, and the resulting sequence is matched against ordered rules. Only native column expressions are
used, so the job is a single scan with no shuffle or Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches a non-negated license grant, up to the license name.
_NOT_NEGATED = r"(?<!(?:nothing|none of|no part) .{0,80})"
_UNDER = (
    r"(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:licensed|released|distributed|published|provided|available|shared|covered|governed|modify (?:it|this \w+)) "
    rf"(?:(?:this file )?to you )?(?:under|by) {_NOT_NEGATED}"
    r"(?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
)
_TAG = r"spdx license identifier |^license "
# Prefixes of phrases such as "is MIT licensed" and titles such as "Apache License Version 2.0".
_LICENSED = rf"(?:^|is |are )(?!not |never |no )(?=(?:\w+ ){{1,6}}licensed\b(?! under)){_NOT_NEGATED}"
_TITLE = r"^(?:the )?(?=(?:\w+ ){1,5}license(?: version \d| v ?\d|$))"
# Any of the prefixes above, optionally followed by other licenses joined to the target license by "or" or "and".
_GRANT = rf"(?:{_UNDER}|{_TAG}|{_LICENSED}|{_TITLE})(?:(?:\w+ ){{1,40}}(?:or|and) (?:under )?(?:the |an? )?)?"
# Fallback for a grant of an unrecognised license, used when no known sentence matches.
_OTHER_GRANT = rf"\b(?:{_UNDER}(?:\w+ ){{1,6}}license\b|spdx license identifier |^license (?:\w+ ){{0,4}}\w+$)"
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_VERSION = r"(?: gpl)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_CC_BY = r"(?:cc by|creative commons attribution)"

# Maps the identifier of each known license sentence to a regex over the normalised sentence.
SENTENCE_PATTERNS = {
    "AgplGrant": _GRANT + r"(?:gnu )?(?:affero general public license|agpl(?:v\d)?)",
    "LgplGrant": _GRANT
    + r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl(?:v\d)?)",
    "Gpl3Grant": _GRANT + _GPL + _VERSION + "3",
    "Gpl2Grant": _GRANT + _GPL + _VERSION + "2",
    "GplGrant": _GRANT + _GPL + f"(?!{_VERSION}[23])",
    "GfdlGrant": _GRANT + r"(?:gnu )?(?:free documentation license|gfdl)",
    "MplGrant": rf"(?:{_GRANT}|subject to the terms of the )(?:mozilla public license|mpl)",
    "ApacheGrant": _GRANT
    + r"apache(?! (?:software )?(?:license )?(?:version )?1\b)(?= (?:software )?license| v?2)",
    "MitGrant": _GRANT
    + r"mit(?= (?:style )?license| or | and | with |$)|spdx license identifier mit",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": r"the above copyright notice and this permission notice (?:\w+ ){0,4}shall be included",
    "IscGrant": _GRANT + "isc",
    "IscPermission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "Bsd3Grant": _GRANT + r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "Bsd2Grant": _GRANT + r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "BsdGrant": _GRANT + r"bsd(?! [23] clause)",
    "BsdPermission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "CcByNcNdGrant": _GRANT + _CC_BY + r" (?:nc|non ?commercial) (?:nd|no ?deriv\w*)",
    "CcByNcSaGrant": _GRANT + _CC_BY + r" (?:nc|non ?commercial) (?:sa|share ?alike)",
    "CcByNcGrant": _GRANT
    + _CC_BY
    + r" (?:nc|non ?commercial)(?! (?:nd|no ?deriv\w*|sa|share ?alike)\b)",
    "CcByNdGrant": _GRANT + _CC_BY + r" (?:nd|no ?deriv\w*)",
    "CcBySaGrant": _GRANT + _CC_BY + r" (?:sa|share ?alike)",
    "CcByGrant": _GRANT
    + _CC_BY
    + r"(?! (?:nc|non ?commercial|nd|no ?deriv\w*|sa|share ?alike)\b)",
    "Cc0Grant": _GRANT + r"(?:cc0|creative commons (?:cc0|zero))",
    "Unencumbered": r"this is free and unencumbered software",
    "PublicDomain": r"(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
    "RightsReserved": r"all rights reserved",
    "AsIs": r"(?:software is provided|distributed on an) (?:\w+ ){0,8}as is",
}
UNKNOWN = "?"

# Rules as (license, kind, pattern), in order of precedence. Patterns match the sequence of sentence identifiers, each
# followed by a space. More restrictive licenses come first. A bare "all rights reserved" comes last because most open
# licenses are preceded by one. `_GAP` allows unknown sentences between two clauses.
_GAP = r"(?:\? ){0,2}"
_BSD = f"BsdPermission {_GAP}BsdSource {_GAP}BsdBinary "
LICENSE_RULES = (
    ("CC-BY-NC-ND", "restricted", "CcByNcNdGrant "),
    ("CC-BY-NC-SA", "restricted", "CcByNcSaGrant "),
    ("CC-BY-NC", "restricted", "CcByNcGrant "),
    ("CC-BY-ND", "restricted", "CcByNdGrant "),
    ("AGPL", "copyleft", "AgplGrant "),
    ("GPL-3.0", "copyleft", "Gpl3Grant "),
    ("GPL-2.0", "copyleft", "Gpl2Grant "),
    ("GPL", "copyleft", "GplGrant "),
    ("LGPL", "copyleft", "LgplGrant "),
    ("GFDL", "copyleft", "GfdlGrant "),
    ("MPL", "copyleft", "MplGrant "),
    ("CC-BY-SA", "copyleft", "CcBySaGrant "),
    ("BSD-4-Clause", "permissive", f"{_BSD}{_GAP}BsdAdvertising {_GAP}BsdEndorsement "),
    ("BSD-3-Clause", "permissive", f"Bsd3Grant |{_BSD}{_GAP}BsdEndorsement "),
    (
        "BSD-2-Clause",
        "permissive",
        f"Bsd2Grant |{_BSD}(?!{_GAP}Bsd(?:Advertising|Endorsement) )",
    ),
    ("BSD", "permissive", "BsdGrant "),
    ("Apache-2.0", "permissive", "ApacheGrant "),
    ("MIT", "permissive", f"MitGrant |MitPermission {_GAP}MitCondition "),
    ("ISC", "permissive", f"IscGrant |IscPermission {_GAP}AsIs "),
    ("CC-BY", "permissive", "CcByGrant "),
    ("MIT-0", "permissive", "MitPermission AsIs "),
    ("CC0", "public_domain", "Cc0Grant "),
    ("Unlicense", "public_domain", "Unencumbered PublicDomain "),
    ("Public-Domain", "public_domain", "(?<!Unencumbered )PublicDomain "),
    ("All-Rights-Reserved", "restricted", "RightsReserved "),
)

# Prefilter: every known sentence contains one of these stems, so most texts and sentences skip full matching.
_KEYWORD_STEMS = (
    r"(?i)licen[cs]|under|cover|govern|subject|permi|distribut|softwar|domain|reserv"
)
# A sentence ends at a blank line, or at terminal punctuation followed by whitespace, except for "v." (version).
_SENTENCE_END = r"(?<![ ,][vV])[.!?][\"')]?\s+|\n[ \t\r#*/;-]*+\n"
_TAG_LINE = r"(?im)^[ \t#*/;-]*+(?:spdx-)?licen[cs]e(?:-identifier)? ?:[ \t]*+\S.*"


def _split_sentences(text: Column) -> Column:
    """Split text into sentences, treating a tag line such as "License: MIT" as a separate sentence."""
    return F.split(F.regexp_replace(text, _TAG_LINE, "\n\n$0\n\n"), _SENTENCE_END)


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to lowercase, single-spaced words, removing line wraps, comment markers and punctuation."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _classify_sentence(sentence: Column) -> Column:
    """Return the identifiers matching a normalised sentence, by position. Unpunctuated lines can produce several."""
    matches = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in SENTENCE_PATTERNS.items()
        )
    )
    identifiers = F.sort_array(F.filter(matches, lambda match: match["at"] > 0))["name"]
    fallback = F.when(sentence.rlike(_OTHER_GRANT), "OtherGrant").otherwise(UNKNOWN)
    return F.regexp_replace(F.array_join(identifiers, " "), "^$", fallback)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect license statements anywhere in `text` and add the following columns.

    - `license_sentences`: the identifiers of the matched sentences, in order, as evidence.
    - `licenses`: every license whose rule matches, in order of precedence.
    - `license` and `license_kind`: the highest-precedence match. Both are `unknown` if license sentences are found but
      no rule matches (e.g. an unrecognised license grant), and `none` if none are found (e.g. null or empty text).

    Rows are processed independently, so duplicates are preserved. Existing columns with these four names are replaced;
    all others pass through unchanged, including nulls.
    """
    sentences = _split_sentences(F.col("text"))
    normalised = F.transform(
        sentences,
        lambda sentence: F.when(
            sentence.rlike(_KEYWORD_STEMS), _normalise_sentence(sentence)
        ),
    )
    identifiers = F.transform(
        normalised,
        lambda words: F.when(words.isNotNull(), _classify_sentence(words)).otherwise(
            UNKNOWN
        ),
    )
    sequence = F.when(
        F.col("text").rlike(_KEYWORD_STEMS),
        F.concat(F.array_join(identifiers, " "), F.lit(" ")),
    ).otherwise("")

    # Explode a single-element array so that Spark evaluates the sequence once instead of in each downstream expression.
    classified = documents.withColumn("license_sentences", F.explode(F.array(sequence)))
    rule_matches = [
        F.when(F.col("license_sentences").rlike(rf"\b(?:{rule})"), name)
        for name, _, rule in LICENSE_RULES
    ]
    matched = classified.withColumns(
        {
            "licenses": F.array_compact(F.array(*rule_matches)),
            "license_sentences": F.regexp_extract_all(
                "license_sentences", F.lit(r"\w+"), 0
            ),
        }
    )

    fallback = F.when(F.size("license_sentences") > 0, "unknown").otherwise("none")
    kind_map = F.create_map(
        *(F.lit(value) for name, kind, _ in LICENSE_RULES for value in (name, kind))
    )
    top_license = F.get("licenses", 0)
    return matched.withColumns(
        {
            "license": F.coalesce(top_license, fallback),
            "license_kind": F.coalesce(kind_map[top_license], fallback),
        }
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license so that restricted documents can be excluded from a training set."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return scan_licenses(documents).select(
        "doc_id", "license", "license_kind", "licenses", "license_sentences"
    )
