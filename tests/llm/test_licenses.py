"""Test license detection. All notices here are synthetic, based on the standard wording of public licenses."""

import regex

from gazetile.llm import licenses

BSD = """/*
 * Copyright (c) 2020 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = " * 3. Neither name may be used to endorse or promote products derived from this software.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
GPL_HEADER = """# You can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation; either version 2."""

ONE_LINERS = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}

CASES = [
    *(
        (f"words without a stop\n{line}\nmore words", [name], name)
        for line, name in ONE_LINERS.items()
    ),
    (BSD, ["BSD-2-Clause", "All-Rights-Reserved"], "BSD-2-Clause"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause", "All-Rights-Reserved"], "BSD-3-Clause"),
    (MIT_PERMISSION + MIT_CONDITION, ["MIT"], "MIT"),
    (MIT_CONDITION + MIT_PERMISSION, [], "unknown"),
    (MIT_PERMISSION + "Unrelated. " * 5 + MIT_CONDITION, [], "unknown"),
    (GPL_HEADER, ["GPL-2.0"], "GPL-2.0"),
    ("RELEASED  UNDER THE\tMIT LICENCE", ["MIT"], "MIT"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "Apache-2.0",
    ),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"], "MIT"),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL"],
        "MPL",
    ),
    (
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike licence",
        ["CC-BY-NC-SA"],
        "CC-BY-NC-SA",
    ),
    ("Distributed under the GNU Lesser General Public License.", ["LGPL"], "LGPL"),
    (
        "SPDX-License-Identifier: Apache-2.0 AND GPL-3.0-only",
        ["GPL-3.0", "Apache-2.0"],
        "GPL-3.0",
    ),
    (
        "License: (ISC OR Apache-2.0 WITH LLVM-exception) AND MIT",
        ["Apache-2.0", "MIT", "ISC"],
        "Apache-2.0",
    ),
    ("Name: example\nLicense: MIT\nVersion: 1", ["MIT"], "MIT"),
    ("This project is MIT licensed.", ["MIT"], "MIT"),
    ("Use of this code is governed by a BSD-style license.", ["BSD"], "BSD"),
    (
        "  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright",
        ["LGPL"],
        "LGPL",
    ),
    (
        "  GNU Free Documentation License\n  Version 1.3, 3 November 2008\n\n Copyright",
        ["GFDL"],
        "GFDL",
    ),
    ("Released under the Example Community License.", [], "unknown"),
    ("License: Example-1.0", [], "unknown"),
    ("Nothing here is licensed under the MIT License.", [], "none"),
    ("This project is not MIT licensed.", [], "none"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("Mit der Apache under the bridge. She studied the MIT License.", [], "none"),
    (
        "Filler under cover. " * 5000 + "x " * 500_000 + "Released under GPLv3",
        ["GPL-3.0"],
        "GPL-3.0",
    ),
    (None, [], "none"),
    ("", [], "none"),
    ("", [], "none"),
]


def plain_scan(text: str | None) -> list[str]:
    """Detect licenses by brute force: try every pattern on each sentence, then every rule on the label sequence."""
    labels = ""
    for sentence in regex.split(
        licenses._SENTENCE_END,
        regex.sub(licenses._TAG_LINE, r"\n\n\g<0>\n\n", text or ""),
    ):
        normalized = " ".join(
            regex.findall(r"[\p{L}\p{N}]+", sentence.lower())
        ).replace("licenc", "licens")
        matches = (
            (regex.search(rf"\b(?:{pattern})\b", normalized), name)
            for name, pattern in licenses.SENTENCE_PATTERNS.items()
        )
        labels += (
            "".join(
                f"{name} "
                for _, name in sorted((m.start(), name) for m, name in matches if m)
            )
            or "? "
        )
    return [
        name
        for name, _, rule in licenses.LICENSE_RULES
        if regex.search(rf"\b(?:{rule})", labels)
    ]


def test_scan_matches_brute_force_reference(spark, corpus):
    short_texts = [text for text, *_ in CASES if text and len(text) < 1000]
    texts = [row["text"] for row in corpus[:60]] + [
        f"{a}\n\n{b}" for a in short_texts for b in short_texts[::5]
    ]
    actual = licenses.scan_licenses(
        spark.createDataFrame(zip(texts), "text string")
    ).collect()
    assert [row.licenses for row in actual] == list(map(plain_scan, texts))


def test_license_notices_and_edge_case_rows(spark):
    rows = [(None, text, 1, 2) for text, *_ in CASES]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, license int, license_sentences int"
    )
    actual = licenses.scan_licenses(documents_df).collect()
    assert [(row.licenses, row.license) for row in actual] == [
        case[1:] for case in CASES
    ]
    assert [row.license_kind for row in actual[:4]] == [
        "restricted",
        "copyleft",
        "permissive",
        "permissive",
    ]
    assert actual[5].license_sentences == [
        "RightsReserved",
        "BsdPermission",
        "BsdSource",
        "BsdBinary",
    ]
    assert licenses.scan_licenses(documents_df.limit(0)).collect() == []


def test_license_scan_runs_without_shuffles_or_python_udfs(spark, folder, corpus):
    scanned_df = licenses.license_scan(spark, folder)
    expected = [
        (
            row["doc_id"],
            [name for line, name in ONE_LINERS.items() if line in (row["text"] or "")],
        )
        for row in corpus
    ]
    actual = dict(scanned_df.select("doc_id", "licenses").collect())
    # Allow a few extra matches: a near duplicate may change a word in a notice without altering its meaning.
    assert all(set(names) <= set(actual[doc_id]) for doc_id, names in expected)
    assert sum(actual[doc_id] != names for doc_id, names in expected) <= 0.003 * len(
        corpus
    )
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
