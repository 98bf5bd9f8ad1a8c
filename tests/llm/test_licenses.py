"""Test license detection on hand-labelled notices. The copyright holders are fictional."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tillhouse.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
)
from tillhouse.llm.licenses import scan_licenses

COPYRIGHT_HEADER = (
    "/*\n * Copyright (c) 2020 Example Inc.\n * All rights reserved.\n *\n"
)
BSD_PERMISSION = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. Neither name may be used to endorse or promote products derived\n *    from this software.\n"
MIT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this, subject to:\n#\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies.\n"
MIT_DISCLAIMER = '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
LGPL_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version."""

CASES = [
    (
        COPYRIGHT_HEADER
        + BSD_PERMISSION
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        COPYRIGHT_HEADER + BSD_PERMISSION + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_PERMISSION + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["Unrecognised"],
        "unknown",
    ),
    (
        BSD_PERMISSION
        + BSD_SOURCE_CLAUSE
        + "You must also send a postcard.\n"
        + BSD_BINARY_CLAUSE,
        ["Unrecognised"],
        "unknown",
    ),
    (MIT + MIT_NOTICE + MIT_DISCLAIMER, ["MIT"], "permissive"),
    (MIT + MIT_DISCLAIMER, ["MIT-0"], "permissive"),
    (LGPL_NOTICE, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Prose\nThis work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Released under GPLv2+.", ["GPL-2.0-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later\nint main() {}",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "This Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike Licence 3.0.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Released under the MIT License. Prose.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "noncommercial",
    ),
    (
        "Prose. " * 30_000 + "All rights reserved. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This file is placed in the public domain.", ["Public-Domain"], "public-domain"),
    ("Licensed under the Example Community Terms.", ["Unrecognised"], "unknown"),
    (
        "It is not licensed under the MIT License. They studied at MIT. It is available under mitigation.",
        [],
        "none",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [text for text, *_ in CASES]
    docs = create_documents_df(spark, [*texts, texts[0]], [None] * (len(texts) + 1))
    return scan_licenses(
        with_conflicting_columns(docs, "licenses", "_sentences", "_found")
    ).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert (scanned[number].licenses, scanned[number].license_category) == CASES[
        number
    ][1:]


def test_reports_matched_sentences_and_handles_duplicates_and_conflicting_columns(
    scanned,
):
    names = [
        "copyright",
        "all-rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
        "bsd-endorsement",
    ]
    assert [
        (sentence.number, sentence.name) for sentence in scanned[0].license_sentences
    ] == list(enumerate(names))
    assert scanned[-1] == scanned[0]
    assert_conflicting_columns_preserved(scanned)


def test_rules_reference_known_patterns_and_patterns_contain_a_keyword():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)
    assert {rule.category for rule in RULES} == set(CATEGORIES)
    assert all(
        any(keyword in pattern for keyword in LICENSE_KEYWORDS)
        for pattern in SENTENCE_PATTERNS.values()
    )


def test_empty_table(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
