"""Tests for license detection based on sentence content and order. The notices are assembled for these tests."""

import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_docs_df,
    get_executed_plan,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support.results import assert_same_table, records
from triplint.llm.license_rules import CATALOGUE
from triplint.llm.licenses import license_scan, scan_licenses

BSD = """/* Copyright (c) Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
ADVERTISING_CLAUSE = " * All advertising materials mentioning features or use of this software must display a note.\n"
ENDORSEMENT_CLAUSE = " * No name may be used to endorse or promote products derived from this software.\n"
AS_IS_DISCLAIMER = ' THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS".'
PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software. "
NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "

ONE_LINE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}
NOTICES = {
    **{line: [name] for line, name in ONE_LINE_NOTICES.items()},
    BSD + AS_IS_DISCLAIMER: ["BSD-2-Clause"],
    BSD + ENDORSEMENT_CLAUSE + AS_IS_DISCLAIMER: ["BSD-3-Clause"],
    BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE: ["BSD-4-Clause"],
    PERMISSION + NOTICE + AS_IS_DISCLAIMER: ["MIT"],
    PERMISSION + AS_IS_DISCLAIMER: ["MIT-0"],
    NOTICE + PERMISSION: [],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": [
        "ISC"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "You can modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
    "Foundation; either version 2.1 of the License": ["LGPL-2.1"],
    "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
    "DISTRIBUTED UNDER THE AGPLv3": ["AGPL-3.0"],
    "Licenced under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": [
        "CC-BY-NC-SA-3.0"
    ],
    "Released under the MIT licence. Photos: available under CC BY-SA 4.0!": [
        "CC-BY-SA-4.0",
        "MIT",
    ],
    "Licensed under the Example Company Terms.": ["Unrecognised"],
    "This is not licensed under the Apache License, Version 2.0.": [],
    "She studied at MIT and lost her driving licence. Install rights reserved seats.": [],
    f"{generate_text(1, 20_000)}\nReleased under the MIT License. " * 2: ["MIT"],
}


def test_detects_licenses_from_notices(spark):
    results = records(scan_licenses(documents(spark, NOTICES)))
    assert [row["licenses"] for row in results] == list(NOTICES.values())
    assert [row["license"] for row in results] == [
        next(iter(names), None) for names in NOTICES.values()
    ]
    assert results[0]["category"] == "non_commercial"
    assert (
        results[5]["sentence_ids"]
        == "rights_reserved bsd_permission bsd_source bsd_binary software_as_is".split()
    )


def test_keyword_prefilter_covers_all_known_sentences(spark):
    docs = documents(spark, NOTICES)
    assert_same_table(
        scan_licenses(docs), scan_licenses(docs, CATALOGUE._replace(cues=("",)))
    )
    assert all(
        any(keyword in pattern for keyword in CATALOGUE.cues)
        for pattern in CATALOGUE.sentences.values()
    )


def test_rules_reference_only_known_sentences():
    assert {
        sentence_id.rstrip("?")
        for rule in CATALOGUE.rules
        for sentence_id in rule.sentences.split()
    } <= set(CATALOGUE.sentences)


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "All rights reserved")] * 2]
    results = records(
        scan_licenses(
            add_conflicting_columns(
                create_docs_df(spark, rows), "license", "licenses", "category"
            )
        )
    )
    assert [row["category"] for row in results] == [None] * len(EDGE_CASE_TEXTS) + [
        "proprietary"
    ] * 2
    assert results[0] == {
        "doc_id": 0,
        "license": None,
        "category": None,
        "licenses": [],
        "sentence_ids": [],
    }
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_scan_on_sample_data(spark, sample):
    result_df = license_scan(spark, sample)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))
    expected = {
        doc["doc_id"]: {
            name for line, name in ONE_LINE_NOTICES.items() if line in doc["text"]
        }
        for doc in read_table_rows(sample, "documents")
    }
    assert any(expected.values())
    assert {
        doc_id: set(row["licenses"])
        for doc_id, row in collect_by_key(result_df).items()
    } == expected
