"""The notices in these tests are synthetic and use each licence's standard wording."""

from collections import Counter

import pytest

from storeloss.llm import jobs
from storeloss.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    random_text,
    table,
    uses_python,
    with_conflicting_columns,
)

BSD = """/* Copyright (c) 2001, Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * {}
 */"""
SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright\n * notice. "
)
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
ENDORSEMENT_CLAUSE = "3. The name may not be used to endorse or promote products derived from this software. "
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies."""
GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""

CASES = {
    BSD.format(SOURCE_CLAUSE + BINARY_CLAUSE): (["BSD-2-Clause"], "permissive"),
    BSD.format(SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    BSD.format(BINARY_CLAUSE + SOURCE_CLAUSE): (["All-Rights-Reserved"], "proprietary"),
    BSD.format(SOURCE_CLAUSE + "You owe us a fee. " + BINARY_CLAUSE): (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    MIT: (["MIT"], "permissive"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "Offered under the GNU Lesser General Public Licence v2.1.": (
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    "LICENSED UNDER AGPLv3+": (["AGPL-3.0-or-later"], "copyleft"),
    "Released under the GPL.": (["GPL"], "copyleft"),
    "Published under the GFDL 1.3.": (["GFDL-1.3-only"], "copyleft"),
    "Use of this code is governed by the EPL 2.0.": (["EPL-2.0"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "no full stop |\nLicensed under CC BY-NC-SA 3.0\nmore": (
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    "Available under a Creative Commons Attribution 4.0 licence.": (
        ["CC-BY-4.0"],
        "permissive",
    ),
    "This photo is in the public domain.": (["Public-Domain"], "public_domain"),
    "Released under MIT. © 2020 Someone. All rights reserved. Prose. Released under MIT.": (
        ["MIT", "All-Rights-Reserved"],
        "proprietary",
    ),
    "© 2020 Someone. All rights reserved. Released under MIT.": (["MIT"], "permissive"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "They lost their driving licence.": ([], "unknown"),
    "They studied human rights at MIT under the apache tree.": ([], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    results = collect_by_id(scan_licenses(table(spark, enumerate(CASES))))
    return {text: results[doc_id] for doc_id, text in enumerate(CASES)}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_notice_is_recognised(scanned, text):
    assert scanned[text][:2] == CASES[text]


def test_evidence_lists_sentences_in_order(scanned):
    assert scanned[MIT][2:] == (["MitPermission", "MitNotice"], 0)
    assert scanned["They lost their driving licence."][2:] == (["Unknown"], 1)


def test_licenses_match_substring_search_on_supplied_documents(
    spark, supplied, documents
):
    license_by_notice = {
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    result_df = jobs.find_licenses(spark, supplied)
    assert not uses_python(result_df)
    assert {
        row.doc_id: set(row.licenses.split(",")) - {""} for row in result_df.collect()
    } == {
        doc_id: {name for notice, name in license_by_notice.items() if notice in text}
        for doc_id, text in documents.items()
    }


def test_edge_case_rows(spark):
    embedded_notice = f"{random_text(100_000, 1)}. {MIT} {random_text(100_000, 2)}"
    long_sentence = "warranty " + "is provided by " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, embedded_notice),
        (4, long_sentence),
        *[(None, GPL)] * 2,
    ]
    result_df = scan_licenses(with_conflicting_columns(table(spark, rows))).select(
        "doc_id", "category"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [
            (1, "none"),
            (2, "none"),
            (3, "permissive"),
            (4, "none"),
            *[(None, "copyleft")] * 2,
        ]
    )
    assert scan_licenses(table(spark, [])).count() == 0
