"""The copyright holders in these notices are fictional."""

import re

import pytest

from kerbstone.llm.licence_rules import GRANTS, RULES, SENTENCE_PATTERNS
from kerbstone.llm.licence_scan import scan_licences
from tests.llm.corpus import documents, get_executed_plan, generate_text

BSD = [
    "Copyright (c) 2020 Example Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted if:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n *    notice.",
]
ENDORSEMENT_CLAUSE = "No name may be used to endorse or promote products derived from this software without specific prior permission."
LGPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser\n"
    "# General Public License as published by the Free Software Foundation, either version 2.1 of the License, or\n"
    "# (at your option) any later version."
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, as follows:\n\n"
    "The above copyright notice and this permission notice shall be included in all copies."
)

CASES = {
    "\n * ".join(BSD): (["BSD-2-Clause"], "permissive"),
    "\n * ".join([*BSD, ENDORSEMENT_CLAUSE]): (["BSD-3-Clause"], "permissive"),
    "\n * ".join([BSD[1], BSD[3], BSD[2]]): ([], "unknown"),
    "\n * ".join([*BSD[1:3], "Selling needs our permission.", BSD[3]]): ([], "unknown"),
    LGPL_NOTICE: (["LGPL-2.1-or-later"], "weak-copyleft"),
    MIT: (["MIT"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0, or MIT": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Released under the MIT License. Photos are licensed under CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "Available under Creative Commons Attribution-ShareAlike 2.5": (
        ["CC-BY-SA-2.5"],
        "copyleft",
    ),
    "This is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    f"{generate_text(1, 50_000)}\nAll rights reserved": (
        ["All-Rights-Reserved"],
        "reserved",
    ),
    "Released under the MIT License. Photos are licensed under CC BY-NC.": (
        ["MIT", "CC-BY-NC"],
        "restricted",
    ),
    "Available under Creative Commons Attribution-NonCommercial-NoDerivatives": (
        ["CC-BY-NC-ND"],
        "restricted",
    ),
    "All rights reserved. Distributed under the GNU General Public License.": (
        ["GPL"],
        "copyleft",
    ),
    "Licensed under the GNU General Public License (GPL), version 2 or later.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Title\r\n# Licence: https://creativecommons.org/licenses/by-nd/4.0/\r\nText": (
        ["CC-BY-ND-4.0"],
        "restricted",
    ),
    '{\n  "license": "BSD-3-Clause",\n  "name": "gpl"\n}': (
        ["BSD-3-Clause"],
        "permissive",
    ),
    "License: ask us\nPublisher: MIT": ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Example Licence.": ([], "unknown"),
    "Sie kam mit dem Zug. The report was published by MIT. © 2020": ([], "none"),
    "": ([], "none"),
    None: ([], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licences(
        documents(spark, [*enumerate(CASES), (None, MIT), (None, MIT)])
    )


def test_detects_licences_from_ordered_sentence_matches(scanned):
    rows = scanned.collect()
    expected = dict(enumerate(CASES.values())) | {None: CASES[MIT]}
    assert {row.doc_id: (row.licences, row.terms) for row in rows} == expected
    assert len(rows) == len(CASES) + 2
    (bsd_sentence_ids,) = (row.sentence_ids for row in rows if row.doc_id == 0)
    assert bsd_sentence_ids == [
        "copyright",
        "rights-reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(scanned):
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned))


def test_rules_use_only_known_sentences():
    assert {name for rule in RULES for name in rule.sentences} <= {
        *SENTENCE_PATTERNS,
        *GRANTS,
    }
