import re

import pytest

from ratecast.llm import queries
from ratecast.llm.licenses import RULES, SENTENCES, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import collect, explain_plan, read_rows

# The notices are based on the public licence texts; the copyright holders are fictitious.
BSD_CLAUSES = [
    " * Copyright (c) 2011 Nobody\n * All rights reserved.\n *",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    " that the following conditions are met:",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice, this list of conditions.",
    " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice, this list of conditions.",
    " * 3. Neither the name of Nobody nor the names of its contributors may be used to endorse or promote products\n"
    " *    derived from this software without specific prior written permission.",
]
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must name Nobody."
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software without restriction:

The above copyright notice and this permission notice shall be included in all copies."""
APACHE_HEADER = """// Copyright 2020 Nobody. All Rights Reserved.
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License."""

# Maps each grant sentence id to (short licence name, expected licence id).
GRANTS = {
    "ApacheGrant": ("Apache 2.0", "Apache-2.0"),
    "MitGrant": ("MIT", "MIT"),
    "IscGrant": ("ISC", "ISC"),
    "Bsd3Grant": ("BSD-3-Clause", "BSD-3-Clause"),
    "Bsd2Grant": ("simplified BSD", "BSD-2-Clause"),
    "ZlibGrant": ("zlib", "Zlib"),
    "BoostGrant": ("BSL-1.0", "BSL-1.0"),
    "AgplGrant": ("AGPLv3", "AGPL-3.0"),
    "Lgpl3Grant": ("LGPLv3", "LGPL-3.0"),
    "Lgpl2Grant": ("LGPL 2.1", "LGPL-2.1"),
    "Gpl3Grant": ("GPLv3", "GPL-3.0"),
    "Gpl2Grant": ("GPLv2", "GPL-2.0"),
    "GplGrant": ("GPL", "GPL"),
    "MplGrant": ("MPL 2.0", "MPL-2.0"),
    "Epl2Grant": ("EPL 2.0", "EPL-2.0"),
    "Epl1Grant": ("EPL v. 1.0", "EPL-1.0"),
    "GfdlGrant": ("GFDL", "GFDL"),
    "OdblGrant": ("ODbL", "ODbL-1.0"),
    "CcByNcSaGrant": ("CC BY-NC-SA", "CC-BY-NC-SA"),
    "CcByNcNdGrant": ("CC BY-NC-ND", "CC-BY-NC-ND"),
    "CcByNcGrant": ("CC BY-NC", "CC-BY-NC"),
    "CcBySaGrant": ("CC BY-SA", "CC-BY-SA"),
    "CcByNdGrant": ("CC BY-ND", "CC-BY-ND"),
    "CcByGrant": ("CC BY", "CC-BY"),
    "Cc0Grant": ("CC0", "CC0-1.0"),
}

CASES = [
    ("\n".join(BSD_CLAUSES), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD_CLAUSES[:4]), ["BSD-2-Clause"], "permissive"),
    ("\n".join(BSD_CLAUSES[i] for i in (1, 3, 2)), [], "unknown"),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    (MIT_TEXT, ["MIT"], "permissive"),
    (APACHE_HEADER, ["Apache-2.0"], "permissive"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"], "copyleft"),
    ("junk | without stop\nRELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (
        "Licensed under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Released under the MIT License. Licensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    ("License: ISC. License: MIT. License: ISC.", ["ISC", "MIT"], "permissive"),
    ("© 2019 Nobody, all rights reserved", ["All-Rights-Reserved"], "reserved"),
    ("This work is not licensed under the GPL.", [], "unknown"),
    ("They lost their driving licence at MIT.", [], "unknown"),
    ("Das geht mit der Apache Bahn.", [], "none"),
    (
        f"{generate_text(1, 200_000)}. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        "\n".join([*BSD_CLAUSES[:4], ADVERTISING_CLAUSE, BSD_CLAUSES[4]]),
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        "// Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    ("SPDX-License-Identifier: Zlib", ["Zlib"], "permissive"),
    (
        "All rights reserved. Made available under the terms of the Eclipse Public License v1.0",
        ["EPL-1.0"],
        "copyleft",
    ),
    (
        "You may modify this document under the terms of the GNU Free Documentation License.",
        ["GFDL"],
        "copyleft",
    ),
    (
        "This data is made available under the Open Database License.",
        ["ODbL-1.0"],
        "copyleft",
    ),
    (
        "Photo licensed under CC BY 2.0. Map: license CC BY-SA 2.5",
        ["CC-BY-2.0", "CC-BY-SA-2.5"],
        "copyleft",
    ),
    *((text, [], "none") for text in EDGE_CASE_TEXTS * 2),
]


@pytest.fixture(scope="module")
def scanned(spark):
    df = scan_licenses(
        documents(spark, [text for text, _, _ in CASES], terms=[0] * len(CASES))
    )
    assert "Python" not in explain_plan(df)
    return collect_by_id(df)


@pytest.mark.parametrize("no", range(len(CASES)))
def test_detects_licenses_and_strictest_terms(scanned, no):
    assert (scanned[no]["licenses"], scanned[no]["terms"]) == CASES[no][1:]


def test_sentences_are_identified_in_order(scanned):
    expected = [
        "Copyright",
        "RightsReserved",
        "BsdPreamble",
        "BsdSource",
        "BsdBinary",
        "BsdEndorse",
    ]
    assert scanned[0]["sentence_ids"] == expected


def test_reports_strictest_license_and_breaks_ties_by_first_occurrence(scanned):
    assert [scanned[doc_id]["license"] for doc_id in (10, 11, 13)] == [
        "CC-BY-NC-4.0",
        "ISC",
        None,
    ]


def test_detects_every_grant_without_license_keyword(spark):
    assert set(GRANTS) == {name for name in SENTENCES if name.endswith("Grant")}
    prefixes = (
        "Released under",
        "Distributed under",
        "Available\n * under",
        "Published under the",
        "Governed by",
    )
    cases = [
        (f"{prefix} {name}.", grant, spdx)
        for grant, (name, spdx) in GRANTS.items()
        for prefix in prefixes
    ]
    actual = collect_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    f"{generate_text(1, 9)}. {text} {generate_text(2, 9)}."
                    for text, _, _ in cases
                ],
            )
        )
    )
    for doc_id, (text, grant, spdx) in enumerate(cases):
        assert (actual[doc_id]["sentence_ids"][:1], actual[doc_id]["license"]) == (
            [grant],
            spdx,
        ), text


def test_matches_known_sentences_but_not_common_phrases_without_keyword(spark):
    expected = {
        'The software is provided "as is".': ["AsIs"],
        "(c) 2019 Nobody": ["Copyright"],
        "Released under CC\nBY 4.0.": ["CcByGrant", "Version4"],
        "It is not released under MIT.": ["Denial"],
        "Sooner or later it rose from 2.5 to 4.0.": [],
        "The room is not available to guests.": [],
        "Published by MIT Press.": [],
        "Bread is subject to zero tax.": [],
    }
    actual = collect(scan_licenses(documents(spark, list(expected))))
    assert {row["text"]: row["sentence_ids"] for row in actual} == expected


def test_rules_reference_only_known_sentences():
    assert {
        name for rule in RULES for name in re.findall(r"\w+", rule.sequence)
    } <= set(SENTENCES)


def test_document_licenses_detects_all_notices_in_sample_data(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MIT": "Released under the MIT License.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    expected = {
        row["doc_id"]: {
            name for name, notice in notices.items() if notice in row["text"]
        }
        for row in read_rows(sample_dir, "documents")
    }
    assert any(expected.values())
    actual = collect(queries.document_licenses(spark, sample_dir))
    assert {row["doc_id"]: set(row["licenses"]) for row in actual} == expected
