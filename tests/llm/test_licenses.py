import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from tillhouse.llm import jobs
from tillhouse.llm.licenses import scan_licenses

# License texts with fictional copyright holders.
BSD = [
    "Copyright (c) 2020 Example Ltd.\nAll rights reserved.\n\n"
    "Redistribution and use in source and binary forms, with or\n"
    "without modification, are permitted provided that the following conditions are met:\n\n",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions.\n\n",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions.\n\n",
    "3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote products\n"
    "derived from this software without specific prior written permission.\n",
]
MIT = """/* Permission is hereby granted, free of charge, to any person obtaining a
 * copy of this software and associated documentation files (the "Software"), to deal in it, subject to the following:
 *
 * The above copyright notice and this permission notice shall be included in
 * all copies or substantial portions of the Software.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. */"""
GPL = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
# any later version."""
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
CASES = {
    "".join(BSD): (["BSD-3-Clause"], "permissive"),
    "".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
    BSD[0] + BSD[2] + BSD[1]: (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    "".join(BSD[:3]) + generate_text(300, 1) + BSD[3]: (["BSD-2-Clause"], "permissive"),
    MIT: (["MIT"], "permissive"),
    GPL: (["GPL-3.0-or-later"], "copyleft"),
    "Distributed under the LGPLv2.1": (["LGPL-2.1-only"], "weak_copyleft"),
    "It is released under the GPL.": (["LicenseRef-GPL-Unversioned"], "copyleft"),
    "// SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "LICENCED UNDER a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under the MIT License. Images are available under CC BY-ND 2.0.": (
        ["CC-BY-ND-2.0", "MIT"],
        "restricted",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "She studied at MIT and runs Apache 2.0 at home.": ([], "none"),
    "// Copyright 2020 Example\n// SPDX-License-Identifier: GPL-2.0+\nint x;": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: (MIT-0 AND LGPL-2.1-or-later)": (
        ["LGPL-2.1-or-later", "MIT-0"],
        "weak_copyleft",
    ),
    "Dual licensed under the MIT and/or GPLv3 licenses.": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "Licensed under either of Apache License, Version 2.0 or MIT license.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This is not licensed under the MIT License or the GPL.": ([], "unknown"),
    "Example licenses this file\nto you under the Apache License, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Use of this code is governed by a BSD-style license.": (
        ["LicenseRef-BSD-Unversioned"],
        "permissive",
    ),
    "Name: teapot\nLicense: New BSD\nVersion: 2": (["BSD-3-Clause"], "permissive"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.doc_id: row
        for row in scan_licenses(create_df(spark, list(enumerate(CASES)))).collect()
    }


@pytest.mark.parametrize("number, expected", list(enumerate(CASES.values())))
def test_detects_licenses_and_category(scanned, number, expected):
    assert (scanned[number].licenses, scanned[number].category) == expected


def test_sentences_are_reported_in_order(scanned):
    assert scanned[1].sentence_ids == [
        "COPYRIGHT",
        "RIGHTS_RESERVED",
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
    ]
    assert (scanned[1].n_unknown_sentences, scanned[12].n_unknown_sentences) == (0, 1)


def test_sample_matches_substring_search(spark, shops):
    result_df = jobs.license_scan(spark, shops["medium"])
    assert "Exchange" not in get_executed_plan(result_df)
    docs = read_table_rows(shops["medium"], "documents", "doc_id", "text")
    expected = [
        (doc_id, ",".join(name for notice, name in NOTICES.items() if notice in text))
        for doc_id, text in docs
    ]
    assert_same_rows(result_df.select("doc_id", "licenses").collect(), expected)


def test_scan_licenses_handles_edge_cases(spark):
    licensed_docs = [
        (200, generate_text(200_000, 2) + "Released under the MIT License.")
    ] * 2
    expected = [(doc_id, [], "none", [], 0) for doc_id, _ in edge_case_documents()]
    expected += [(200, ["MIT"], "permissive", ["MIT_NAMED"], 0)] * 2
    assert_same_rows(
        scan_licenses(
            create_df(spark, edge_case_documents() + licensed_docs)
        ).collect(),
        expected,
    )
    assert scan_licenses(create_df(spark, [])).collect() == []
