"""Tests for license detection on common notice formats. Copyright holders are fictitious."""

from tests.comparing import get_final_plan, records
from tests.llm.texts import assert_columns_intact, documents, with_conflicting_columns
from trailsift.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2001 Example Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies.\n"
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by the Free
# Software Foundation, either version 2.1 of the License, or (at your option) any later version.
"""
# Synthetic outline of a full license text: title, body and sample notice.
LGPL_FULL_TEXT = (
    "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n\n"
    + "This License has many terms. " * 200
    + "You may combine it with works licensed under version 3 of the GNU General Public License.\n"
    + GPL
)
MPL = """The contents of this file are subject to the Mozilla Public License Version 1.1. See the
License for details. Portions are Copyright (C) 1999 Example Holder. All Rights Reserved.
"""
BOOST = """Permission is hereby granted, free of charge, to any person or organization to use it:

The copyright notices in the Software and this entire statement must be included.
"""

CASES = {
    None: ([], "none"),
    "": ([], "none"),
    "She got her driving licence at MIT, under a warranty.": ([], "none"),
    "This is not licensed under the MIT License.": ([], "none"),
    "Released under the MIT License.": (["MIT"], "permissive"),
    "a | b |\nLicensed under the Apache License, Version 2.0.\nc": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non-commercial"),
    "All rights reserved.": (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    "© 2020 Example. All Rights Reserved": (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "Licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "License: GPLv2+": (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "SPDX-License-Identifier: BSD-3-Clause": (["BSD-3-Clause"], "permissive"),
    "Subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "Available under the Creative Commons Attribution-ShareAlike 3.0 Licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under CC0.": (["CC0-1.0"], "public-domain"),
    "Licensed under the Example Corp Terms.": (["LicenseRef-Unknown"], "unknown"),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: (["LicenseRef-Unknown"], "unknown"),
    GPL
    + "Filler words. " * 50_000
    + BSD
    + GPL: (
        ["LGPL-2.1-or-later", "BSD-2-Clause"],
        "weak-copyleft",
    ),
    BSD.replace("2001 ", ""): (["BSD-2-Clause"], "permissive"),
    BOOST: (["BSL-1.0"], "permissive"),
    MPL: (["MPL-1.1"], "weak-copyleft"),
    "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n" + MPL: (["MPL-1.1"], "weak-copyleft"),
    "GNU Free Documentation License\nVersion 1.3, 3 November 2008": (
        ["GFDL-1.3-only"],
        "copyleft",
    ),
    LGPL_FULL_TEXT: (["LGPL-2.1-only"], "weak-copyleft"),
    LGPL_FULL_TEXT * 50
    + "License: GPLv3": (["LGPL-2.1-only", "GPL-3.0-only"], "copyleft"),
    "Eclipse Public License - v 2.0\n\n"
    + "A license. " * 20_000: (["EPL-2.0"], "weak-copyleft"),
    "license " * 50_000: ([], "none"),
}


def test_detects_license_notices(spark):
    docs = documents(spark, [(None, text) for text in [*CASES, BSD]])
    actual = records(scan_licenses(with_conflicting_columns(docs, "licenses")))
    assert_columns_intact(actual)
    classifications = [(row["licenses"], row["license_category"]) for row in actual]
    assert classifications == [*CASES.values(), CASES[BSD]]
    assert actual[-1]["sentence_ids"] == [
        "COPYRIGHT",
        "RIGHTS-RESERVED",
        "BSD-GRANT",
        "BSD-SOURCE",
        "BSD-BINARY",
    ]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_detects_all_grant_phrase_variants(spark):
    verbs = "Licensed Released Distributed Published Available Provided Shared".split()
    grants = [
        f"{verb} under"
        for verb in (*verbs, "To you", "Modify it", "Modify this document")
    ]
    grants += [
        "Governed by",
        "This file is covered by",
        "Covered\n * by",
        "Subject to terms of",
    ]
    grants += [
        "The contents of this file are subject to",
        "SPDX-License-Identifier:",
        "License:",
    ]
    cases = {f"{grant} the GNU GPL v3.": ["GPL-3.0-only"] for grant in grants} | {
        "Subject to the terms of the MPL 2.0.": ["MPL-2.0"],
        "This file is not covered by the GNU GPL v3.": [],
        "The subject was covered by a talk.": [],
        MIT_GRANT + "A new subject. " + MIT_NOTICE: ["MIT"],
    }
    actual = records(scan_licenses(documents(spark, list(enumerate(cases)))))
    assert {row["text"]: row["licenses"] for row in actual} == cases


def test_scan_uses_no_python_udfs_or_shuffle(spark, larger_dir):
    scanned_df = scan_licenses(spark.read.parquet(f"{larger_dir}/documents.parquet"))
    misclassified_df = scanned_df.filter(
        "(size(licenses) > 0) != (text RLIKE 'Licen|rights reserved')"
    )
    plan = get_final_plan(misclassified_df)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert misclassified_df.count() == 0
