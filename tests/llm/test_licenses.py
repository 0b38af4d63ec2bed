from tests.llm.support import make_docs_df, random_prose, with_colliding_columns
from tests.support.tables import assert_rows_equal, collect_rows, read_table_rows
from threadpulse.llm.licenses import with_licenses
from threadpulse.llm.queries import license_report

# Abridged license notices with a fictitious copyright holder.
BSD_CLAUSES = [
    "Copyright (c) 2020 Nobody, Inc. and friends.\n * All rights reserved.",
    "Redistribution and use in source and binary forms, with or\n * without changes, are allowed:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software "
    "without permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it:",
    "The above copyright notice and this permission notice shall be included in all copies.",
]


def comment(*sentences):
    return "/*\n * " + "\n * ".join(sentences) + "\n */"


def assert_licenses(spark, expected_by_text):
    actual_by_text = dict(
        collect_rows(
            with_licenses(make_docs_df(spark, enumerate(expected_by_text))).select(
                "text", "licenses"
            )
        )
    )
    assert actual_by_text == expected_by_text


def test_distinguishes_licenses_by_sentence_sequence(spark):
    assert_licenses(
        spark,
        {
            comment(*BSD_CLAUSES): ["BSD-3-Clause"],
            comment(*BSD_CLAUSES[:4], BSD_CLAUSES[5]): ["BSD-2-Clause"],
            comment(BSD_CLAUSES[1], BSD_CLAUSES[3], BSD_CLAUSES[2], BSD_CLAUSES[5]): [
                "LicenseRef-Unknown"
            ],
            comment(
                *BSD_CLAUSES[1:4], "You need our permission to sell it.", BSD_CLAUSES[5]
            ): ["LicenseRef-Unknown"],
            comment(*MIT, *BSD_CLAUSES, *MIT): ["BSD-3-Clause", "MIT"],
            comment(*reversed(MIT)): ["LicenseRef-Unknown"],
            comment(BSD_CLAUSES[0]): ["LicenseRef-All-Rights-Reserved"],
        },
    )


def test_ignores_notices_quoted_in_full_license_text(spark):
    title = "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nCopyright (C) Nobody.\n\n"
    body = (
        "A work may be distributed under the terms of this License. You have rights. "
        * 100
    )
    sample_notice = (
        "You can modify it under the terms of the GNU GPL version 2 or later. "
    )
    footer = 'Get your employer to sign a "copyright disclaimer" for the program. '
    full_text = title + body + sample_notice + footer
    unknown_notice = "Licensed under the Nobody License."
    assert_licenses(
        spark,
        {
            full_text: ["GPL-2.0-only"],
            full_text + unknown_notice: ["GPL-2.0-only", "LicenseRef-Unknown"],
            sample_notice + full_text: ["GPL-2.0-only", "GPL-2.0-or-later"],
            f"{title}Released under the MIT License.\n\n{full_text}": [
                "GPL-2.0-only",
                "MIT",
            ],
            title + "You have rights. " * 5000: ["GPL-2.0-only"],
            "Mozilla Public License Version 2.0\n\nAn essay on its history.": [],
        },
    )


def test_detects_single_sentence_notice_variants(spark):
    assert_licenses(
        spark,
        {
            "RELEASED UNDER THE\n# MIT LICENCE!": ["MIT"],
            "License: MIT": ["MIT"],
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not.': [
                "Apache-2.0"
            ],
            "You can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation; either version 2 "
            "of the License, "
            "or (at your option) any later version.": ["GPL-2.0-or-later"],
            "Released under GPL v2. Available under Apache 2.0.": [
                "Apache-2.0",
                "GPL-2.0-only",
            ],
            "Eggplants are available under the counter.": [],
            "Distributed under GPLv3+.": ["GPL-3.0-or-later"],
            "Licensed under the GNU Lesser General Public License v2.1.": [
                "LGPL-2.1-only"
            ],
            "It is subject to the terms of the Mozilla Public License, v. 2.0.": [
                "MPL-2.0"
            ],
            "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": [
                "CC-BY-NC-SA-4.0"
            ],
            "Available under CC BY 2.5.": ["CC-BY-2.5"],
            "// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;": [
                "Apache-2.0",
                "MIT",
            ],
            "Licensed under the Nobody License.": ["LicenseRef-Unknown"],
            "This is not licensed under the MIT License.": [],
            "I studied at MIT, and have a driving licence. The GPL 3 is long.": [],
        },
    )


def test_handles_edge_case_rows(spark):
    long_text = (
        f"{random_prose(1, 200_000)} released under the MIT License {random_prose(2)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "© Nobody. My rights!"),
        (None, "© Nobody. My rights!"),
        (3, long_text),
    ]
    result_df = with_licenses(with_colliding_columns(make_docs_df(spark, rows)))
    assert_rows_equal(
        result_df.select("doc_id", "licenses", "license_sentences", "row"),
        [
            *((doc_id, [], [], "extra") for doc_id in (1, 2)),
            *[(None, [], ["copyright", "unknown"], "extra")] * 2,
            (3, ["MIT"], ["grant:MIT"], "extra"),
        ],
    )
    assert_rows_equal(with_licenses(make_docs_df(spark, [])), [])


def test_sample_licenses_match_substring_search(spark, sample_dir):
    notices = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0-only": "licensed under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for license_id, notice in notices.items()
                if notice in text.lower()
            ),
        )
        for doc_id, text, *_ in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        license_report(spark, sample_dir).select("doc_id", "licenses"), expected
    )
