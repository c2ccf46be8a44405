"""Tests for license detection. The notices are synthetic and worded differently from the templates."""

import re

import pytest

from formbook.llm import queries
from formbook.llm.licenses import (
    detect_document_licenses,
    find_notices,
    train_license_model,
)
from tests.compare import query_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns

NOTICES = {
    "The toolkit is provided to you under the MIT licence, see the file beside it.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and\n"
    '# associated documentation files (the "Software"), to deal in the Software': "MIT",
    'Copyright 2020 Example Ltd. All rights reserved. Licensed under the Apache License, Version 2.0 (the "License")': "Apache",
    "You may share it under the GNU LESSER GENERAL PUBLIC LICENSE, version 2.1 or later.": "LGPL",
    "The server falls under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "Photo by somebody, CC BY-SA 3.0, via a picture archive": "CC-BY-SA",
    "Shared as Creative Commons Attribution-NonCommercial 2.5": "CC-BY-NC",
    "Our data are open (CC BY 4.0).": "CC-BY",
    "© 2024 Example Press. All Rights Reserved.": "Proprietary",
    "The source is covered by a BSD-style license that can be found in the root folder.": "BSD",
    "He lost his fishing license in the spring, and the general public never heard of it.": "unknown",
    "Licensed under the Example Corp Evaluation License, Version 2.0.": "unknown",
    "MIT and Apache are names, and these seats are reserved.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )


def test_license_scan_finds_notices_without_python_udfs_or_shuffling_text(
    spark, sample_dir
):
    markers = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "reserved": "Proprietary",
    }
    expected = {
        doc["doc_id"]: ",".join(
            sorted(
                family for marker, family in markers.items() if marker in doc["text"]
            )
        )
        for doc in query_rows(sample_dir, "FROM documents")
    }
    result_df = queries.license_scan(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|RDD", plan) and not re.search(
        "Exchange .*\n(?!.*partial_)", plan
    )
    assert {row.doc_id: row.families for row in result_df.collect()} == expected


def test_classifies_unseen_wordings_without_false_positives(spark, model):
    actual = sorted(
        detect_document_licenses(documents(spark, enumerate(NOTICES)), model).collect()
    )
    assert [row.license for row in actual] == list(NOTICES.values())


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    docs = documents(
        spark, [(1, "Redistribution and use in source and binary forms are permitted.")]
    )
    [notice] = find_notices(docs, model).collect()
    assert (notice.family, notice.confirmed) == ("BSD", False)
    assert detect_document_licenses(docs, model).first().license == "unknown"


def detect_license_families(spark, model, texts):
    rows = sorted(
        detect_document_licenses(documents(spark, enumerate(texts)), model).collect()
    )
    return {text: row.families for text, row in zip(texts, rows, strict=True)}


def test_detects_all_notices_in_short_paragraph(spark, model):
    expected = {
        "Use it under the MIT License or the Apache License, Version 2.0.": [
            "Apache",
            "MIT",
        ],
        "Choose the Mozilla Public License, the GNU General Public License or the GNU Lesser General Public License.": [
            "GPL",
            "LGPL",
            "MPL",
        ],
        "Text under CC BY 4.0, photos under CC BY-SA 4.0, code under the ISC License.": [
            "CC-BY",
            "CC-BY-SA",
            "ISC",
        ],
        "Licensed under the Apache License, Version 2.0. For the parser, permission is hereby granted, free of "
        "charge, to anybody obtaining a copy of this software and associated documentation files.": [
            "Apache",
            "MIT",
        ],
    }
    assert detect_license_families(spark, model, expected) == expected


def test_falls_back_to_another_family_when_top_prediction_matches_no_template(
    spark, model
):
    text = "Redistribution and use in source and binary forms, with or without modification, are permitted. Icons: CC0"
    notices = (
        find_notices(documents(spark, [(1, text)]), model)
        .orderBy("confidence", ascending=False)
        .collect()
    )
    assert [(row.family, row.confirmed) for row in notices] == [
        ("BSD", False),
        ("Public-Domain", True),
    ]
    assert notices[1].template_match == 1


def test_notice_does_not_match_similar_license_families(spark, model):
    expected = {
        text: [family] * (family != "unknown") for text, family in NOTICES.items()
    }
    expected |= {
        "Maps: CC BY-NC-SA 4.0": ["CC-BY-NC"],
        "Ours is a Creative Commons Attribution-ShareAlike 4.0 International License.": [
            "CC-BY-SA"
        ],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License, version 3, as published by the Free Software Foundation.": [
            "AGPL"
        ],
    }
    assert detect_license_families(spark, model, expected) == expected


def test_scans_every_paragraph_of_long_text(spark, model):
    text = (
        "Some words.\n" * 20_000
        + "Released under the MIT License.\r\n\r\nMore words\n\nIcons: CC0"
    )
    notices = sorted(find_notices(documents(spark, [(1, text)]), model).collect())
    assert [(row.paragraph, row.family) for row in notices] == [
        (20_000, "MIT"),
        (20_002, "Public-Domain"),
    ]


def test_detects_all_notices_in_long_paragraph_and_ignores_scattered_keywords(
    spark, model
):
    parts = [
        "Photo: CC BY-NC 4.0",
        "made by nd",
        "Released under the MIT License",
        "GNU General",
        "Public License",
    ]
    text = (" filler" * 5_000 + " ").join(parts)
    assert detect_document_licenses(
        documents(spark, [(1, text)]), model
    ).first().families == ["CC-BY-NC", "MIT"]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [
        *make_edge_case_rows(),
        (5, "All rights reserved."),
        (5, "All rights reserved."),
    ]
    actual = detect_document_licenses(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert {row.doc_id: row.families for row in actual} == {
        doc_id: ["Proprietary"] * (doc_id == 5) for doc_id, _ in rows
    }
    empty_df = documents(spark, [])
    assert (
        detect_document_licenses(empty_df, train_license_model(empty_df)).count() == 0
    )
