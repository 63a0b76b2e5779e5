"""Tests for the license classifier, using synthetic notices that are not in its training data."""

import pytest
from pyspark.sql.functions import lit

from cartwake.llm.licenses import LicenseModel
from cartwake.llm.queries import license_notices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_docs_df,
    generate_text,
)
from tests.shop import get_final_plan, read_table, collect_sorted_rows

NOTICES = {
    "This project is released under the MIT license; see LICENSE.": "MIT",
    ' * Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Widget is licensed under the GNU General Public License version 2 or later.": "GPL",
    "Widget is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License.": "AGPL",
    "# Redistribution and use in source and binary forms, with or without": "BSD",
    "Photos are licensed under CC BY 4.0": "CC-BY",
    "Photos are licensed under CC-BY-SA 4.0": "CC-BY-SA",
    "LICENSED UNDER CC BY-NC 4.0, unless noted.": "CC-BY-NC",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Copyright 2026 Example Ltd. All Rights Reserved.": "proprietary",
    "It is free and unencumbered software released into the public domain.": "public-domain",
}
NON_LICENSE_TEXTS = [
    "The MIT campus has a license to sell coffee.",
    "All tables were reserved under the name of the bride.",
    "This tool is licensed under the Frobnitz License.",
    "The general public saw version 3 of the plan.",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 9)} of the {generate_text(-seed, 9)} and"
        for seed in range(1, 300)
    ]
    return LicenseModel.train(
        make_docs_df(spark, [*texts, *EDGE_CASE_TEXTS, "All rights reserved."])
    )


def test_classifies_unseen_notices_and_ignores_other_text(spark, model):
    actual = collect_column(
        model.scan(make_docs_df(spark, [*NOTICES, *NON_LICENSE_TEXTS])), "licenses"
    )
    assert actual == [
        *([family] for family in NOTICES.values()),
        *[[]] * len(NON_LICENSE_TEXTS),
    ]


def test_prediction_requires_template_confirmation(spark, model):
    (row,) = model.scan(
        make_docs_df(spark, ["license: Apache, version 2.0, licensed"])
    ).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("Apache", False)
    ]
    assert row.licenses == []


def test_scans_all_paragraphs_of_edge_case_and_long_texts_in_jvm(spark, model):
    lines = [
        *(generate_text(seed, 12) for seed in range(5000)),
        *["Released under the MIT License."] * 2,
    ]
    docs = make_docs_df(spark, [*EDGE_CASE_TEXTS, "\n".join(lines)]).withColumn(
        "notices", lit("old")
    )
    scanned = model.scan(docs)
    *edge_case_notices, notices = collect_column(scanned, "notices")
    assert not any(
        node in get_final_plan(scanned) for node in ("Python", "Arrow", "Exchange")
    )
    assert edge_case_notices == [[]] * len(EDGE_CASE_TEXTS)
    assert [
        (notice.paragraph, notice.family, notice.similarity) for notice in notices
    ] == [
        (5000, "MIT", 1.0),
        (5001, "MIT", 1.0),
    ]
    assert notices[0].probability > 0.9


def test_matches_substring_search_on_sample_corpus(spark, data_root):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    keywords["proprietary"] = "rights reserved"
    data_dir = str(data_root / "sf0.01")
    expected = sorted(
        (
            doc["doc_id"],
            [family for family, keyword in keywords.items() if keyword in doc["text"]],
        )
        for doc in read_table(data_dir, "documents")
    )
    assert (
        collect_sorted_rows(license_notices(spark, data_dir), "doc_id", "licenses")
        == expected
    )
