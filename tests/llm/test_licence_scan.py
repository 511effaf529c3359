"""Tests for licence detection on notice wordings unseen in training. All names are fictional."""

import re

import pytest

from shoptide.llm.licence_model import train_licence_model
from shoptide.llm.licence_scan import scan_licences
from shoptide.llm.licence_templates import FAMILIES
from tests.llm.support import create_docs_df, generate_words, text_of
from tests.support import create_df, get_physical_plan, collect_sorted_rows

NOTICES = {
    "This library is open source, and is released under the MIT licence.": ["MIT"],
    "// SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "Widget 4 is distributed under the terms of the BSD 3-Clause License; see below.": [
        "BSD"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL"],
    "# This library is free software; you can redistribute it and/or\n"
    "# modify it under the terms of the GNU Lesser General Public\n"
    "# License as published by the Free Software Foundation; either\n"
    "# version 2.1 of the License, or (at your option) any later version.": ["LGPL"],
    "Our server is licensed under the GNU Affero General Public License v3.0": ["AGPL"],
    "Photos are licensed under a Creative Commons Attribution 3.0 Unported License.": [
        "CC-BY"
    ],
    "Text is released under CC BY-SA 3.0.": ["CC-BY-SA"],
    "LICENSED UNDER CC BY-NC 4.0.": ["CC-BY-NC"],
    "© 2019 Example Press, all rights reserved": ["proprietary"],
    "All rights reserved.\nThe code is released under the MIT License.": [
        "MIT",
        "proprietary",
    ],
    "Licensed under the Frobnicate License, Version 2.0.": [],
    "Licensed under the Zebra General Public License.": [],
    "He lost his pilot's licence, but kept the rights to his memoir.": [],
    "Er fuhr mit Licence und Permission davon.": [],
    "The Apache helicopter was built under license.": [],
}


def detect_licence_families(spark, model, texts):
    scanned_df = scan_licences(create_docs_df(spark, texts), model)
    return [
        families
        for _, families in collect_sorted_rows(scanned_df.select("doc_id", "licences"))
    ]


def test_every_template_is_confirmed_as_its_own_family(spark, licence_model):
    expected = {
        text: [name] for name, family in FAMILIES.items() for text in family.templates
    }
    assert (
        dict(
            zip(
                expected,
                detect_licence_families(spark, licence_model, list(expected)),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.usefixtures("any_size")
def test_distinguishes_unseen_notices_from_hard_negatives_in_long_text(
    spark, licence_model
):
    prefix = text_of(generate_words(0, 3000))
    suffix = text_of(generate_words(1, 50))
    texts = [f"{prefix}.\n{notice}\n\n{suffix}" for notice in NOTICES]
    assert (
        dict(
            zip(
                NOTICES,
                detect_licence_families(spark, licence_model, texts),
                strict=True,
            )
        )
        == NOTICES
    )


def test_notices_without_the_word_licence_are_confirmed(spark, licence_model):
    expected = {
        "Released under the Apache 2.0 terms.": ["Apache"],
        "First.\nReleased under the _Apache_ 2.0 terms.": ["Apache"],
        "Distributed under the terms of the BSD 3-Clause.": ["BSD"],
        "Distributed under the terms of the ISC.": ["ISC"],
    }
    assert (
        dict(
            zip(
                expected,
                detect_licence_families(spark, licence_model, list(expected)),
                strict=True,
            )
        )
        == expected
    )


def test_family_keywords_trigger_classification_regardless_of_separators(
    spark, licence_model
):
    with_keywords = [
        "Mozilla\n# Public",
        "GNU  General-Public",
        "Lesser General Public",
        "Affero General Public",
        "for any purpose, with or without fee",
        "BY_SA",
        "ShareAlike",
        "No-Derivatives",
        "non\u2011commercial",
        "Proprietary",
    ]
    without_keywords = ["They discovered a disc.", "The Apaches rode by sandy hills."]
    scanned_df = scan_licences(
        create_docs_df(spark, with_keywords + without_keywords), licence_model
    )
    notice_counts = [len(row.notices) for row in scanned_df.sort("doc_id").collect()]
    assert notice_counts == [1] * len(with_keywords) + [0] * len(without_keywords)


def test_hard_negative_is_reported_as_unknown_without_python_udfs(spark, licence_model):
    scanned_df = scan_licences(
        create_docs_df(spark, ["First.\nShe has a fishing licence."]), licence_model
    )
    (notice,) = scanned_df.first().notices
    assert (notice.position, notice.family, notice.confirmed) == (1, "unknown", False)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scanned_df))


def test_wording_learned_from_labels_is_unconfirmed_without_template_match(spark):
    labelled_rows = [
        ("BSD", f"The Berkeley licence covers {word}.")
        for word in generate_words(0, 60)
    ]
    labelled_rows += [("no such family", "text"), (None, None)]
    labelled_df = create_df(spark, "family string, paragraph string", labelled_rows)
    model = train_licence_model(spark, labelled_df, max_labelled=50)
    docs = create_docs_df(spark, ["The Berkeley licence covers it."])
    (notice,) = scan_licences(docs, model).first().notices
    assert (notice.family, notice.confirmed) == ("BSD", False)
