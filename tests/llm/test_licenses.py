"""All license notices and copyright holders in these tests are fictional."""

import re

import pytest

from dimflow.llm import licenses, queries
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

UNSEEN_LICENSE_NOTICES = {
    "This project is licensed under the MIT License - see the file for details.": "mit",
    "Code released under the Apache License 2.0 by its authors.": "apache",
    "The library is distributed under the terms of the GNU Lesser General Public License, v2.1 or later.": "lgpl",
    "# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU General "
    "Public\n# License as published by the Free Software Foundation; either version 2.": "gpl",
    "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "cc-by-sa",
    "Photos LICENSED UNDER CC BY-NC 4.0": "cc-by-nc",
    "Our data is licensed under CC BY 4.0, so credit us.": "cc-by",
    "(c) 2020 Example Ltd, all rights reserved": "proprietary",
    "He left MIT to get a driving license.": "unknown",
    "The tool is licensed under the Frobnicate License.": "unknown",
    "The general public has rights.": "unknown",
    "Ich fahre mit dem Apache.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    docs = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(300)] + [
        (None, None),
        (1, ""),
        (2, "All rights reserved."),
    ] * 20
    return licenses.train(with_conflicting_columns(table(spark, docs)))


def test_classifies_unseen_notices_by_family_or_as_unknown(spark, model):
    scanned_df = licenses.scan(
        table(spark, list(enumerate(UNSEEN_LICENSE_NOTICES))), model
    )
    assert (
        dict(scanned_df.select("text", "license").collect()) == UNSEEN_LICENSE_NOTICES
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs_df = table(
        spark, [(1, "Is the GNU Affero General Public thing like the AGPL?")]
    )
    (row,) = licenses.scan(docs_df, model).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("agpl", False)
    ]
    assert (row.license, row.families) == ("unknown", [])


def test_scans_every_paragraph_of_edge_case_rows(spark, model):
    notices = ["Released under the MIT License", "All rights reserved."]
    long_text = ".\n".join(
        [*(generate_text(seed, 50) for seed in range(2000)), *notices]
    )
    docs_df = with_conflicting_columns(
        table(spark, [(1, None), (1, None), (None, ""), (2, "\n\n."), (3, long_text)])
    )
    actual = (
        licenses.scan(docs_df, model)
        .select("doc_id", "families", "findings.paragraph")
        .collect()
    )
    unmatched_rows = [(doc_id, [], []) for doc_id in (1, 1, None, 2)]
    assert to_multiset(actual) == to_multiset(
        [*unmatched_rows, (3, ["mit", "proprietary"], [2000, 2001])]
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "model.json"))
    assert licenses.LicenseModel.load(spark, path) == model


def test_trains_on_templates_only(spark):
    model = licenses.train(
        table(spark, []),
        [("ours", "Shared under the house rules"), ("unknown", "A house")],
    )
    assert licenses.scan(table(spark, []), model).collect() == []
    assert (
        licenses.scan(table(spark, [(1, "It is shared under the house rules.")]), model)
        .first()
        .license
        == "ours"
    )


def test_detects_sample_corpus_licenses_without_false_positives(spark, medium_dir):
    family_markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "General Public License",
        "mit": "MIT License",
        "proprietary": "rights reserved",
    }
    docs = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            [family for family, marker in family_markers.items() if marker in text],
        )
        for doc_id, text in docs
    ]
    assert to_multiset(
        queries.license_families(spark, medium_dir)
        .select("doc_id", "families")
        .collect()
    ) == to_multiset(expected)
