"""Test the license classifier on notices not seen during training. All paragraphs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import make_edge_case_rows, prose
from tillhouse.llm import queries
from tillhouse.llm.license_catalog import generate_catalog_examples
from tillhouse.llm.licenses import (
    sample_corpus_examples,
    scan_licenses,
    train_license_model,
)

UNSEEN_NOTICES = {
    "Our code comes with the Apache License (version 2.0), see the NOTICE file": [
        "Apache"
    ],
    "distributed under an MIT licence": ["MIT"],
    "You can use it as the GNU General Public License allows, either version 3 or later.": [
        "GPL"
    ],
    "Covered by the GNU Lesser General Public License 2.1": ["LGPL"],
    "// SPDX-License-Identifier: AGPL-3.0-only": ["AGPL"],
    "Photo: Ana Example, CC BY-SA 4.0": ["CC-BY-SA"],
    "Photo: Ana Example, CC BY 4.0": ["CC-BY"],
    "Shared as Creative Commons Attribution-NonCommercial 4.0": ["CC-BY-NC"],
    "© 2020 Beispiel GmbH. ALLE RECHTE VORBEHALTEN!": ["all-rights-reserved"],
    f"{prose(1, 300)} New BSD License {prose(2, 300)}".replace("\n", " "): ["BSD"],
    "You need a fishing license, and the general public is not admitted.": [],
    "Licensed under the Lighthouse Community License, version 1.": [],
    "The MIT campus lies on a river.": [],
    "Seats are reserved and all have equal rights.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(generate_catalog_examples(spark))


def test_classifies_unseen_notices(documents, model):
    scanned = scan_licenses(documents(list(enumerate(UNSEEN_NOTICES))), model)
    assert dict(collect_rows(scanned.select("text", "licenses"))) == UNSEEN_NOTICES
    assert len(model.weights) < 500


def test_probabilities_are_calibrated_on_held_out_examples(spark, model):
    scanned = scan_licenses(
        generate_catalog_examples(spark, per_family=30, seed=7), model
    )
    findings = scanned.select(
        F.col("family").alias("truth"), F.inline_outer("findings")
    ).fillna({"family": "unknown"})
    correct = (F.col("family") == F.col("truth")).cast("int")
    assert findings.agg(F.avg(correct)).first()[0] > 0.97
    accuracy, confidence = (
        findings.filter("probability is not null")
        .agg(F.avg(correct), F.avg("probability"))
        .first()
    )
    assert abs(accuracy - confidence) < 0.03
    assert findings.filter(
        "probability + unknown_probability > 1.000001 or unknown_probability > probability"
    ).isEmpty()


def test_prediction_without_template_match_is_not_confirmed(documents, model):
    row = scan_licenses(
        documents(
            [(1, "first\n\nLicensed under the Affero General terms, GNU Affero")]
        ),
        model,
    ).first()
    assert [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in row.findings
    ] == [(2, "AGPL", False)]
    assert (row.n_paragraphs, row.licenses) == (3, [])


def test_query_detects_corpus_licenses_without_python_udfs(spark, medium_dir, stored):
    phrases = {
        "Apache L": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU Gen": "GPL",
        "MIT License": "MIT",
    }
    phrases["rights reserved"] = "all-rights-reserved"
    expected = [
        (
            doc_id,
            ",".join(family for phrase, family in phrases.items() if phrase in text),
        )
        for doc_id, text in stored("documents", "doc_id", "text")
    ]
    result = queries.license_scan(spark, medium_dir)
    assert_same_rows(result.select("doc_id", "licenses"), expected)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_cases_column_collisions_and_empty_input(documents, model):
    rows = [
        *make_edge_case_rows(),
        *[(None, "MIT License\n" * 2000 + "All rights reserved.")] * 2,
    ]
    scanned = scan_licenses(documents(rows, "licenses", "family"), model)
    expected = [(doc_id, [], "extra") for doc_id, _ in make_edge_case_rows()]
    expected += [(None, ["MIT", "all-rights-reserved"], "extra")] * 2
    assert_same_rows(scanned.select("doc_id", "licenses", "family"), expected)
    assert scan_licenses(documents([]), model).isEmpty()


def test_labels_corpus_examples_by_template_match(documents):
    paragraphs = {
        "The mit licence!": "MIT",
        "Submit license plates": None,
        "CC BY-NC-SA 4.0": "CC-BY-NC",
        "": None,
    }
    docs = documents(
        [(1, "\n".join(paragraphs)), (1, "\n".join(paragraphs)), (None, None)], "family"
    )
    assert_same_rows(sample_corpus_examples(docs), paragraphs.items())
    assert (
        sample_corpus_examples(
            documents(make_edge_case_rows()), max_examples=20
        ).count()
        == 20
    )
    assert sample_corpus_examples(documents([])).isEmpty()


def test_trains_on_custom_license_families(spark, documents):
    rows = [(f"{prose(n, 5)} shop terms apply", "shop") for n in range(40)] + [
        (prose(n, 9), None) for n in range(80)
    ]
    examples = spark.createDataFrame(
        [*rows, (None, "shop")], "text string, family string"
    )
    custom_model = train_license_model(examples, {"shop": ["Shop terms apply"]})
    assert scan_licenses(
        documents([(1, "Our SHOP TERMS apply.")]), custom_model
    ).first().licenses == ["shop"]
    with pytest.raises(ValueError, match="no licence family"):
        train_license_model(examples.limit(0))
