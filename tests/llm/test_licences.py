import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, collect_rows
from tickertone.llm.jobs import licence_scan
from tickertone.llm.licence_catalogue import Catalogue
from tickertone.llm.licences import (
    detect_document_licences,
    fit_licence_model,
    find_licence_notices,
)

# Worded differently from the model's training examples. The unknown licences are fictional.
HELD_OUT = {
    "This project is released under the terms of the MIT license.": "mit",
    "# SPDX-License-Identifier: Apache-2.0": "apache",
    "LICENSED!! UNDER!! THE!! APACHE!! LICENSE!!": "apache",
    "The code is made available under the BSD 3-Clause License.": "bsd",
    "Our program is distributed under the GNU General Public License v2 or later.": "gpl",
    "This library is licensed under the GNU Lesser General Public License 2.1.": "lgpl",
    "The server is licensed under the GNU Affero General Public License.": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Photo by a reader, licensed under CC BY 2.0": "cc-by",
    "Content on this site is licensed under CC BY-SA 3.0 unless noted.": "cc-by-sa",
    "Licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License": "cc-by-nc",
    "Figures are released under CC BY-ND 4.0.": "cc-by-nd",
    "The data set is released under CC0.": "public-domain",
    "© 2019 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "Released under the Quux Public License.": "unknown",
    "This work is licensed under the Examplia Research Licence.": "unknown",
    "Distributed under the terms of the Wibble License.": "unknown",
    "The pilot's license was suspended after the public inquiry.": None,
    "Apache helicopters were used in version 2 of the plan.": None,
    "Mit freundlichen Grüßen, mit Dank.": None,
    "A copy of this report is free of charge to any reader.": None,
    "They reserved all rooms for the general meeting.": None,
    "The software was released last week under a new name.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    )


def test_accuracy_on_held_out_examples(spark, model):
    notices = find_licence_notices(documents(spark, enumerate(HELD_OUT)), model)
    actual = dict(collect_rows(notices.select("doc_id", "licence")))
    misclassified = {
        text: actual.get(doc_id)
        for doc_id, (text, licence) in enumerate(HELD_OUT.items())
        if actual.get(doc_id) != licence
    }
    assert len(misclassified) <= 0.1 * len(HELD_OUT), misclassified
    assert set(misclassified.values()) <= {"unknown", None}, misclassified
    assert not uses_python_worker(notices)


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = documents(spark, [(1, "Released under the MIT License.")])
    notices = find_licence_notices(docs, model, min_similarity=1.1)
    assert_same_rows(notices.select("predicted", "licence"), [("mit", "unknown")])


def test_custom_paragraph_break_detects_multiline_notice(spark, model):
    docs = documents(
        spark, [(1, "Title\n\nLicensed under the GNU\nGeneral Public\nLicense.")]
    )
    notices = find_licence_notices(docs, model, paragraph_break=r"\n\s*\n")
    assert_same_rows(notices.select("paragraph_no", "licence"), [(1, "gpl")])


def test_returns_licences_for_every_input_row(spark, model):
    multi_licence_text = (
        f"All rights reserved.\n{generate_prose(1, 20_000)} Released under the MIT License.\n"
        * 2
    )
    rows = [
        (1, multi_licence_text),
        (1, multi_licence_text),
        (None, "Licensed under CC BY-NC 4.0."),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = detect_document_licences(
        with_conflicting_columns(documents(spark, rows)), model
    )
    expected = [(1, ["mit", "proprietary"], 4)] * 2 + [(None, ["cc-by-nc"], 1)]
    assert_same_rows(
        actual.drop("probability"),
        expected + [(n, [], 0) for n, _ in EDGE_CASE_DOCUMENTS],
    )


def test_job_detects_licences_in_sample(spark, sample_dir):
    markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General",
        "mit": "MIT License",
        "proprietary": "rights reserved",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                family for family, marker in markers.items() if marker in row["text"]
            ),
        )
        for row in read_records(sample_dir, "documents")
    ]
    assert_same_rows(
        licence_scan(spark, sample_dir).select("doc_id", "licences"), expected
    )


def test_custom_catalogue_adds_families_and_templates(spark, tmp_path):
    path = tmp_path / "wordings.toml"
    path.write_text(
        '[names]\nepl = ["Eclipse Public License", "EPL-2.0"]\nmit = ["X11 License"]\n'
        '[sentences]\nin-house = ["For staff eyes only, never share outside."]\n'
    )
    expected = {
        "The plug-in is released under the Eclipse Public License.": "epl",
        "// SPDX-License-Identifier: EPL-2.0": "epl",
        "Our fonts are licensed under the X11 License.": "mit",
        "Released under the MIT License.": "mit",
        "Draft. FOR STAFF EYES ONLY - never share outside!": "in-house",
        "Released under the Quux Public License.": "unknown",
        "The eclipse drew a large public.": None,
    }
    model = fit_licence_model(documents(spark, []), catalogue=Catalogue.read(path))
    notices = find_licence_notices(documents(spark, enumerate(expected)), model)
    actual = dict(collect_rows(notices.select("doc_id", "licence")))
    assert {
        text: actual.get(doc_id) for doc_id, text in enumerate(expected)
    } == expected


@pytest.mark.parametrize(
    "names",
    [{"unknown": ["Quux"]}, {"quux": []}, {"quux": "Quux"}, {"quux": ["the 2"]}],
)
def test_rejects_invalid_catalogue_entries(names):
    with pytest.raises(ValueError, match=next(iter(names))):
        Catalogue(names)
