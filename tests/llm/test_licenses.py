"""Test the license scan against brute-force containment of every template in every document."""

import random

from curbline.llm import jobs
from curbline.llm.license_templates import Template, common_templates
from curbline.llm.licenses import BAND_ROWS, min_bands_required, scan_licenses
from tests.comparing import assert_same_rows, to_dicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    run_sql,
    uses_python_workers,
)


def containment_score(template: str, text: str) -> float:
    template_shingles, doc_shingles = (
        list(zip(w, w[1:], w[2:])) for w in (template.split(), text.split())
    )
    return sum(shingle in doc_shingles for shingle in template_shingles) / len(
        template_shingles
    )


def test_band_count_is_minimal_for_target_miss_probability():
    band_miss_prob = 1 - (0.8 / 2.2) ** BAND_ROWS
    n_bands = min_bands_required(0.8, 1e-4)
    assert band_miss_prob**n_bands <= 1e-4 < band_miss_prob ** (n_bands - 1)


def test_edited_passages_match_iff_containment_meets_threshold(spark, any_task_size):
    rng = random.Random(9)
    templates = [
        Template(f"L{size:03}", "permissive", random_text(rng, size))
        for size in (3, 7, 12, 90)
    ]
    texts = []
    for _ in range(120):
        words = " ".join(template.text for template in rng.sample(templates, 2)).split()
        passage = " ".join("edit" if rng.random() < 0.06 else word for word in words)
        texts.append(
            f"{random_text(rng, rng.randrange(40))} {passage} {random_text(rng, 9)}"
        )
    expected = []
    for doc_id, text in enumerate(texts):
        scores = {
            template.license: containment_score(template.text, text)
            for template in templates
        }
        matches = {name: score for name, score in scores.items() if score >= 0.8}
        expected.append((doc_id, list(matches), list(matches.values())))
    result = scan_licenses(
        make_documents(spark, enumerate(texts), "doc", "shingle", "at"), templates
    )
    assert_same_rows(
        result.select("doc_id", "licenses", "matches.containment"), expected
    )


def test_each_common_template_matches_only_its_own_license(spark):
    templates = common_templates()
    docs = make_documents(
        spark, ((i, f"See: {t.text.upper()}\nBye") for i, t in enumerate(templates))
    )
    expected = [
        (i, [template.license], template.category)
        for i, template in enumerate(templates)
    ]
    assert_same_rows(scan_licenses(docs).drop("matches"), expected)


def test_handles_edge_case_texts_null_ids_duplicates_and_empty_tables(spark):
    dual_license_text = (
        "filler " * 200_000 + "Under the MIT License. All rights reserved."
    )
    dual_license_result = (
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        "proprietary",
        [200_004, 200_000],
    )
    docs = make_documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, dual_license_text),
            (99, dual_license_text),
            (99, dual_license_text),
        ],
    )
    expected = [(i, [], None, []) for i in range(len(EDGE_CASE_TEXTS))]
    expected += [(doc_id, *dual_license_result) for doc_id in (None, 99, 99)]
    result = scan_licenses(docs).select(
        "doc_id", "licenses", "category", "matches.first_word"
    )
    assert_same_rows(result, expected)
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    assert (
        scan_licenses(make_documents(spark, [(1, "a b c")]), templates=[])
        .first()
        .licenses
        == []
    )


def test_report_on_sample_data(spark, medium_data, plans_behind):
    reference_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|reserved')"
    report = jobs.license_report(spark, medium_data)
    assert not uses_python_workers(plans_behind(report))
    flagged = [(row["doc_id"],) for row in to_dicts(report) if row["licenses"]]
    assert flagged
    assert_same_rows(flagged, run_sql(reference_sql, medium_data))
