"""Test PII detection and redaction. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from curbline.llm import jobs, weak_supervision
from curbline.llm.pii import SpanClassifier, find_personal_data, redact
from tests.comparing import to_dicts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    run_sql,
    uses_python_workers,
)


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(spark, texts, base: bool) -> dict[int, list[tuple[str, int, int]]]:
    result = find_personal_data(
        make_documents(spark, enumerate(texts), "spans", "candidates")
    )
    return {
        row.doc_id: [span[:3] for span in row.spans if span.base == base]
        for row in result.collect()
    }


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256.",
        "0000255.",
        "4111 1111 1111 1111",
        "+1 (555) ",
    ]
    fragments += [
        "010-9999",
        " ",
        ".",
        "-",
        "@",
        "é",
        "\U0001f600",
        "7",
        "\n",
        "x",
        "30569309025904",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts.append("\U0001f600 me@host.example 10.0.0.1 " * 700)
    assert spans_by_id(spark, texts, base=True) == dict(
        enumerate(map(plain_spans, texts))
    )


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["1" * 300_000, "a" * 300_000, "1-" * 150_000, "a@" + "b." * 150_000]
    assert spans_by_id(spark, texts, True) == {
        0: [],
        1: [],
        2: [],
        3: [("email", 0, 300_001)],
    }


def test_weak_supervision_adds_spans_and_rejects_false_positives(spark):
    cases = {
        'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098fedcba"': ["secret"],
        "commit 9f8e7d6c5b4a39281706f5e4/x": [],
        "Please write to Maria Garcia today": ["name"],
        "the General Assembly met": [],
        "my SSN is 219-09-9999": ["ssn"],
        "part 000-12-3456": [],
        "call (212) 555-0187": ["tel"],
        "call +1 (212) 555-0187": [],
        "ann [at] host [dot] org": ["mailbox"],
        "lives at 12 Elm Street": ["address"],
        "order 4111111111111112": [],
    }
    added_spans = spans_by_id(spark, cases, base=False)
    assert [[span[0] for span in added_spans[i]] for i in range(len(cases))] == list(
        cases.values()
    )


def test_estimates_labeler_accuracy_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = rng.choice([-1, 1], (100_000, 1))
    votes = true_labels * np.where(rng.random((100_000, 4)) < accuracy, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimate = weak_supervision.estimate_reliabilities(patterns, counts)
    assert estimate == pytest.approx(accuracy, abs=0.01)


def test_classifier_predicts_when_labelers_abstain():
    features = np.array([[1.0, 1, 0], [-1, 0, 1], [0, 1, 0], [0, 0, 1]])
    weights = weak_supervision.train_classifier(features, np.full(4, 50), np.eye(3)[0])
    assert np.sign(features @ weights).tolist() == [1, -1, 1, -1]


def test_redacts_overlapping_spans_once(spark):
    texts = [None, "", "é a@b.co or +30569309025904."]
    docs = make_documents(spark, enumerate(texts), "result", "spans")
    rows = redact(docs, SpanClassifier.fit(docs)).orderBy("doc_id").collect()
    assert [row.redacted_text for row in rows] == [None, "", "é [EMAIL] or [PHONE]."]
    assert {row.result for row in rows} == {"mine"}


def test_handles_empty_tables_null_ids_and_duplicate_rows(spark):
    assert find_personal_data(make_documents(spark, [])).isEmpty()
    rows = find_personal_data(
        make_documents(spark, [(None, "a@b.co"), *[(1, "a@b.co")] * 2])
    ).collect()
    assert [len(row.spans) for row in rows] == [1, 1, 1]


def test_report_on_sample_data(spark, medium_data, plans_behind):
    columns = run_sql("SELECT doc_id, text FROM documents", medium_data).to_pydict()
    texts = dict(zip(columns["doc_id"], columns["text"]))
    report = jobs.personal_data_report(spark, medium_data)
    assert not uses_python_workers(plans_behind(report))
    rows = to_dicts(report)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        base_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in REFERENCE_RULES) == len(base_spans)
        secret_spans = [
            f"secret:{m.start()}:{m.end()}"
            for m in re.finditer("(?i)[0-9a-f]{40}", text)
        ]
        assert set(filter(None, row["spans"].split(","))) == {
            *base_spans,
            *secret_spans,
        }
