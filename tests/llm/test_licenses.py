from __future__ import annotations

import random
import re

import pytest

from tallyhouse.llm.license_notices import TEMPLATES, LicenseTemplate
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def word_set(text):
    return set(re.findall("[a-z0-9]+", text.lower()))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def make_noisy_notice():
        words = " ".join(
            t.text for t in rng.sample(TEMPLATES, rng.choice([1, 1, 2]))
        ).split()
        return " ".join(word for word in words if rng.random() > 0.15) + "."

    texts = ["\n".join(make_noisy_notice() for _ in range(3)) for _ in range(100)]
    rows = scan_licenses(documents(spark, texts), containment=threshold).collect()
    for row in rows:
        expected = {
            (n, template.label, score)
            for n, block in enumerate(map(word_set, row.text.split("\n")))
            for template in TEMPLATES
            if (
                score := len(block & word_set(template.text))
                / len(word_set(template.text))
            )
            and score >= threshold
            and word_set(template.telling_words) <= block
        }
        assert [tuple(match) for match in row.matches] == sorted(expected)
        assert row.score == max((score for *_, score in expected), default=0)
    assert sum(len(row.matches) for row in rows) > 50


def test_phrase_matches_report_word_positions(spark):
    text = (
        "x MIT\nLicense; cc-by CC_BY, Gnu General Public License. amit license, apache"
    )
    row, *edge_case_rows = collect_sorted(
        scan_licenses(documents(spark, [text, *EDGE_CASE_TEXTS]))
    )
    assert row[4:9] == (14, 4, 1, 7, ["cc-by", "gpl", "mit"])
    assert {
        (r.n_base, r.first_word, r.last_word, r.score, *r.labels)
        for r in edge_case_rows
    } == {(0, None, None, 0)}


def test_notice_matches_across_wrapped_lines_but_not_paragraphs(spark):
    filler = generate_prose(random.Random(2), 50)
    wrapped_text = f"{filler}\n# This is free and unencumbered software\n# released into the public domain."
    multi_paragraph_text = "All of us.\nHave rights\n\nand reserved seats."
    rows = collect_sorted(
        scan_licenses(documents(spark, [wrapped_text, multi_paragraph_text]))
    )
    assert [row.labels for row in rows] == [["unlicense"], []]


def test_supports_custom_templates(spark):
    custom_templates = [LicenseTemplate("house", "", "For use within the house only")]
    docs = documents(spark, ["Only for use within the house. MIT license."])
    assert scan_licenses(
        docs, templates=custom_templates, phrases={}
    ).first().labels == ["house"]
