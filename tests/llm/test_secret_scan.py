"""Tests for secret scanning. All passwords, keys and tokens are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.guess_cost import (
    SEGMENT_BITS,
    PasswordStrengthEstimator,
    brute_force_bits,
    total_guess_bits,
)
from tallyhouse.llm.secret_scan import (
    PATTERN_KINDS,
    common_words,
    find_secrets,
    mask_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted

GUESSER = PasswordStrengthEstimator(["horse", "battery", "bat", "terry"])


@pytest.mark.parametrize(
    "password, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("horsebattery", ["word", "word"]),
        ("Summer24.12.1999", ["word", "date"]),
        ("1qaz2wsx", ["walk", "walk"]),
        ("x9x9x9x9x9x9", ["repeat"]),
        ("dragonk7#Zp!2019", ["word", "brute", "date"]),
        ("", []),
    ],
)
def test_detects_each_password_pattern(password, patterns):
    assert [segment.pattern for segment in GUESSER.segment(password)] == patterns


def test_segmentation_has_minimum_guess_cost():
    @cache
    def compute_min_bits(password, start):
        bits_per_char = brute_force_bits(password)
        candidates = [
            (end, (end - start) * bits_per_char)
            for end in range(start + 1, len(password) + 1)
        ]
        candidates += [
            (match.end, match.bits)
            for match in GUESSER.matches(password)
            if match.start == start
        ]
        return min(
            (
                SEGMENT_BITS + bits + compute_min_bits(password, end)
                for end, bits in candidates
            ),
            default=0,
        )

    rng = random.Random(1)
    fragments = [
        "horse",
        "B4t",
        "tery",
        "1987",
        "0102",
        "asdf",
        "gh",
        "zz",
        "z",
        "#",
        "İ",
    ]
    for _ in range(300):
        password = "".join(rng.choices(fragments, k=rng.randint(1, 5)))
        segments = GUESSER.segment(password)
        assert (
            "".join(password[segment.start : segment.end] for segment in segments)
            == password
        )
        assert total_guess_bits(segments) == pytest.approx(
            compute_min_bits(password, 0)
        )


def test_fixed_patterns_match_reference_regexes(spark):
    def find_expected_spans(text):
        assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        rules = (
            (assignment_pattern, 2, 8),
            ("AKIA[A-Z0-9]+", 0, 16),
            ("[0-9a-f]+", 0, 32),
        )
        return sorted(
            (match.start(group), kind_index, match.end(group))
            for kind_index, (pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )

    rng = random.Random(2)
    fragments = [
        "Token=",
        "secret: ",
        'API_KEY" = "',
        "toKen=",
        "AKIA",
        "0123456789",
        "ab" * 8,
    ]
    texts = [
        "".join(rng.choices([*fragments, " ", "😀", "Q7"], k=12)) for _ in range(300)
    ]
    for row in find_secrets(documents(spark, texts + EDGE_CASE_TEXTS)).collect():
        pattern_matches = [
            secret for secret in row.secrets if secret.kind in PATTERN_KINDS
        ]
        assert [
            (s.start, PATTERN_KINDS.index(s.kind), s.end) for s in pattern_matches
        ] == find_expected_spans(row.text)


def test_guess_cost_detects_secrets_missed_by_patterns_and_ignores_prose(spark):
    expected = {
        "pwd = 'k7#Zp!q2Lm$x'": [("strong", "k7#Zp!q2Lm$x")],
        "db://app:Summer2019@host/x": [("weak", "Summer2019")],
        "Authorization: Bearer 9fK2mQ7xLp0vT4zR": [("strong", "9fK2mQ7xLp0vT4zR")],
        "My password is hunter2.": [("weak", "hunter2")],
        "passcode: qwerty": [("weak", "qwerty")],
        "password=abcdefgh!x9#Qz": [
            ("assign", "abcdefgh"),
            ("strong", "abcdefgh!x9#Qz"),
        ],
        "The password is incorrect. The secret: horse": [],
        "pwd: battery": [],
        "pwd=${DB_PASSWORD} pwd=<your password> pwd=******** pwd=settings.get()": [],
    }
    for row in find_secrets(documents(spark, expected), ["horse", "battery"]).collect():
        assert [(s.kind, row.text[s.start : s.end]) for s in row.secrets] == expected[
            row.text
        ]


def test_masking_merges_overlapping_secrets(spark):
    texts = [
        f'😀 token = "{"0a" * 20}" and AKIA{"X7" * 8}.',
        "token=" + "Zq8" * 50_000,
        "",
        None,
    ]
    masked = [row.text for row in collect_sorted(mask_secrets(documents(spark, texts)))]
    assert masked == ['😀 token = "[SECRET]" and [SECRET].', "token=[SECRET]", "", None]


def test_common_words_are_sorted_by_frequency_then_alphabetically(spark):
    docs = documents(spark, ["Pear pear, of fig", "apple kiwi", None])
    assert common_words(docs, size=3) == ["pear", "apple", "fig"]


def test_report_assignment_spans_start_at_key_name(spark, tmp_path):
    expected = {
        "😀 Token = 'abcdefgh'": "assign:2:19",
        f"{'0' * 31}api_key=AKIA{'X7' * 6}": "hex:0:32,assign:31:55,access:39:55",
        f"secret:{'0a' * 16}": "assign:0:39,hex:7:39",
        "passwd=short": "",
        None: "",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    result_rows = collect_sorted(queries.secret_spans(spark, str(tmp_path)))
    for row, spans in zip(result_rows, expected.values(), strict=True):
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert all(row[f"n_{kind}"] == spans.count(kind) for kind in PATTERN_KINDS)
