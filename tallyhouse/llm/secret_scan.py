"""Detect and mask credentials in text.

Three fixed patterns cover the simple cases. In addition, every value in a credential context (after
a key such as ``pwd``, in a URL, after ``Bearer``) is segmented to estimate its guess cost, which
distinguishes generated keys and human passwords from prose and placeholders. The attack dictionary
is built from corpus-wide word counts with map-side aggregation. The scan itself needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    with_columns_evaluated_once,
    map_texts,
    restore_columns,
    stash_columns,
    settled,
)
from tallyhouse.llm.guess_cost import (
    COMMON_PASSWORDS,
    MIN_WORD,
    PasswordStrengthEstimator,
    Segment,
    total_guess_bits,
)
from tallyhouse.llm.words import letter_words

KINDS = ("assign", "access", "hex", "strong", "weak")
PATTERN_KINDS = KINDS[:3]
STRONG_BITS = 45.0
MIN_VALUE_LENGTH = 6
MASK = "[SECRET]"

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
# Maps each kind to (pattern, minimum secret length). The only capture group is the secret.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _IGNORE_CASE_FLAGS,
        ),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
_SECRET_KEY_NAMES = (
    "pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|secret)[_-]?key"
)
_CONTEXT = re.compile(
    rf"""(?:{_SECRET_KEY_NAMES})["']?[ \t]*(?:=>|:=|[:=])[ \t]*
            (?:"([^"\n]*)"|'([^'\n]*)'|([^\s"',;]+))
       | (?:{_SECRET_KEY_NAMES})[ ]is[ ]["']?(?=[a-z]*[0-9@$%^&*_+=\#])([^\s"',;]*[^\s"',;.])
       | bearer[ ]+(?=[a-z]*[0-9_])([\w.~+/=-]+)
       | ://[^\s/:@]+:([^\s/@]+)@""",
    _IGNORE_CASE_FLAGS | re.VERBOSE,
)
# Placeholders used instead of real secrets in documentation and code.
_PLACEHOLDER = re.compile(
    r"[$%]?[{(<\[].*|\$[A-Z_]+|[\w.]+[(\[].*[(\[\])]|[\w.]+[(\[]|(.)\1*"
    r"|(?i:(?:your|my)[_ -].*|change[_ -]?me|example|redacted|required|optional|undefined|string)"
)
# Substring checks are much faster than the key name regexes, and most texts contain none of these.
_PREFILTER_KEYWORDS = ("pass", "pwd", "secret", "token", "key", "bearer", "://")
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, guess_bits: double,"
    " patterns: array<string>, match_start: long>>, masked string"
)


def common_words(
    docs: DataFrame, size: int = 20_000, *, text_col: str = "text"
) -> list[str]:
    """Return the top ``size`` words by descending frequency, breaking ties alphabetically."""
    words = docs.select(F.explode(letter_words(text_col)).alias("word"))
    words = words.filter(F.length("word").between(MIN_WORD, 24))
    counts = words.groupBy(F.lower("word").alias("word")).agg(
        F.count("*").alias("uses")
    )
    counts = settled(counts, "word-counts")

    # Find the frequency cutoff first so that tasks do not each send their own top ``size`` words.
    min_frequency, remaining = 0, size
    for min_frequency, n_words in (
        counts.groupBy("uses").count().orderBy(F.desc("uses")).head(size)
    ):
        if (remaining := remaining - n_words) <= 0:
            break
    top_words = counts.filter(F.col("uses") >= min_frequency).orderBy(
        F.desc("uses"), "word"
    )
    return [row.word for row in top_words.head(size)]


def find_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] = (),
    *,
    strong_bits: float = STRONG_BITS,
    mask: str = MASK,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets`` and ``masked_text``, in which each secret is replaced with ``mask``.

    Each secret has a ``kind``, a ``start`` and exclusive ``end`` in code points, ``guess_bits``,
    and the ``patterns`` of its minimum-cost segmentation. Secrets are sorted by start, then kind:

    * ``assign``: a value of at least eight characters assigned to a password, secret, token or key;
    * ``access``: a cloud access key id; ``hex``: 32 or more lowercase hexadecimal digits;
    * ``strong``: any other value in a credential context that costs at least ``strong_bits``;
    * ``weak``: a value below that threshold, unless it is prose or a placeholder.

    ``match_start`` is the start of the full match: the key name for ``assign``, else ``start``.
    Overlapping secrets share a single mask. Null and empty texts have no secrets and are unchanged.
    Rows are scanned independently and in full, including duplicates. Empty input returns no rows.
    """
    estimator = PasswordStrengthEstimator(dictionary)

    def scan(text: str) -> tuple[list[tuple], str | None]:
        findings = sorted(
            _scan_text(text, estimator, strong_bits),
            key=lambda secret: (secret[1], KINDS.index(secret[0])),
        )
        return findings, _apply_mask(text, findings, mask) if findings else None

    df = stash_columns(docs, text=F.col(text_col))
    df = with_columns_evaluated_once(
        df, found=map_texts(scan, _FINDINGS_SCHEMA, F.col("text"))
    )
    masked = F.coalesce("found.masked", "text")
    return restore_columns(df, docs, secrets=F.col("found.secrets"), masked_text=masked)


def mask_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] = (),
    *,
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Mask everything :func:`find_secrets` detects in the text, keeping the same rows and columns."""
    scanned_df = find_secrets(
        stash_columns(docs, text=F.col(text_col)), dictionary, **options
    )
    return restore_columns(scanned_df, docs, **{text_col: F.col("masked_text")})


def _scan_text(
    text: str, estimator: PasswordStrengthEstimator, strong_bits: float
) -> Iterator[tuple]:
    def build_finding(
        kind: str, span: tuple[int, int], segments: list[Segment], match_start: int
    ) -> tuple:
        return (
            kind,
            *span,
            total_guess_bits(segments),
            [segment.pattern for segment in segments],
            match_start,
        )

    lower_text, reported_spans = text.lower(), set()
    has_keyword = any(keyword in lower_text for keyword in _PREFILTER_KEYWORDS)
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text) if has_keyword or kind != "assign" else ():
            if len(match[1]) >= min_length:
                reported_spans.add(match.span(1))
                yield build_finding(
                    kind, match.span(1), estimator.segment(match[1]), match.start()
                )

    for match in _CONTEXT.finditer(text) if has_keyword else ():
        value, span = match[match.lastindex], match.span(match.lastindex)
        if (
            span in reported_spans
            or len(value) < MIN_VALUE_LENGTH
            or _PLACEHOLDER.fullmatch(value)
        ):
            continue
        segments = estimator.segment(value)
        if total_guess_bits(segments) >= strong_bits:
            yield build_finding("strong", span, segments, span[0])
        elif not _is_prose(value, segments):
            yield build_finding("weak", span, segments, span[0])


def _is_prose(value: str, segments: list[Segment]) -> bool:
    letters = value.rstrip(".:)").replace(" ", "")
    has_keyboard_walk = any(segment.pattern == "walk" for segment in segments)
    return (
        letters.isalpha()
        and letters.lower() not in COMMON_PASSWORDS
        and not has_keyboard_walk
    )


def _apply_mask(text: str, secrets: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in secrets:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
