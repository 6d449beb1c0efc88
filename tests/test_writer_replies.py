"""Tests for parsing, evaluating and releasing recorded writer replies, using synthetic data."""

from __future__ import annotations

import json

from tallyhouse.commentary import release
from tallyhouse.commentary.replies import NO_REPLY, NOT_JSON, WRONG_SHAPE, parse_replies
from tallyhouse.commentary.reports import writer_evaluation
from tallyhouse.plans.executive_commentary import executive_commentary
from tests import clean_books
from tests.builders import (
    make_audited_extracts,
    make_insight,
    packet,
    make_packet_issue,
    make_reply,
    reply_text,
)
from tests.helpers import assert_same_rows, collect_by_key, collect_sorted_rows


def test_parse_replies_enforces_strict_json_and_schema(extracts_of):
    valid_json = reply_text()
    expected_errors = {
        valid_json: None,
        f"\n {json.dumps(json.loads(valid_json), indent=2, sort_keys=True)}\n": None,
        reply_text(
            known_facts=None, top_insights=[None, {"title": "Left to the rules"}]
        ): None,
        None: NO_REPLY,
        "": NOT_JSON,
        valid_json[:-1]: NOT_JSON,
        valid_json[:-1] + ",}": NOT_JSON,
        valid_json[:-1] + ', "known_facts": []}': NOT_JSON,
        f"```json\n{valid_json}\n```": NOT_JSON,
        f"{valid_json} Hope this helps.": NOT_JSON,
        f"{valid_json}]": NOT_JSON,
        f"{valid_json},{valid_json}": NOT_JSON,
        f"/* note */ {valid_json}": NOT_JSON,
        valid_json.replace('"', "'"): NOT_JSON,
        valid_json.replace("main concern", "main\tconcern"): NOT_JSON,
        "null": WRONG_SHAPE,
        f"[{valid_json}]": WRONG_SHAPE,
        valid_json[:-1] + ', "mood": null}': WRONG_SHAPE,
        valid_json.replace("known_facts", "KNOWN_FACTS"): WRONG_SHAPE,
        reply_text(known_facts="REVENUE"): WRONG_SHAPE,
        reply_text(known_facts=["REVENUE", 7]): WRONG_SHAPE,
        reply_text(
            top_insights=[make_insight(), make_insight(title=12345)]
        ): WRONG_SHAPE,
        reply_text(top_insights=[make_insight(), make_insight(extra="x")]): WRONG_SHAPE,
    }
    extracts = extracts_of(
        writer_replies=[make_reply(n, text) for n, text in enumerate(expected_errors)]
    )
    parsed_by_id = collect_by_key(parse_replies(extracts["writer_replies"]), "reply_id")
    assert {
        text: parsed_by_id[n].unreadable for n, text in enumerate(expected_errors)
    } == expected_errors
    assert parsed_by_id[0].top_insights[0].asDict() == make_insight()


def test_writer_evaluation_deduplicates_replies(spark, folder_of):
    issues = [
        make_packet_issue(),
        make_packet_issue("I-2", "Low"),
        make_packet_issue("I-2"),
        make_packet_issue("I-3", "Low"),
    ]
    text_with_two_violations = reply_text(
        top_insights=[make_insight(priority="low", title="Down by 5 percent")]
    )
    folder = folder_of(
        review_packets=[packet(1, issues=issues), packet(2, marts_present=False)],
        writer_replies=[
            *[make_reply(1, reply_text())] * 2,
            make_reply(2, text_with_two_violations),
            make_reply(3, reply_text(known_facts=["INVENTED"])),
            make_reply(4, reply_text(executive_summary="Too short.")),
            make_reply(5, None),
            make_reply(6, reply_text(), packet_id=2),
            make_reply(7, reply_text(), packet_id=9, writer=None),
            make_reply(8, reply_text(), subject="company"),
        ],
    )
    assert_same_rows(
        writer_evaluation(spark, folder).collect(),
        [
            ("test-writer", 1, 5, 2, 1, 1, 1, 1, 0.2, 3, 2, 1, 1 / 3),
            (None, 1, 0, 0, 0, 0, 0, 0, None, 0, 0, 0, None),
        ],
    )


def test_executive_commentary_assigns_release_status_to_each_company_reply(
    spark, folder_of
):
    cited_issue_ids = ["ISS-MARGIN-202512"]
    texts = [
        reply_text(
            top_insights=[make_insight(issue_ids=cited_issue_ids, entity_ids=[])]
        ),
        reply_text(top_insights=[]),
        reply_text(top_insights=[make_insight(summary="Margin fell due to 3 things.")]),
        "{",
    ]
    replies = [make_reply(n, text, subject="company") for n, text in enumerate(texts)]
    replies += [
        replies[0],
        make_reply(8, "{"),
        make_reply(9, "{", subject="company", period="2025-11"),
    ]
    folder = folder_of(
        **make_audited_extracts(clean_books.tables()), writer_replies=replies
    )
    revenue_evidence = ("REVENUE", 85_800, "currency")
    null_fields = (None,) * 7
    assert collect_sorted_rows(
        executive_commentary(spark, folder).filter("period = '2025-12'").drop("period")
    ) == [
        (
            0,
            "released",
            (),
            1,
            "Margin needs review",
            "high",
            (*cited_issue_ids,),
            *revenue_evidence,
        ),
        (1, "released", (), *null_fields),
        (
            2,
            release.GUARDRAIL_FAILED,
            ("causal_claim", "numeric_claim", "unknown_issue"),
            *null_fields,
        ),
        (3, release.MALFORMED, (NOT_JSON,), *null_fields),
    ]
