from __future__ import annotations

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark.errors import PythonException

from tallyhouse.commentary import release
from tallyhouse.commentary.drafting import generate_commentary
from tallyhouse.commentary.model_calls import ChatModel, WriterConfigurationError
from tallyhouse.commentary.reports import commentary_generation
from tallyhouse.commentary.writers import WRITER_CONFIG_KEY, ModelWriter
from tallyhouse.session import session_conf
from tests.builders import packet, make_packet_issue, make_reply, reply_text
from tests.helpers import collect_by_key, collect_sorted_rows, run_sql_spec


def test_writer_is_called_once_and_only_for_trusted_packets_with_issues(
    extracts_of, tmp_path
):
    log_path = str(tmp_path / "calls")
    valid_reply = reply_text()

    def fake_model(instructions, content):
        period = json.loads(content)["period"]
        with open(log_path, "a") as log_file:
            log_file.write(f"{period}\n")
        if period == "timeout":
            raise TimeoutError
        return {
            "garbage": "not JSON",
            "figure": valid_reply.replace("Q4", "7 units"),
        }.get(period, valid_reply)

    eligible_periods = ["figure", "garbage", "good", "timeout"]
    packets = [
        *(
            packet(packet_id, period=period)
            for packet_id, period in enumerate(eligible_periods)
        ),
        packet(4, period="untrusted", marts_present=False),
        packet(5, period="quiet", issues=[]),
    ]
    packets = extracts_of(review_packets=packets)["review_packets"]
    result_df = generate_commentary(packets, ModelWriter(fake_model, "scripted"))
    assert collect_sorted_rows(result_df, "period", "status", "writer_error") == [
        ("figure", release.GUARDRAIL_FAILED, None),
        ("garbage", release.MALFORMED, None),
        ("good", release.RELEASED, None),
        ("quiet", release.NO_ISSUES, None),
        ("timeout", release.MALFORMED, "TimeoutError"),
        ("untrusted", release.UNTRUSTED, None),
    ]
    assert result_df.count() == 6
    assert sorted((tmp_path / "calls").read_text().split()) == eligible_periods


def test_template_drafts_pass_all_checks_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    drafts_by_packet = collect_by_key(
        commentary_generation(spark, data_dir), "packet_id"
    )
    for packet_id, *_, is_trusted in run_sql_spec(data_dir, "trust_gate"):
        allowed_statuses = (
            (release.RELEASED, release.NO_ISSUES)
            if is_trusted
            else (release.UNTRUSTED,)
        )
        assert drafts_by_packet[packet_id].status in allowed_statuses


def test_template_cites_issues_up_to_format_limit_and_lists_uncited(spark, folder_of):
    high_issues = [make_packet_issue(f"H-{n:02d}") for n in range(13)]
    low_issues = [make_packet_issue(f"A-{n:02d}", "Low") for n in range(37)]
    packets = [
        packet(1, issues=[*high_issues, make_packet_issue("X", "?"), None]),
        packet(2, issues=low_issues + high_issues),
    ]
    drafts_by_packet = collect_by_key(
        commentary_generation(spark, folder_of(review_packets=packets)), "packet_id"
    )
    assert {draft.status for draft in drafts_by_packet.values()} == {release.RELEASED}
    assert [len(insight.issue_ids) for insight in drafts_by_packet[1].top_insights] == [
        6,
        6,
        2,
    ]
    assert [drafts_by_packet[packet_id].uncited_issue_ids for packet_id in (1, 2)] == [
        [],
        ["A-35", "A-36"],
    ]


def test_session_config_selects_writer_and_invalid_config_raises(spark, folder_of):
    data_dir = folder_of(
        review_packets=[packet()], writer_replies=[make_reply(7, reply_text())]
    )
    with session_conf(spark, {WRITER_CONFIG_KEY: "recorded"}):
        assert collect_sorted_rows(
            commentary_generation(spark, data_dir), "draft_id", "status"
        ) == [(7, "released")]
    for writer_type in ("unheard-of", "chat"):
        with session_conf(spark, {WRITER_CONFIG_KEY: writer_type}), pytest.raises(
            WriterConfigurationError
        ):
            commentary_generation(spark, data_dir)
    # The URL is a placeholder and is never requested.
    chat_options = {
        "url": "https://model.invalid/chat",
        "model": "small",
        "keyVariable": "NO_SUCH_KEY",
    }
    conf = {
        WRITER_CONFIG_KEY: "chat",
        **{
            f"{WRITER_CONFIG_KEY}.{name}": value for name, value in chat_options.items()
        },
    }
    with session_conf(spark, conf), pytest.raises(
        PythonException, match="NO_SUCH_KEY is not set"
    ):
        commentary_generation(spark, data_dir)


@pytest.fixture
def endpoint(monkeypatch):
    """Mock the chat endpoint to fail with each queued HTTP status code, then succeed."""
    error_codes, requests = [], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if error_codes:
            raise urllib.error.HTTPError(
                request.full_url, error_codes.pop(0), "", None, None
            )
        return io.StringIO(json.dumps({"choices": [{"message": {"content": "{}"}}]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and API key are placeholders.
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    writer = ChatModel(
        "https://model.invalid/chat", "small", "MODEL_KEY", backoff_seconds=0
    )
    return writer, error_codes, requests


def test_chat_writer_retries_transient_errors(endpoint):
    writer, error_codes, requests = endpoint
    error_codes += [429, 503]
    assert writer("rules", "packet") == "{}"
    messages = json.loads(requests[-1].data)["messages"]
    assert [(message["role"], message["content"]) for message in messages] == [
        ("system", "rules"),
        ("user", "packet"),
    ]
    assert requests[-1].get_header("Authorization") == "Bearer not-a-real-key"


@pytest.mark.parametrize(
    "codes, attempts, error",
    [
        ([401], 1, WriterConfigurationError),
        ([400], 1, urllib.error.HTTPError),
        ([500] * 5, 3, urllib.error.HTTPError),
    ],
)
def test_chat_writer_raises_on_non_retryable_error_or_exhausted_retries(
    endpoint, codes, attempts, error
):
    writer, error_codes, requests = endpoint
    error_codes += codes
    with pytest.raises(error):
        writer("rules", "packet")
    assert len(requests) == attempts
