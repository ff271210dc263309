"""Tests for secret scanning accuracy on held-out findings. All credentials are synthetic."""

import random
import string

import pytest

from tablework.llm.secrets import (
    find_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_forest,
)
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, plan_of

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def made_up_finding(seed):
    """Return a synthetic (value, before, after, path, label) tuple. Each case exercises a different feature."""
    rng = random.Random(seed)
    hex_token = "".join(rng.choices("0123456789abcdef", k=40))
    alnum_token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40))
    )
    value, prefix, path, label = [
        (hex_token, 'token = "', "app/main.py", True),
        (alnum_token, 'API_KEY: "', "app/main.py", True),
        (hex_token, 'commit = "', "app/main.py", False),
        (alnum_token, 'API_KEY: "', "tests/fixtures.py", False),
        (
            "_".join(rng.sample(["your", "secret", "token", "here", "insert"], 4)),
            'token = "',
            "app/main.py",
            False,
        ),
        (generate_text(seed, 12).replace(" ", ""), "", "app/main.py", False),
    ][seed % 6]
    return (
        value,
        f"{generate_text(seed, 3)} {prefix}",
        f'" {generate_text(seed, 3)}',
        path,
        label,
    )


@pytest.fixture(scope="module")
def forest(frame):
    edge_cases = [(None, None, None, None, False), ("unlabelled", "", "", "", None)]
    return train_secret_forest(
        frame(FINDINGS_SCHEMA, [*map(made_up_finding, range(900)), *edge_cases])
    )


def test_forest_detects_secrets_and_filters_false_positives(documents, forest):
    findings = {seed: made_up_finding(seed) for seed in range(5000, 5300)}
    docs = documents(
        [
            (n, before + value + after, path)
            for n, (value, before, after, path, _) in findings.items()
        ],
        DOCUMENT_SCHEMA,
    )
    assert find_candidates(docs).count() == 300
    secrets_df = scan_secrets(docs, forest)
    expected = [
        (n, len(before), value)
        for n, (value, before, _, _, label) in findings.items()
        if label
    ]
    assert_rows_equal(secrets_df.select("doc_id", "start", "value"), expected)
    assert not any(
        keyword in plan_of(secrets_df) for keyword in ("Python", "Arrow", "UDF")
    )


def test_secrets_are_redacted_at_any_offset(documents, forest):
    token = made_up_finding(6000)[0]
    api_key = made_up_finding(6001)[0]
    template = f'🙂 token = "{{}}" commit = "{token[::-1]}" {generate_text(1, 50_000)} API_KEY: "{{}}"'
    edge_cases = [(*row, None) for row in make_edge_case_rows()]
    docs = documents(
        [(1, template.format(token, api_key), "app.py")] * 2 + edge_cases,
        DOCUMENT_SCHEMA,
    )
    redacted_df = redact_secrets(docs, forest, mask="***")
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "source"),
        [(1, template.format("***", "***"), "app.py")] * 2 + edge_cases,
    )
    assert sorted(row.value for row in scan_secrets(docs, forest).collect()) == sorted(
        [token, api_key]
    )


def test_empty_tables(documents, frame, forest):
    assert scan_secrets(documents([], DOCUMENT_SCHEMA), forest).collect() == []
    untrained = train_secret_forest(frame(FINDINGS_SCHEMA, []))
    assert (
        scan_secrets(documents([(1, "pwd='n0t-real!'")]), untrained, path_column=None)
        .first()
        .value
        == "n0t-real!"
    )
