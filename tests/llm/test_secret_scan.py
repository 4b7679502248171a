"""Test the prefiltered secret scan against plain regex searches. All credentials are fake."""

import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.secret_scan import (
    ALL_KINDS,
    BASE62_DIGITS,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_extra_columns

SCANNER = SecretScanner()
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secre",
        "token",
        "API_key",
        "apikey",
        "ſecret",
        "to\u212aen",
    ),
    *("=", ": ", '"', " ", "\n", "🥝", "x", "F"),
    *("AKIA", "MADEUP00", "0123456789ab", "4000 ", "0002"),
]


def make_checksummed_token(prefix, body="MadeUpForTheTest" + "0" * 14):
    checksum = zlib.crc32(body.encode())
    return (
        prefix
        + body
        + "".join(BASE62_DIGITS[checksum // 62**n % 62] for n in range(5, -1, -1))
    )


def find_secret_kinds(text):
    return [secret.kind for secret in SCANNER.find(text)]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    expected = [
        (match.start(), kind_index, kind.name, match.end())
        for kind_index, kind in enumerate(ALL_KINDS)
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if len(match[match.re.groups]) >= kind.min_length
        and (kind.checksum is None or kind.checksum(match[0]))
    ]
    actual = [secret[:3] for secret in SCANNER.find(text)]
    assert actual == [(name, start, end) for start, _, name, end in sorted(expected)]


def test_min_length_is_inclusive_and_rejected_match_consumes_text():
    assert find_secret_kinds(f"token=123456 AKIA{'Z' * 16} F{'a' * 24}") == [
        "assign",
        "access",
        "hex",
    ]
    assert find_secret_kinds(f"token=12345 AKIA{'Z' * 15} F{'a' * 23}") == []
    assert find_secret_kinds("token=token: madeup") == []


def test_ignores_matches_with_invalid_checksum():
    valid_secrets = [
        make_checksummed_token("ghp_"),
        make_checksummed_token("npm_"),
        "4000 0000 0000 0002",
        "4000000000000002",
    ]
    assert find_secret_kinds(", ".join(valid_secrets)) == [
        "github",
        "npm",
        "card",
        "card",
    ]
    assert (
        find_secret_kinds(
            ", ".join(value.replace("00", "01", 1) for value in valid_secrets)
        )
        == []
    )


def test_redacts_entire_private_key_block():
    key_block = "-----BEGIN MADE UP PRIVATE KEY-----\nnot-a-key\n-----END MADE UP PRIVATE KEY-----"
    assert SCANNER.redact(f"a\n{key_block}\nb") == "a\n[REDACTED]\nb"


def test_finds_and_redacts_secrets_in_dataframe(spark):
    text_with_secret = f'🥝 token = "{"ab12" * 8}" end'
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text_with_secret),
        (None, text_with_secret),
    ]
    docs_df = with_extra_columns(table(spark, "documents", rows), "secrets", "redacted")
    secrets_df = find_secrets(docs_df).selectExpr("doc_id", "inline(secrets)")
    assert_same_rows(
        secrets_df, [(None, "assign", 2, 43, 11, 43), (None, "hex", 11, 43, 11, 43)] * 2
    )

    redacted_df = redact_secrets(
        docs_df.selectExpr("*", "-1L AS n_chars"), length_col="n_chars"
    )
    unchanged_rows = [
        (doc_id, text, "mine", "mine", -1)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    redacted_row = (None, '🥝 token = "[REDACTED]" end', "mine", "mine", 26)
    assert_same_rows(redacted_df, [*unchanged_rows, redacted_row, redacted_row])
