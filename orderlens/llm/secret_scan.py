"""Detection and redaction of credentials in text.

A single Aho-Corasick pass finds the keywords for all kinds of secret. Each kind's regular
expression runs only where one of its keywords starts, and embedded checksums are validated. Rows
are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from orderlens.llm.batches import map_texts, share
from orderlens.llm.expressions import unique_column_name

REDACTION = "[REDACTED]"
BASE62_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Map every hexadecimal digit to 0 so that the automaton can match a run of digits as a keyword.
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)


def ends_in_crc32(token: str) -> bool:
    """Check that a token's last six characters are the base-62 CRC-32 of its unprefixed payload."""
    body = token.partition("_")[2]
    expected_crc = 0
    for digit in body[-6:]:
        expected_crc = expected_crc * 62 + BASE62_DIGITS.index(digit)
    return expected_crc == zlib.crc32(body[:-6].encode())


def ends_in_luhn_digit(number: str) -> bool:
    """Check that a card number ends in a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


@dataclass(frozen=True)
class SecretKind:
    """A secret detection rule. Every match of `pattern` must start with one of `keywords`.

    Keywords are case-insensitive, and 0 matches any hexadecimal digit. The secret value is the
    pattern's last capture group, or the whole match if it has none. `min_length` and `checksum`
    apply to that value.
    """

    name: str
    keywords: Sequence[str]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


GENERIC_KINDS = (
    SecretKind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretKind("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretKind("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)
FORMATTED_KINDS = (
    SecretKind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        checksum=ends_in_crc32,
    ),
    SecretKind("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", checksum=ends_in_crc32),
    SecretKind(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<!\d\.)\b(?:3[47]\d{13}|[4-6]\d{3}(?:[ -]?\d{4}){3})\b",
        checksum=ends_in_luhn_digit,
    ),
    SecretKind(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!-))*+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
ALL_KINDS = GENERIC_KINDS + FORMATTED_KINDS


class SecretMatch(NamedTuple):
    """The spans of a match and its secret value, as end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


SECRETS_TYPE = (
    "array<struct<kind:string,start:long,end:long,value_start:long,value_end:long>>"
)


class SecretScanner:
    """Scans text for the given kinds of secret using a keyword automaton and compiled patterns."""

    def __init__(self, kinds: Sequence[SecretKind] = ALL_KINDS):
        self._kinds = kinds
        self._patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        self._automaton = ahocorasick.Automaton()
        for index, kind in enumerate(kinds):
            for keyword in map(_normalize_for_automaton, kind.keywords):
                entries = self._automaton.get(keyword, ())
                self._automaton.add_word(keyword, (*entries, (index, len(keyword))))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[SecretMatch]:
        """Return the secrets in a text, ordered by start offset and then by kind."""
        hits = self._automaton.iter(_normalize_for_automaton(text))
        candidates = {
            (end + 1 - length, index)
            for end, entries in hits
            for index, length in entries
        }
        last_match_ends = [0] * len(self._kinds)
        secrets = []
        for start, index in sorted(candidates):
            match = start >= last_match_ends[index] and self._patterns[index].match(
                text, start
            )
            if not match:
                continue
            last_match_ends[index] = match.end()
            kind, group = self._kinds[index], match.re.groups
            value = match[group]
            if len(value) >= kind.min_length and (
                kind.checksum is None or kind.checksum(value)
            ):
                secrets.append(
                    SecretMatch(kind.name, *match.span(), *match.span(group))
                )
        return secrets

    def redact(self, text: str, replacement: str = REDACTION) -> str:
        """Replace each secret value in the text, merging overlapping values into one span."""
        parts, cursor = [], 0
        for start, end in sorted(
            (match.value_start, match.value_end) for match in self.find(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_secrets(
    docs: DataFrame, kinds: Sequence[SecretKind] = ALL_KINDS, text_col: str = "text"
) -> DataFrame:
    """Add or replace a ``secrets`` column holding an array of `SecretMatch` structs.

    Matches of each kind are leftmost-first and non-overlapping, and those that are too short or
    fail their checksum are dropped. Different kinds may overlap. A null or empty text yields an
    empty array.

    Secrets with the same start offset follow the order of `kinds`. Texts are never truncated,
    duplicate rows and other columns pass through, and an empty input returns no rows.
    """
    scanner = share(docs.sparkSession, SecretScanner(kinds))

    def scan_for_secrets(texts: pa.Array) -> list:
        return [scanner.value.find(text) for text in texts.to_pylist()]

    return docs.withColumn(
        "secrets", map_texts(scan_for_secrets, SECRETS_TYPE, col(text_col))
    )


def redact_secrets(
    docs: DataFrame,
    kinds: Sequence[SecretKind] = ALL_KINDS,
    replacement: str = REDACTION,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Redact the values detected by `find_secrets` and update `length_col`, if given.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    scanner = share(docs.sparkSession, SecretScanner(kinds))

    def redact(texts: pa.Array) -> list:
        pairs = (
            (text, scanner.value.redact(text, replacement))
            for text in texts.to_pylist()
        )
        return [None if after == before else after for before, after in pairs]

    redacted_col = unique_column_name(docs, "redacted")
    updates = {text_col: coalesce(redacted_col, text_col)}
    if length_col:
        updates[length_col] = coalesce(F.length(redacted_col), length_col)
    redacted = docs.withColumn(redacted_col, map_texts(redact, "string", col(text_col)))
    return redacted.withColumns(updates).drop(redacted_col)


def _normalize_for_automaton(text: str) -> str:
    """Normalise text for keyword matching, with one character per code point to keep offsets."""
    return text.encode("ascii", "replace").lower().translate(_DIGITS_TO_ZERO).decode()
