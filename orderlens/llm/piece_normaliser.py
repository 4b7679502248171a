"""Text normalisation, the first stage of a SentencePiece transducer."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

SPACE = "▁"


class Normaliser:
    """Applies a model's character map, such as NFKC or case folding, and then its whitespace rules.

    The longest match in `rewrites` is applied at each position, and its output is not rescanned. A
    multi-character rule cannot extend beyond a *cluster*: a base character followed by combining
    marks or similar. Only clusters therefore need a search; other text uses a translation table.
    """

    def __init__(
        self, rewrites: Mapping[str, str], adds_prefix: bool, squeezes_spaces: bool
    ):
        self._rewrites = rewrites
        self._prefix = SPACE if adds_prefix else ""
        self._squeezes_spaces = squeezes_spaces
        self._longest = max(map(len, rewrites), default=0)
        self._table = {ord(old): new for old, new in rewrites.items() if len(old) == 1}
        trailing_chars = re.escape(
            "".join(sorted({char for old in rewrites for char in old[1:]}))
        )
        self._clusters = (
            re.compile(f"(.[{trailing_chars}]+)", re.DOTALL) if trailing_chars else None
        )

    def normalise(self, text: str) -> str:
        """Normalise the full text for lexicon lookup. Empty input returns an empty string."""
        if not text:
            return ""
        text = self._rewrite(text) if self._rewrites else text
        if self._squeezes_spaces:
            return (self._prefix + SPACE.join(filter(None, text.split(" ")))).rstrip(
                SPACE
            )
        return self._prefix + text.replace(" ", SPACE)

    def _rewrite(self, text: str) -> str:
        parts = self._clusters.split(text) if self._clusters else [text]
        parts[::2] = [part.translate(self._table) for part in parts[::2]]
        parts[1::2] = [
            "".join(self._longest_matches(cluster)) for cluster in parts[1::2]
        ]
        return "".join(parts)

    def _longest_matches(self, cluster: str) -> Iterator[str]:
        start = 0
        while start < len(cluster):
            candidate = cluster[start : start + self._longest]
            while len(candidate) > 1 and candidate not in self._rewrites:
                candidate = candidate[:-1]
            yield self._rewrites.get(candidate, candidate)
            start += len(candidate)
