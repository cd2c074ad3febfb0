"""URL allow and block rules, matched in a single pass by a bit-parallel automaton.

Each position in each rule's pattern is one bit of a state vector (Baeza-Yates and Gonnet,
"A New Approach to Text Searching", 1992). Each input byte shifts the vector by one and masks it;
wildcards are states with self-loops. Matching therefore costs one operation per byte per 64 pattern
positions, regardless of wildcards, and never backtracks.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.texts import Texts, make_text_udf, text_or_empty

ALLOW, BLOCK = "allow", "block"

# A canonical URL is ".<host>#<path>". The leading dot lets one pattern match both a host and its
# subdomains, and "#" is a safe separator because it occurs in neither part.
_HOST_END = "#"
_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_BYTES = np.arange(256)
_NO_BYTE = _BYTES < 0
_ANY_BYTE = _BYTES != ord(_HOST_END)
_CONTINUATION_BYTE = _BYTES & 0xC0 == 0x80

# Maximum combined size, in 64-bit words, of the state vectors for one batch of URLs.
_STATE_WORDS = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``.

    In ``host`` and ``path``, ``*`` matches any sequence of characters and ``?`` matches exactly one.
    Host matching is ASCII case-insensitive.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def states(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the byte masks for the incoming transition and the self-loop of each pattern state."""
        entry_mask, loop_mask = _NO_BYTE, _ANY_BYTE
        for (
            byte
        ) in f".{self.host.translate(_LOWER_CASE)}{_HOST_END}{self.path}".encode():
            if byte == ord("*"):
                loop_mask = _ANY_BYTE
                continue
            yield entry_mask, loop_mask
            if byte == ord("?"):
                entry_mask = _ANY_BYTE & ~_CONTINUATION_BYTE
                loop_mask = _CONTINUATION_BYTE
            else:
                entry_mask, loop_mask = _BYTES == byte, _NO_BYTE
        yield entry_mask, _ANY_BYTE


class WildcardAutomaton:
    """A multi-pattern matcher that packs rule patterns contiguously into 64-bit words, in precedence order."""

    def __init__(self, rules: Iterable[UrlRule]):
        self.rules = sorted(
            set(rules),
            key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name),
        )
        patterns = [list(rule.states()) for rule in self.rules]
        self._rule_at = np.repeat(
            np.arange(len(patterns)), [len(pattern) for pattern in patterns]
        )
        transitions = np.array(
            [state for pattern in patterns for state in pattern], bool
        ).reshape(-1, 2, 256)
        self._enter = _pack_bits(transitions[:, 0].T)
        self._stay = _pack_bits(transitions[:, 1].T)
        # A pattern's initial state has no incoming transition, so no bit carries over from the previous pattern.
        self._first = _pack_bits(np.diff(self._rule_at, prepend=-1)[None] != 0)
        self._last = _pack_bits(np.diff(self._rule_at, append=-1)[None] != 0)

    def match(self, urls: pa.Array) -> pa.Array:
        """Return the index in ``rules`` of the first match for each canonical URL, or null if none matches."""
        texts = Texts.of(urls)
        lengths = np.diff(texts.offsets)
        rule_indices = np.full(len(urls), -1, np.int32)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _STATE_WORDS // self._first.size)
        for start in range(0, len(urls), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = (
                self._run(texts.data, texts.offsets[rows], lengths[rows]) & self._last
            )
            matched = np.flatnonzero(accepted.any(axis=1))
            word_idx = (accepted[matched] != 0).argmax(axis=1)
            bits = accepted[matched, word_idx]
            rule_indices[rows[matched]] = self._rule_at[
                64 * word_idx + np.bitwise_count(~bits & (bits - 1))
            ]
        return pa.array(rule_indices, mask=rule_indices < 0)

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state vector of each URL. URLs must be sorted by descending length."""
        states = np.repeat(self._first, len(starts), axis=0)
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = shifted & self._enter[byte] | active & self._stay[byte]
        return states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, ((0, 0), (0, 64 - bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, dropping query and fragment. Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(text_or_empty(url), _URL_PARTS, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add columns for each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    The longest matching rule takes precedence; ties prefer block rules, then the first by name.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Null and malformed URLs have an
    empty host and path. URLs are never truncated. Rows are evaluated independently, so duplicates
    are preserved and there is no shuffle. Existing columns with these four names are overwritten.
    """
    automaton = WildcardAutomaton(rules)
    names = pa.array([rule.name for rule in automaton.rules], pa.string())
    verdicts = pa.array([rule.verdict for rule in automaton.rules], pa.string())

    def evaluate_rules(urls: pa.Array) -> dict[str, pa.Array]:
        rule_indices = automaton.match(urls)
        return {
            "rule": names.take(rule_indices),
            "verdict": verdicts.take(rule_indices).fill_null(default),
        }

    host, path = extract_host_and_path(url_col)
    decision = make_text_udf(evaluate_rules, "rule string, verdict string")(
        F.concat(F.lit("."), host, F.lit(_HOST_END), path)
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )
