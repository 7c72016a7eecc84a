"""Match URLs against allowlist and blocklist globs in a single pass with a Shift-And automaton.

Each rule compiles to a sequence of states, one bit each, and the sequences are concatenated into as
many 64-bit words as needed (Baeza-Yates and Gonnet 1992). Each byte of a URL updates all states in
parallel: ``state = (state << 1) & advance[byte] | state & stay[byte]``. A wildcard is a state with
a self-loop. Rules are packed in precedence order, so the lowest active final state wins.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from adyield.llm.arrays import to_struct_array, to_bytes
from adyield.llm.tasks import map_texts, unique_column_name

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# The canonical URL is ".host#path". Neither part can contain this separator.
_SEPARATOR = "#"
_STATE_WORDS = 2**18

_BYTES = np.arange(256)
_NO_BYTE = np.zeros(256, bool)
_ANY_BYTE = _BYTES != ord(_SEPARATOR)
_CONTINUATION = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    In either part, ``*`` matches any sequence of characters within that part and ``?`` matches one.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )
        if _SEPARATOR in self.name:
            raise ValueError(f"fragments are no part of a rule: {self.name!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def _packed(flags: np.ndarray) -> np.ndarray:
    """Bit-pack the last axis of ``flags`` into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, 64 - flags.shape[-1] % 64)]
    bits = np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    )
    return bits.view("<u8")


class GlobAutomaton:
    """Shift-And automaton that finds the first matching rule for each canonical URL."""

    def __init__(self, rules: Sequence[UrlRule]):
        advance, stay, start_states = [], [], []
        for rule in rules:
            start_states.append(len(advance))
            advance.append(_NO_BYTE)
            stay.append(_ANY_BYTE)
            glob = (
                b"." + rule.host.encode().lower() + f"{_SEPARATOR}{rule.path}*".encode()
            )
            for byte in glob:
                if byte == ord("*"):
                    stay[-1] = _ANY_BYTE
                elif byte == ord("?"):
                    advance.append(_ANY_BYTE & ~_CONTINUATION)
                    stay.append(_CONTINUATION)
                else:
                    advance.append(_BYTES == byte)
                    stay.append(_NO_BYTE)
        is_initial = np.isin(np.arange(len(advance)), start_states)
        self._firsts = np.array(start_states, np.int64)
        self._initial = _packed(is_initial)
        self._final = _packed(np.roll(is_initial, -1))
        self._advance = _packed(np.array(advance, bool).reshape(-1, 256).T)
        self._stay = _packed(np.array(stay, bool).reshape(-1, 256).T)

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final states reached by each URL. URLs must be sorted by ascending length."""
        states = np.tile(self._initial, (len(starts), 1))
        for step, n_done in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            state = states[n_done:]
            byte = data[starts[n_done:] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[byte]
            state |= shifted & self._advance[byte]
        return states & self._final

    def first_fit(self, urls: pa.Array) -> np.ndarray:
        """Return the index of each URL's first matching rule, or the rule count if none matches."""
        data, offsets = to_bytes(urls)
        lengths = np.diff(offsets)
        order = np.argsort(lengths)
        matched_rules = np.empty(len(urls), np.int64)
        batch_size = max(1, _STATE_WORDS // len(self._initial))
        for batch_start in range(0, len(urls), batch_size):
            rows = order[batch_start : batch_start + batch_size]
            final_states = self._run(data, offsets[rows], lengths[rows])
            word_idx = (final_states != 0).argmax(axis=1)
            bits = final_states[np.arange(len(rows)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count((bits - 1) & ~bits)
            rule_idx = np.searchsorted(self._firsts, lowest_set_bit, "right") - 1
            matched_rules[rows] = np.where(bits != 0, rule_idx, len(self._firsts))
        return matched_rules


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each ``url``, adding or replacing ``host``, ``path``, ``rule`` and ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path extends from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule wins; ties go to block rules, then to the first listed. If no rule
    matches, ``rule`` is null and ``verdict`` is ``default``. Preserves all rows and does not
    shuffle.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    outcomes = to_struct_array(
        rule=pa.array([*(rule.name for rule in sorted_rules), None], pa.string()),
        verdict=pa.array([*(rule.verdict for rule in sorted_rules), default]),
    )
    matcher_bc = pages.sparkSession.sparkContext.broadcast(
        (GlobAutomaton(sorted_rules), outcomes)
    )

    def classify(urls: pa.Array) -> pa.Array:
        automaton, rule_outcomes = matcher_bc.value
        return rule_outcomes.take(automaton.first_fit(urls))

    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    canonical_url = concat(lit("."), "host", lit(_SEPARATOR), "path")
    outcome_col = unique_column_name(pages, "outcome")
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn(
            outcome_col,
            map_texts(classify, "rule string, verdict string", canonical_url),
        )
        .withColumns({name: col(outcome_col)[name] for name in ("rule", "verdict")})
        .drop(outcome_col)
    )
