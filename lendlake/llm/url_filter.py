"""URL allowlist and blocklist filtering, using a Shift-And automaton to match wildcard rules."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm import ragged
from lendlake.llm.batches import Columns, replace_column
from lendlake.llm.documents import ascii_lower
from lendlake.llm.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Size limit for the bitmasks in one broadcast: about 40,000 rules of typical length.
MASK_BYTES = 64 << 20

# Number of 64-bit state words updated per step, summed over all texts in a batch.
_STATE_WORDS = 1 << 18

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_DECISION_COLUMNS = ("rule", "fallback", "verdict")

# A glob pattern and the decision column values for URLs whose first match is that pattern.
_PatternDecision = tuple[str, dict[str, str]]


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    Both support the :class:`GlobAutomaton` wildcards. Host matching is ASCII case-insensitive.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] not in "/"
        ):
            raise ValueError(
                f"a rule needs allow or block, a host, and a path from '/': {self}"
            )

    @property
    def name(self) -> str:
        """The rule name reported in the output."""
        return self.host + self.path

    def globs(self) -> list[str]:
        """Return glob patterns for the canonical URLs that this rule matches."""
        host = re.sub(r"\*+", "*", self.host.encode().lower().decode())
        paths = [f"{self.path}**"] if self.path else ["", "/**"]
        return [
            f"{subdomains}{host}{path}" for subdomains in ("", "*.") for path in paths
        ]


def judge_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    fallbacks: Iterable[Rule] = (),
    normalise: bool = False,
    mask_bytes: int = MASK_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``fallback`` and ``verdict`` for the ``url`` of each row.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and
    fragment. Together they form the canonical URL, which is matched without truncation. Both are
    empty for a null URL or one without ``://``. With ``normalise``, equivalent URLs match the same
    rules: userinfo, port and trailing dot are stripped from the host, and the path is
    percent-decoded and given a leading slash, with repeated slashes collapsed and ``.`` and ``..``
    segments resolved.

    The longest matching rule takes precedence, with ties broken by block over allow, then by name.
    If no rule matches, ``rule`` is null and ``fallbacks`` are ranked the same way, so a broad
    pattern never overrides a site-specific rule. If nothing matches, the verdict is ``default``.

    Rows are evaluated independently, so duplicates are preserved and empty input gives empty
    output. Other columns pass through unless an added column overwrites them. No shuffle is
    needed. If the bitmasks exceed ``mask_bytes``, rules are applied over several passes in
    precedence order, with the same result.
    """
    pattern_decisions = [
        (glob, {column: rule.name, "verdict": rule.verdict})
        for column, tier in (("rule", rules), ("fallback", fallbacks))
        for rule in sorted(
            set(tier), key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
        )
        for glob in rule.globs()
    ]
    null_decision_cols = dict.fromkeys(_DECISION_COLUMNS, F.lit(None).cast("string"))
    result_df = pages.withColumns(
        {**_parse_host_and_path(normalise), **null_decision_cols}
    )
    *earlier_batches, last_batch = _batch_patterns(pattern_decisions, mask_bytes)
    for batch in earlier_batches:
        result_df = materialize(_apply_first_match(result_df, batch))
    return _apply_first_match(result_df, last_batch).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _batch_patterns(
    pattern_decisions: Sequence[_PatternDecision], mask_bytes: int
) -> list[list[_PatternDecision]]:
    """Batch patterns in order to fit ``mask_bytes``; an oversized pattern gets its own batch."""
    alphabet = {char for glob, _ in pattern_decisions for char in glob}
    # Two mask tables, each with one bit per state for every character, plus "/" and a catch-all.
    max_states = mask_bytes * 8 // (2 * (len(alphabet) + 2))
    batches, num_states = [[]], 0
    for glob, decision in pattern_decisions:
        if batches[-1] and num_states + _count_states(glob) > max_states:
            batches.append([])
            num_states = 0
        batches[-1].append((glob, decision))
        num_states += _count_states(glob)
    return batches


def _apply_first_match(
    df: DataFrame, pattern_decisions: Sequence[_PatternDecision]
) -> DataFrame:
    """Apply the decision of the first matching pattern, if any, to rows with a null verdict."""
    decisions = [*(decision for _, decision in pattern_decisions), {}]
    matcher_broadcast = df.sparkSession.sparkContext.broadcast(
        (
            GlobAutomaton([glob for glob, _ in pattern_decisions]),
            {
                name: pa.array([d.get(name) for d in decisions], pa.string())
                for name in _DECISION_COLUMNS
            },
        )
    )

    def match_batch(batch: pa.StructArray) -> Columns:
        automaton, columns = matcher_broadcast.value
        is_unmatched = batch.field("verdict").is_null().to_numpy(zero_copy_only=False)
        match_indices = np.full(len(batch), len(columns["verdict"]) - 1)
        match_indices[is_unmatched] = automaton.first_matches(
            batch.field("url").filter(is_unmatched).to_pylist()
        )
        return {
            n: pc.coalesce(batch.field(n), columns[n].take(match_indices))
            for n in _DECISION_COLUMNS
        }

    packed_df = df.withColumn(
        "rule", F.struct(F.concat("host", "path").alias("url"), *_DECISION_COLUMNS)
    )
    return replace_column(
        packed_df,
        "rule",
        match_batch,
        ", ".join(f"{n} string" for n in _DECISION_COLUMNS),
    )


def _parse_host_and_path(normalise: bool) -> dict[str, Column]:
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    if normalise:
        host = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
        # url_decode expects form encoding: it decodes "+" as a space and rejects a bare "%".
        escaped = F.regexp_replace(path, r"%(?!\p{XDigit}{2})", "%25")
        decoded = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
        leading_slash = F.when(url.contains("://"), "/").otherwise("")
        path = _remove_dot_segments(
            F.regexp_replace(F.concat(leading_slash, decoded), "/+", "/")
        )
    return {"host": ascii_lower(host), "path": path}


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in a path with a leading slash and no repeated slashes."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        child = F.concat_ws("/", acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    resolved = F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.when(terminated_path.rlike(r"/\.\.?/"), resolved).otherwise(path)


class GlobAutomaton:
    """Shift-And automaton that matches entire texts against many patterns, with one bit per state.

    ``?`` matches any character except ``/``, ``*`` zero or more such characters, and ``**`` any
    sequence. Each input character shifts the active bits forward by one state where the pattern
    accepts that character. States that precede a star also stay active through a self-loop.
    """

    def __init__(self, patterns: Sequence[str]):
        tokenized_patterns = [
            re.findall(r"\*+|.", pattern, re.DOTALL) for pattern in patterns
        ]
        state_counts = np.array([*map(_count_states, patterns)], np.int64)
        alphabet = sorted({*"".join(patterns), "/"})
        shape = (len(alphabet) + 1, int(state_counts.sum()) // 64 + 1)

        # The last row of each mask table is the catch-all for characters outside the alphabet.
        self._letters = np.array([*map(ord, alphabet), 0x110000])
        self._advance = np.zeros(shape, np.uint64)
        self._stay = np.zeros(shape, np.uint64)
        self._initial, self._final = np.zeros((2, shape[1]), np.uint64)
        self._pattern_ends = np.cumsum(state_counts)

        mask_rows = {char: row for row, char in enumerate(alphabet)}
        mask_rows["?"] = mask_rows["*"] = np.arange(shape[0]) != mask_rows["/"]
        for state, tokens in zip(
            ragged.offsets(state_counts).tolist(), tokenized_patterns
        ):
            _set_bit(self._initial, ..., state)
            for token in tokens:
                if token[0] == "*":
                    _set_bit(self._stay, mask_rows.get(token, ...), state)
                else:
                    state += 1
                    _set_bit(self._advance, mask_rows[token], state)
            _set_bit(self._final, ..., state)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's first matching pattern index, or the pattern count if none matches."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = ragged.offsets(lengths)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        mask_rows = np.searchsorted(self._letters, code_points)
        mask_rows[self._letters[mask_rows] != code_points] = -1

        match_indices = np.empty(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS // len(self._initial))
        for start in range(0, len(texts), batch_size):
            batch = slice(start, start + batch_size)
            match_indices[batch] = self._first_accepted(
                self._run(mask_rows, offsets[batch], lengths[batch])
            )
        return match_indices

    def _run(
        self, mask_rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton over each text, stopping early once its state can no longer change."""
        non_absorbing_mask = ~(self._final & np.bitwise_and.reduce(self._stay))
        states = np.tile(self._initial, (len(lengths), 1))
        pending, position = np.flatnonzero(lengths), 0
        while len(pending):
            active = states[pending]
            char_rows = mask_rows[offsets[pending] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[pending] = active = (shifted & self._advance[char_rows]) | (
                active & self._stay[char_rows]
            )
            position += 1
            pending = pending[
                (lengths[pending] > position)
                & (active & non_absorbing_mask).any(axis=1)
            ]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        bit_index = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        pattern_index = np.searchsorted(self._pattern_ends, bit_index, side="right")
        return np.where(bits != 0, pattern_index, len(self._pattern_ends))


def _count_states(pattern: str) -> int:
    return 1 + len(pattern.replace("*", ""))


def _set_bit(masks: np.ndarray, rows, bit_index: int) -> None:
    masks[rows, bit_index // 64] |= np.uint64(1 << bit_index % 64)
