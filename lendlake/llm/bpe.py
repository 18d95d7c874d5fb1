"""Linear-time byte-pair encoding (BPE) by backtracking over longest matches, plus decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*, meaning
that their concatenated text encodes to those same two tokens. The encoder therefore never applies
merges: it takes the longest token compatible with the previous one and backtracks at a dead end.
Each prefix has exactly one encoding, so a dead end is never revisited.
"""

from __future__ import annotations

import json
import math
import re
import string
from array import array
from collections.abc import Callable, Hashable, Iterable
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from lendlake.llm import ragged
from lendlake.llm.batches import Columns, replace_column

# Per-worker cache limits: the number of chunks or token pairs, and the size of a cached chunk.
_CACHE_ENTRIES = 1 << 19
_CACHED_BYTES = 48

# Added to the code point of a word's last symbol in vocabularies with an end-of-word suffix.
_WORD_END_SHIFT = 0x1000

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# The lowercase Latin-1 letters, and a pattern for a space-prefixed word made of them.
_LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f" [{_LOWERCASE_LETTERS}]+")


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with its token ``ids``; with ``round_trip``, also add ``decoded`` text.

    Texts are not truncated, and a null or empty text has no tokens. Special tokens in a text are
    recognised, but none are added. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through unless their name collides with an
    output column. No shuffle is required.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer_bc.value.encode(texts)
        return (
            {"ids": ids, "decoded": tokenizer_bc.value.decode(ids)}
            if round_trip
            else {"ids": ids}
        )

    return replace_column(
        docs, "text", encode_batch, "ids array<int>" + ", decoded string" * round_trip
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with ``text``. Null and unknown ids are skipped; no ids give empty text."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(ids: pa.Array) -> Columns:
        return {"text": tokenizer_bc.value.decode(ids)}

    return replace_column(df, "ids", decode_batch, "text string")


class Tokenizer:
    """A byte-level BPE tokenizer defined by a JSON file from the ``tokenizers`` library.

    The library handles normalisation and pre-tokenization; the encoding is done here. As with the
    standard split patterns, a word's letters must fall in a single pre-token that ends at the last
    letter and starts no earlier than the preceding space.
    """

    def __init__(self, definition: str):
        _require_supported(json.loads(definition))
        self._definition = definition

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Load a tokenizer definition from a local file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._encoder.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return self._decoder.decode(ids)

    def __getstate__(self) -> dict:
        """Pickle only the definition; each process builds its lookup tables lazily."""
        return {"_definition": self._definition}

    @cached_property
    def _encoder(self) -> _TextEncoder:
        return _TextEncoder(json.loads(self._definition))

    @cached_property
    def _decoder(self) -> OffsetTable:
        config = json.loads(self._definition)
        vocabulary = config["model"]["vocab"] | _get_special_tokens(config)
        return OffsetTable(vocabulary, restore_bytes=bool(config["decoder"]))


class _TextEncoder:
    """Splits texts into chunks at pre-token boundaries and encodes each distinct chunk once."""

    def __init__(self, config: dict):
        model = config["model"]
        self._encoder = BacktrackingEncoder(
            model["vocab"],
            [
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in model["merges"]
            ],
            model.get("end_of_word_suffix") or "",
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalise = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str

        self._special = _get_special_tokens(config)
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(t.encode()[0] for t in self._special)]
        ] = False
        self._ends_word = _build_word_end_table(self._special)
        self._chunks = _BoundedCache(self._encode_chunk)

        # Fast path: plain words bypass the library if it at most strips their leading space.
        probe = f" {_LOWERCASE_LETTERS}"
        start_by_pre_tokens = {
            (_spell(probe.encode()[start:]),): start for start in (0, 1)
        }
        self._plain_start = start_by_pre_tokens.get(tuple(self._pieces(probe)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, sizes = ragged.unpack(texts)
        text_offsets = ragged.offsets(sizes)
        is_chunk_start = np.zeros(len(data), bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_chunk_start[spaces] = self._opens_word[data[spaces + 1]]
        is_chunk_start[1:] |= self._ends_word[data[:-1], data[1:]]
        is_chunk_start[text_offsets[:-1][sizes > 0]] = True
        starts, lengths = ragged.runs(is_chunk_start)
        chunks = ragged.pack(data, lengths).dictionary_encode()

        encoded = [
            (
                self._chunks[chunk]
                if len(chunk) <= _CACHED_BYTES
                else self._encode_chunk(chunk)
            )
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, counts = ragged.unpack(
            pa.array(encoded, pa.binary()).take(chunks.indices), np.int32
        )
        first_chunks = np.searchsorted(starts, text_offsets)
        return ragged.to_lists(ids, np.diff(ragged.offsets(counts)[first_chunks]))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._plain_start is not None and _PLAIN_WORD_PATTERN.fullmatch(text):
            return array(
                "i", self._encoder.encode(_spell(chunk[self._plain_start :]))
            ).tobytes()
        ids = array("i")
        for part in self._at_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for pre_token in self._pieces(part):
                    ids.extend(self._encoder.encode(pre_token))
        return ids.tobytes()

    def _pieces(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._split(self._normalise(text))]


class BacktrackingEncoder:
    """Encodes a pre-token with the same result as applying ``merges`` in order, leftmost first."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list, end_of_word_suffix: str = ""
    ):
        vocab_size = max(vocabulary.values()) + 1
        self._word_end = end_of_word_suffix
        self._made_at = [-1] * vocab_size
        self._parts: list[tuple[int, int] | None] = [None] * vocab_size
        self._merge_ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # A full pair compatibility table would have billions of entries, so compute them lazily.
        self._compatible = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, vocab_size))
        )

        token_symbols = self._spell_reachable_tokens(vocabulary, merges)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths = [0] * vocab_size
        self._next_shorter = [-1] * vocab_size
        for token, symbols in token_symbols.items():
            self._matcher.add_word(symbols[::-1], token)
            self._lengths[token] = len(symbols)
        self._matcher.make_automaton()
        for token, symbols in token_symbols.items():
            if len(symbols) > 1:
                self._next_shorter[token] = self._longest_matches(symbols[:-1])[
                    len(symbols) - 2
                ]

    def encode(self, pre_token: str) -> list[int]:
        """Encode one non-empty pre-token. All of its symbols must be in the vocabulary."""
        longest = self._longest_matches(
            _mark_word_end(pre_token) if self._word_end else pre_token
        )
        lengths = self._lengths
        next_shorter = self._next_shorter
        compatible = self._compatible
        vocab_size, dead_ends = len(lengths), set()
        tokens, pos = [], len(pre_token) - 1
        token = longest[pos]
        while True:
            if token < 0:
                dead_ends.add(pos)
                token = tokens.pop()
                pos += lengths[token]
            elif (next_pos := pos - lengths[token]) not in dead_ends and (
                not tokens or compatible[tokens[-1] * vocab_size + token]
            ):
                tokens.append(token)
                if next_pos < 0:
                    return tokens
                pos, token = next_pos, longest[next_pos]
                continue
            token = next_shorter[token]

    def _longest_matches(self, symbols: str) -> dict[int, int]:
        """Map each position, counted from the last symbol, to the longest token starting there.

        The automaton scans in reverse, so it yields the matches at each start, longest first.
        """
        return dict(reversed([*self._matcher.iter(symbols[::-1])]))

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge crosses the two tokens' boundary, by undoing their own merges."""
        token_ranks = self._made_at
        parts = self._parts
        merge_ranks = self._merge_ranks
        while merge_ranks.get((left, right), math.inf) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = parts[left][1]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False

    def _spell_reachable_tokens(
        self, vocabulary: dict[str, int], merges: list
    ) -> dict[int, str]:
        """Map ids to symbols for base tokens and for merged tokens that encode to themselves."""
        token_symbols = {}
        for text, token in vocabulary.items():
            if len(text) == 1:
                token_symbols[token] = text
            elif text[1:] == self._word_end:
                token_symbols[token] = _mark_word_end(text[0])
        for rank, pair in enumerate(merges):
            token = vocabulary["".join(pair)]
            left, right = (vocabulary[text] for text in pair)
            if (
                left in token_symbols
                and right in token_symbols
                and self._stay_apart(left, right, rank)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self._made_at[token], self._parts[token] = rank, (left, right)
        return token_symbols


class OffsetTable:
    """A decoding table that stores all token bytes in one buffer, with an offset for each id.

    With ``restore_bytes``, tokens decode to their original bytes. Otherwise their vocabulary
    strings are joined with spaces, matching a tokenizer that has no decoder.
    """

    def __init__(self, vocabulary: dict[str, int], restore_bytes: bool):
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for text, token in vocabulary.items():
            is_byte_level = restore_bytes and all(
                symbol in _SYMBOL_TO_BYTE for symbol in text
            )
            token_bytes[token] = (
                bytes(map(_SYMBOL_TO_BYTE.get, text))
                if is_byte_level
                else text.encode()
            )
        self._sizes = np.array([*map(len, token_bytes), 0])
        self._table = ragged.pack(
            np.frombuffer(b"".join(token_bytes), np.uint8), self._sizes
        )
        self._separator = b"" if restore_bytes else b" "

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids; invalid UTF-8 becomes the Unicode replacement character."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().clip(-1, len(self._sizes) - 1)
        is_known = self._sizes[flat_ids] > 0
        offsets = ragged.offsets(ids.value_lengths().fill_null(0).to_numpy())
        counts = np.diff(offsets - np.searchsorted(np.flatnonzero(~is_known), offsets))
        token_bytes = ragged.to_lists(self._table.take(flat_ids[is_known]), counts)
        joined = pc.binary_join(token_bytes, self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )


class _BoundedCache(dict):
    """A memoization cache that evicts its newest half when full, as frequent keys arrive early."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= _CACHE_ENTRIES:
            for _ in range(_CACHE_ENTRIES // 2):
                self.popitem()
        value = self[key] = self._compute(key)
        return value


def _build_word_end_table(special_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the (letter, delimiter) byte pairs that always end a word."""
    delimiters = (string.punctuation + string.whitespace).replace("'", "")
    is_word_end = np.zeros((256, 256), bool)
    is_word_end[np.ix_([*string.ascii_letters.encode()], [*delimiters.encode()])] = True
    for token in map(str.encode, special_tokens):
        is_word_end[[*token[:-1]], [*token[1:]]] = False
    return is_word_end


def _spell(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_SYMBOL)


def _get_special_tokens(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)


def _build_symbol_to_byte() -> dict[str, int]:
    """Map symbols to bytes. Visible bytes keep their code point; the rest are numbered from 256."""
    visible = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }


_SYMBOL_TO_BYTE = _build_symbol_to_byte()
_BYTE_TO_SYMBOL = "".join(sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get))


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    decoder = config["decoder"]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    requirements = {
        "a BPE model": model.get("type") == "BPE",
        "plain merges": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "byte-level pieces without an added space": last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"],
        "a token for every byte": all(
            symbol + suffix in model["vocab"]
            for symbol in _SYMBOL_TO_BYTE
            for suffix in suffixes
        ),
        "a byte-level decoder or none": not decoder or decoder["type"] == "ByteLevel",
        "added tokens that are plain words": not any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            for token in config["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {', '.join(unmet)}")
