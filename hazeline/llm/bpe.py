"""Column functions for byte-level BPE encoding and decoding.

Texts are pre-tokenized, each distinct pre-token in a batch is encoded once by
:class:`~hazeline.llm.merges.MergeTable`, and the ids are gathered per text. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack
from hazeline.llm.merges import MergeTable
from hazeline.llm.texts import (
    MARK,
    SPACE,
    SYMBOL,
    Texts,
    Words,
    make_text_udf,
    text_or_empty,
)

# Contraction suffixes, each of which forms one pre-token with its leading apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Vocabulary files map these bytes to the same code points, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

_PACKED_ID_DTYPE = "<u4"


class Tokenizer:
    """A byte-level BPE tokenizer. Special tokens are recognized in the input but never added.

    Null text is treated as empty and produces no ids. Texts and words are never truncated. Rows are
    processed independently, so extra columns, duplicate rows and empty tables need no special handling.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int, int]],
        special_ids: Mapping[str, int],
    ):
        self.merges = MergeTable(tokens, merges)
        id_to_bytes = dict(enumerate(tokens)) | {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._special = dict(special_ids)
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or rb"(?!)"
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a local ``tokenizer.json``, ignoring truncation and padding. Reject unsupported tokenizer types."""
        spec = json.loads(Path(path).read_text("utf-8"))
        _validate_tokenizer_spec(spec)
        special_ids = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        vocab = {
            token: token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special_ids
        }
        tokens = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            tokens[token_id] = token.translate(_UNPRINTABLE_BYTES).encode("latin-1")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        return cls(
            tokens,
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            special_ids,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids, offsets = self.encode_batch(texts)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.astype(np.int32)
            )

        return make_text_udf(encode_texts, "array<int>")(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

        def decode_id_lists(id_lists: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            return self.decode_batch(
                id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
            )

        return F.arrow_udf(decode_id_lists, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one UDF call, returning ``ids`` (packed little-endian uint32) and ``decoded`` text."""

        def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
            ids, offsets = self.encode_batch(texts)
            return {
                "ids": pack(ids, offsets),
                "decoded": self.decode_batch(ids, offsets),
            }

        return make_text_udf(encode_and_decode, "ids binary, decoded string")(
            text_or_empty(text)
        )

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts into a flat array of token ids and per-text offsets."""
        pretokens = self._pieces(Texts.of(texts))
        ids, offsets = self.merges.encode(*unpack(pretokens.vocabulary, np.uint8))
        lengths = np.diff(offsets)
        for token, token_id in self._special.items():
            if (code := pc.index(pretokens.vocabulary, token).as_py()) >= 0:
                ids[offsets[code]], lengths[code] = token_id, 1
        lengths = lengths[pretokens.codes]
        return (
            ids.astype(_PACKED_ID_DTYPE)[
                concat_ranges(offsets[pretokens.codes], lengths)
            ],
            lengths_to_offsets(lengths)[pretokens.offsets],
        )

    def decode_batch(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode flat token ids and offsets into texts. Inverse of :meth:`encode_batch`."""
        unk_id = len(self._spellings) - 1
        data, byte_offsets = unpack(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids)),
            np.uint8,
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pack(data, byte_offsets[offsets]).to_pylist()
            ],
            pa.string(),
        )

    def _pieces(self, texts: Texts) -> Words:
        """Split texts at special token boundaries and pre-tokenize the spans between them."""
        raw = texts.data.tobytes()
        offsets = texts.offsets.tolist()
        matches_by_text = (
            self._special_pattern.finditer(raw, start, end)
            for start, end in zip(offsets, offsets[1:])
        )
        special_spans = [
            match.span() for matches in matches_by_text for match in matches
        ]
        starts = _find_pretoken_starts(
            Texts(
                texts.data, np.union1d(texts.offsets, np.array(special_spans, np.int64))
            )
        )
        for start, end in special_spans:
            starts[start + 1 : end] = False
        starts = np.flatnonzero(starts)
        return Words.of(
            pack(texts.data, starts), np.searchsorted(starts, texts.offsets)
        )


def _find_pretoken_starts(texts: Texts) -> np.ndarray:
    """Return a boolean mask of the byte offsets at which a pre-token starts.

    A pre-token is a contraction; a run of letters, of numbers or of symbols with at most one leading
    space; or a run of whitespace, excluding its last character when more text follows.
    """
    data = texts.data
    boundaries = texts.borders()
    char_classes = texts.kinds()
    char_classes[char_classes == MARK] = SYMBOL
    starts = boundaries.copy()
    starts[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero((char_classes == SPACE) & starts[1:] & ~boundaries[1:])
    starts[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    starts[last_spaces] = True

    for contraction in _CONTRACTION.finditer(data.tobytes()):
        start, end = contraction.span()
        if starts[start] and not boundaries[start + 1 : end].any():
            starts[start + 1], starts[end] = False, True
    return starts


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = (
        token.get(flag)
        for token in spec.get("added_tokens", [])
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(flags)
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
