"""Byte-pair encoding (BPE) and decoding of full texts.

The vocabulary is a byte-level BPE in the JSON format of the `tokenizers` library. Unicode normalisation and
pre-tokenization are delegated to that library so that both match its tables exactly. `bpe_merges` then splits
the words at forced boundaries and merges them. Each task caches the result per distinct text segment.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from marquee.llm.bpe_merges import MergeTable, parse_merge_pairs
from marquee.llm.texts import iter_chunks, to_utf8

CHUNK_SIZE = 1 << 20
# Each task caches token ids for roughly this many bytes of distinct text before resetting its cache.
MEMO_BYTES = 5 << 20

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points from U+0100 up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {
    256 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_BEFORE_SINGLE_SPACE = re.compile(rb"(?<=[!-~])(?= [!-~])")


class Encoder:
    """Per-task BPE encoder. Ids are cached as packed 32-bit integers, so concatenating them is a byte copy."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        self.merges = MergeTable(spec["model"])
        self.special = {
            token["content"].encode(): np.int32(token["id"]).tobytes()
            for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self.around_special = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

        preprocessor_spec = {
            **spec,
            "added_tokens": [],
            "model": {**spec["model"], "vocab": {}, "merges": []},
        }
        preprocessor = tokenizers.Tokenizer.from_str(json.dumps(preprocessor_spec))
        self.normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self.split_words = preprocessor.pre_tokenizer.pre_tokenize_str
        # These splits never fall inside a word: whitespace is either dropped or starts the next word.
        self.split_runs = (
            _BEFORE_SINGLE_SPACE.split if self.split_words(" ") else bytes.split
        )
        self.known = dict(self.special)
        self.known_bytes = 0

    def _runs(self, text: bytes) -> list[bytes]:
        segments = []
        for index, part in enumerate(self.around_special.split(text)):
            segments += [part] if index % 2 else self.split_runs(part)
        return segments

    def _learn(self, segments: list[bytes]) -> None:
        words, word_offsets = [], [0]
        for segment in segments:
            words += [
                word
                for word, _ in self.split_words(
                    self.normalize(segment.decode(errors="replace"))
                )
            ]
            word_offsets.append(len(words))
        ids, starts = self.merges.encode(words)
        bounds = 4 * starts.searchsorted(np.cumsum([0, *map(len, words)])[word_offsets])
        packed = ids.astype(np.int32).tobytes()
        self.known.update(
            zip(
                segments,
                (packed[start:end] for start, end in pairwise(bounds.tolist())),
            )
        )
        self.known_bytes += sum(map(len, segments))

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode UTF-8 texts into lists of token ids."""
        if self.known_bytes > MEMO_BYTES:
            self.known, self.known_bytes = dict(self.special), 0
        segments_by_text = [self._runs(text) for text in texts]
        self._learn(
            list(
                set(
                    filterfalse(
                        self.known.__contains__, chain.from_iterable(segments_by_text)
                    )
                )
            )
        )
        packed = [
            b"".join(map(self.known.__getitem__, segments))
            for segments in segments_by_text
        ]
        offsets = pa.array(np.cumsum([0, *map(len, packed)]) // 4, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )


def _build_token_table(spec: dict, readable: bool) -> pa.Array:
    """Build an id-indexed table of tokens in their vocabulary form, or of their original bytes if `readable`."""
    suffix = spec["model"]["end_of_word_suffix"]

    def restore_bytes(token: str) -> bytes:
        spaced = (
            token.removesuffix(suffix) + " "
            if suffix and token.endswith(suffix)
            else token
        )
        return spaced.translate(_BYTE_OF).encode("latin-1")

    to_bytes = restore_bytes if readable else str.encode
    tokens_by_id = {
        token_id: to_bytes(token) for token, token_id in spec["model"]["vocab"].items()
    }
    tokens_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(
        [tokens_by_id.get(token_id) for token_id in range(max(tokens_by_id) + 1)],
        pa.binary(),
    )


class Decoder:
    """Per-task BPE decoder."""

    def __init__(self, description: str, readable: bool) -> None:
        spec = json.loads(description)
        restore_bytes = readable or spec["decoder"] is not None
        self.spellings = _build_token_table(spec, restore_bytes)
        self.separator = b"" if restore_bytes else b" "

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self.separator
        )
        return pa.array(
            [text and text.decode(errors="replace") for text in joined.to_pylist()],
            pa.string(),
        )


def _encode_batches(
    description: str, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    encoder = Encoder(description)
    for batch in batches:
        for chunk in iter_chunks(batch, pc.binary_length(batch), CHUNK_SIZE):
            yield encoder.encode(chunk.to_pylist())


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("the tokenizer is not a byte-level BPE")
    pairs = parse_merge_pairs(model)
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    if any(
        rank_by_token.get(part, -1) > rank
        for rank, pair in enumerate(pairs)
        for part in pair
    ):
        raise ValueError(
            "the tokenizer has a merge that ranks before the one that makes its input"
        )
    unsupported = {
        *(
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ),
        *(
            name
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
            if token[name]
        ),
        *(
            "normalized"
            for token in spec["added_tokens"]
            if token["normalized"] and spec["normalizer"]
        ),
        *(["add_prefix_space"] if last_step.get("add_prefix_space") else []),
    }
    if unsupported:
        raise ValueError(
            f"the tokenizer uses options that are not supported: {sorted(unsupported)}"
        )


class BytePairTokenizer:
    """Builds column expressions that encode and decode text with the tokenizer file `name`.

    The file is read on the driver from `folder`, falling back to `$TOKENIZER_DIR`, and broadcast to the
    executors. Its truncation, padding and post-processing settings are ignored.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
        description = Path(folder, name).read_text(encoding="utf-8")
        _validate_tokenizer_spec(json.loads(description))
        self.description = spark.sparkContext.broadcast(description)

    def encode(self, text: Column | str) -> Column:
        """Encode a full text into token ids.

        Null or empty text yields an empty array. Special tokens in the text map to their own ids.
        """
        description = self.description

        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(description.value, batches)

        return arrow_udf(encode_udf, "array<int>")(to_utf8(text))

    def decode(self, ids: Column | str, readable: bool = False) -> Column:
        """Decode an array of token ids into text.

        A null array yields an empty string; an array containing a null or unknown id yields null.

        If the file defines no decoder, tokens keep their vocabulary form and are joined by spaces, matching the
        `tokenizers` library. With a decoder, or if `readable`, the original bytes are restored and end-of-word
        suffixes become spaces.
        """
        description = self.description

        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(description.value, readable)
            for batch in batches:
                yield from map(
                    decoder.decode,
                    iter_chunks(batch, pc.list_value_length(batch), CHUNK_SIZE),
                )

        return arrow_udf(decode_udf, "string")(coalesce(ids, array()))

    def round_trip(self, text: Column | str, readable: bool = False) -> Column:
        """Encode and then decode a text, returning a struct of `ids` and `decoded`.

        This uses one Python worker per task, whereas nesting `encode` inside `decode` needs two.
        """
        description = self.description

        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(description.value, readable)
            for ids in _encode_batches(description.value, batches):
                yield pa.StructArray.from_arrays(
                    [ids, decoder.decode(ids)], ["ids", "decoded"]
                )

        return arrow_udf(round_trip_udf, "ids array<int>, decoded string")(
            to_utf8(text)
        )
