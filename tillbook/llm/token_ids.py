"""Tokenize text into token ids, packed as little-endian unsigned 32-bit integers."""

import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.per_text import configure_arrow_batch_size

ID_BYTES = 4

# Larger batches gain more from word deduplication, but a batch takes about eight times its size in memory.
_BATCH_BYTES = 16 * 1024**2
# ASCII and Latin-1 letters, and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?#*$%&"
_PROBE_TEXT = f"It's  a test,\n\nof 1234 Words{_PUNCTUATION} \tcamelCase e\u0301 \u0301 ΟΔΟΣ 東京 {_LETTERS}. "

Encoder = Callable[[pa.Array], pa.Array]


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """Return the token ids of a non-null text, without special tokens.

    The tokenizer file is read on the driver and shipped to the executors in the UDF closure.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_text_encoder(tokenizer_json), _rebatch(batches))
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size()
    return encode(F.make_valid_utf8(text))


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to this package's binary storage format."""
    return struct.pack(f"<{len(ids)}I", *ids)


def make_text_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that encodes an array of texts to token ids, given a ``tokenizers`` JSON definition.

    A tokenizer that discards whitespace gives each word the same ids regardless of context. If a probe text confirms
    this, each distinct word in an array is encoded only once, which is many times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_encoder = _make_elementwise_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return full_encoder
    word_encoder = _make_word_encoder(tokenizer, full_encoder)
    probe = pa.array([_PROBE_TEXT])
    return word_encoder if word_encoder(probe) == full_encoder(probe) else full_encoder


def _rebatch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(texts.nbytes for texts in buffer) >= _BATCH_BYTES:
            combined, buffer = pa.concat_arrays(buffer), []
            yield combined
    if buffer:
        yield pa.concat_arrays(buffer)


def _make_word_encoder(tokenizer: Tokenizer, full_encoder: Encoder) -> Encoder:
    """Build a word-level encoder that passes alphabetic words directly to the tokenizer's model.

    A per-character translation table replaces normalization and pre-tokenization for those words.
    """
    model = tokenizer.model
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): "".join(part for part, _ in pre_tokenize(normalize(letter)))
        for letter in _LETTERS
    }
    alpha_encoder = _make_elementwise_encoder(
        lambda word: [
            token.id for token in model.tokenize(word.translate(translation_table))
        ]
    )

    def encode_words(words: pa.Array) -> pa.Array:
        is_simple_word = pc.match_substring_regex(
            words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        letters = pc.if_else(is_simple_word, pc.utf8_rtrim(words, _PUNCTUATION), "")
        remainder = pc.if_else(is_simple_word, pc.utf8_ltrim(words, _LETTERS), words)
        return pc.binary_join_element_wise(
            _encode_distinct(letters, alpha_encoder),
            _encode_distinct(remainder, full_encoder),
            b"",
        )

    def encode(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, _encode_distinct(words.values, encode_words)
            ),
            b"",
        )

    return encode


def _make_elementwise_encoder(tokenize: Callable[[str], list[int]]) -> Encoder:
    return lambda texts: pa.array(
        [pack_ids(tokenize(text)) for text in texts.to_pylist()], pa.binary()
    )


def _encode_distinct(texts: pa.Array, encode: Encoder) -> pa.Array:
    dict_array = texts.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)
