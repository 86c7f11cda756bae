"""Encode texts as token ids using a `tokenizers` tokenizer file."""

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from uptake.llm.arrays import changes, find_runs
from uptake.llm.documents import iter_values

# Token ids are packed contiguously as little-endian unsigned integers of this width.
TOKEN_ID_BYTES = 4
# Number of words whose token ids are cached per task, which takes about 100 MB.
REMEMBERED_WORDS = 600_000
# Approximate batch size in bytes for splitting texts into words.
LOAD_BYTES = 6_000_000

# Most words consist of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_SIMPLE_WORD_PATTERN = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[!-/:-@]*)$"
# Covers every kind of whitespace next to letters, digits, punctuation and a combining mark.
_PROBE_TEXT = f" It's 12  o'clock,\tin a\n\nCafé \u0301x -\r\n(ok) \x0b!\x0cEnd. is' {_LETTERS}?! "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the file `name` in `directory`, which defaults to TOKENIZER_DIR."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens and appends `eos_id` to each.

    The tokenizer file is read on the driver and serialised with the tasks. If the tokenizer drops
    whitespace, so that texts can be encoded word by word, a task encodes each distinct word once.
    """

    def __init__(self, path: str, eos_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = _ids_to_bytes([eos_id])
        self.by_word = _WordEncoder.suits(self._tokenizer())

    def start(self) -> Callable[[pa.Array], Iterator[bytes]]:
        """Load the tokenizer and return a function that yields each text's packed token ids."""
        tokenizer = self._tokenizer()
        word_encoder = _WordEncoder(tokenizer) if self.by_word else None

        def encode(texts: pa.Array) -> Iterator[bytes]:
            if word_encoder is None:
                return (
                    _encode_text(tokenizer, text) + self._end
                    for text in iter_values(texts)
                )
            return (ids + self._end for ids in word_encoder.encode(texts))

        return encode

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordEncoder:
    """Encodes the distinct words in a batch of texts, using Arrow to split and join them.

    Normalisation and pre-tokenization cost several times as much as the tokenizer's model, so the
    letters of a simple word go directly to the model. A precomputed translation table reproduces
    the effect of the skipped steps.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = tokenizer.model
        self._by_model = _TokenCache(
            lambda word: _ids_to_bytes([t.id for t in model.tokenize(word)])
        )
        self._by_all_steps = _TokenCache(partial(_encode_text, tokenizer))
        self._spelling = {}
        for letter in _LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            self._spelling[ord(letter)] = "".join(part for part, _ in parts)

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Check whether encoding word by word gives the same ids as encoding a whole text."""
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return (
            tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer is not None
            and not any(
                re.search(rf"\s|{_SIMPLE_WORD_PATTERN}", f"a{token}")
                for token in added_tokens
            )
            and next(cls(tokenizer).encode(pa.array([_PROBE_TEXT])))
            == _encode_text(tokenizer, _PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, in order."""
        batch_ids = pc.binary_length(texts).to_numpy().cumsum() // LOAD_BYTES
        for start, size in zip(*find_runs(changes(batch_ids))):
            words = pc.ascii_split_whitespace(texts[start : start + size])
            ids = _map_distinct_values(words.values, self._of_words)
            yield from iter_values(
                pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")
            )

    def _of_words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _SIMPLE_WORD_PATTERN).flatten()
        letter_ids = _map_distinct_values(letters.fill_null(""), self._of_letters)
        remainder_ids = _map_distinct_values(
            pc.coalesce(punctuation, words), self._of_anything
        )
        return pc.binary_join_element_wise(letter_ids, remainder_ids, b"")

    def _of_letters(self, words: pa.Array) -> pa.Array:
        normalized = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .split(" ")
        )
        return self._by_model.of(normalized)

    def _of_anything(self, words: pa.Array) -> pa.Array:
        return self._by_all_steps.of(words.to_pylist())


class _TokenCache(dict):
    """A lazily populated cache of token ids by word, cleared when it exceeds its size limit."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def of(self, words: list[str]) -> pa.Array:
        """Return the packed token ids of each word."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return pa.array(list(map(self.__getitem__, words)), pa.binary())

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._encode(word)
        return ids


def _map_distinct_values(
    values: pa.Array, function: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    encoded = values.dictionary_encode()
    return function(encoded.dictionary).take(encoded.indices)


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
