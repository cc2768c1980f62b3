"""Encode texts using a `tokenizers` file, caching token ids per word for byte-level tokenizers."""

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cabgrid.llm.tasks import slice_by_bytes
from cabgrid.llm.texts import prefix_sums

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_WORDS = 600_000

_SLICE_BYTES = 4 * 2**20
_OTHER, _LETTER, _PUNCTUATION, _SPACE = range(4)


def _classify_byte(byte: int) -> int:
    if bytes([byte]).isalnum():
        return _LETTER
    if byte in b" \n":
        return _SPACE
    return _PUNCTUATION if ord(" ") < byte < 127 else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
# UTF-8 continuation bytes of the letters from U+00C0 to U+00FF, whose lead byte is 0xC3.
_LATIN_LETTER = np.array(
    [0x80 <= byte < 0xC0 and chr(byte + 64).isalpha() for byte in range(256)]
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, defaulting to the byte-level tokenizer in `$TOKENIZER_DIR`."""
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_encoder(definition: str, plain_specials: bool) -> "Encoder":
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return Encoder(definition, plain_specials)


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    With `plain_specials`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str, plain_specials: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the uint32 token ids of each text in a binary column. A null yields an empty array."""
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
            words, bounds = self._words(texts[row_slice].fill_null(b"").to_pylist())
            dict_array = words.dictionary_encode()
            encoded_words = pa.array(
                self._ids(dict_array.dictionary.to_numpy(False).tolist()),
                pa.large_binary(),
            )
            _, offsets, token_ids = encoded_words.take(dict_array.indices).buffers()
            ends = np.frombuffer(offsets, np.int64)[bounds] // 4
            yield from np.split(
                np.frombuffer(token_ids, np.uint32, ends[-1]), ends[1:-1]
            )

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts at known pre-tokenizer boundaries. Return the words and each text's word offset.

        The byte-level regex always splits where a letter or digit is followed by punctuation, and where
        either is followed by whitespace. Texts that contain an added token are not split.
        """
        data = b"".join(texts)
        offsets = prefix_sums([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            raw = np.frombuffer(data, np.uint8)
            byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).copy()
            continuation_indices = np.flatnonzero(raw[:-1] == 0xC3) + 1
            byte_classes[
                continuation_indices[_LATIN_LETTER[raw[continuation_indices]]]
            ] = _LETTER
            is_boundary[1:-1] = (byte_classes[:-1] != _OTHER) & (
                byte_classes[:-1] < byte_classes[1:]
            )
            for i, text in enumerate(texts):
                if any(token in text for token in self._added):
                    is_boundary[offsets[i] : offsets[i + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return words, np.searchsorted(boundaries, offsets)

    def _ids(self, words: list[bytes]) -> list[bytes]:
        cache = self._remembered
        token_ids = list(map(cache.get, words))
        miss_indices = [
            i for i, cached_ids in enumerate(token_ids) if cached_ids is None
        ]
        # Evict the newest entries first, since common words tend to be cached early.
        while cache and len(cache) + len(miss_indices) > REMEMBERED_WORDS:
            cache.popitem()
        for start in range(0, len(miss_indices), 1024):
            batch_indices = miss_indices[start : start + 1024]
            batch_words = [words[i].decode(errors="replace") for i in batch_indices]
            encodings = self.tokenizer.encode_batch_fast(
                batch_words, add_special_tokens=False
            )
            for i, encoding in zip(batch_indices, encodings):
                token_ids[i] = array("I", encoding.ids).tobytes()
                if len(words[i]) <= 64:
                    cache[words[i]] = token_ids[i]
        return token_ids
