"""Encode text to token IDs using a ``tokenizers`` file, with a per-word cache."""

import os
import re
import struct
from collections.abc import Callable, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dueline.llm.tasks import get_text_buffers

BYTES_PER_ID = 4

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[!#$%&*,.:;?](?<=[a-z].)")
# UTF-8 lead bytes of combining accents, which may compose with only one case of a letter.
_ACCENT_BYTES = (b"\xcc", b"\xcd")
_PROBE_TEXT = (
    "It's  a Probe,\n\tof 2048 WORDS!! (Éléphant's über-größe); don't.\r\nEnd... x_y "
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def id_bytes(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def make_encoder(tokenizer: Tokenizer) -> Callable[[list[bytes]], list[bytes]]:
    """Return a function that encodes UTF-8 texts as ``id_bytes``, without adding special tokens.

    If the tokenizer folds case, drops whitespace and splits punctuation from letters, a word gets
    the same IDs regardless of context. Encoding each distinct word once is then several times
    faster.
    """

    def encode_directly(texts: list[bytes]) -> list[bytes]:
        return [_encode_uncached(tokenizer, text) for text in texts]

    encode_cached = _WordCache(tokenizer).encode
    probe = [_PROBE_TEXT.encode()]
    return (
        encode_cached
        if encode_cached(probe) == encode_directly(probe)
        else encode_directly
    )


def _encode_uncached(tokenizer: Tokenizer, text: bytes) -> bytes:
    return id_bytes(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


class _WordCache:
    """Bounded cache of token IDs by word.

    Frequent words appear early, so a full cache stops adding entries instead of evicting them.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known: dict[bytes, bytes] = {}
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._delicate = (
            *_ACCENT_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        normalized = pa.array(map(self._simplify, texts), pa.binary()).view(pa.string())
        words = pc.ascii_split_whitespace(normalized)
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = list(map(self._known.get, unique_words))
        # Group cache misses by word type to keep the tokenizer's tables in the CPU cache.
        cache_misses = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        for i in sorted(cache_misses, key=lambda i: unique_words[i].isalpha()):
            ids[i] = self._learn(unique_words[i])
        ordered_ids = pa.array(ids, pa.large_binary()).take(dict_encoded.indices)
        data, offsets = get_text_buffers(ordered_ids)
        return [
            data[start:end].tobytes() for start, end in pairwise(offsets[words.offsets])
        ]

    def _simplify(self, text: bytes) -> bytes:
        """Normalize text to reduce the number of distinct words without changing its token IDs."""
        lowercased = text.lower()
        if any(substring in lowercased for substring in self._delicate):
            return text
        return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", lowercased)

    def _learn(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            ids = id_bytes([token.id for token in self._model.tokenize(word.decode())])
        else:
            ids = _encode_uncached(self._tokenizer, word)
        if (
            len(self._known) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._known[word] = ids
        return ids
