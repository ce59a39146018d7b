"""Tokenize text using a pretrained tokenizer file, which must be readable by every executor."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are represented as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# Per-worker limits: the approximate text batch size and the size of the word-to-ids cache.
BYTES_AT_ONCE = 8 * 2**20
REMEMBERED_BYTES = 32 * 2**20

# Latin, Greek and Cyrillic letters. None of them combines with adjacent characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))

_PROBE_TEXT = f"A  b,\tit's\n\n3 4 - - {_LETTERS}. \u0301x\r\nend{string.punctuation} \x0b\x0c".encode()

_IDS_ARROW_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file and the end-of-document token id."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> Vocabulary:
        """Create a vocabulary from a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name), end_id
        )

    def encode(self, rows: Iterable[tuple]) -> Iterator[tuple[int, np.ndarray]]:
        """Tokenize ``(doc_id, UTF-8 text)`` rows, appending ``end_id``. Treat null as empty."""
        end_token = np.array([self.end_id], ID_TYPE)
        for doc_ids, texts in _batch_documents(rows):
            for doc_id, ids in zip(doc_ids, _get_encoder(self.path).encode(texts)):
                yield doc_id, np.concatenate((ids, end_token), dtype=ID_TYPE)


def _batch_documents(rows: Iterable[tuple]) -> Iterator[tuple[list, list]]:
    doc_ids, texts, batch_bytes = [], [], 0
    for doc_id, text in rows:
        doc_ids.append(doc_id)
        texts.append(text or b"")
        batch_bytes += len(texts[-1]) + ID_BYTES
        if batch_bytes >= BYTES_AT_ONCE:
            yield doc_ids, texts
            doc_ids, texts, batch_bytes = [], [], 0
    if texts:
        yield doc_ids, texts


class _Encoder:
    """Wrap a tokenizer without changing its output, caching ids per word if it drops whitespace."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = _build_letter_mapping(self._tokenizer)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS_ARROW_TYPE)
        self._goes_by_words = self._by_words([_PROBE_TEXT])[0].tolist() == self._whole(
            _PROBE_TEXT
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._goes_by_words:
            return self._by_words(texts)
        return [np.array(self._whole(text), ID_TYPE) for text in texts]

    def _whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _by_words(self, texts: list[bytes]) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.take(word_lists.offsets).to_pylist()
        return [ids[start:end] for start, end in pairwise(offsets)]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, encoding and caching any cache misses."""
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._new_ids(new_words.to_pylist()), _IDS_ARROW_TYPE)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        token_ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return token_ids

    def _new_ids(self, words: list[bytes]) -> Iterator[list[int]]:
        """Encode uncached words, skipping normalization and pre-tokenization where possible.

        Those steps cost three times as much as subword merging, and stems made up only of mapped
        letters do not need them.
        """
        letters = frozenset(map(chr, self._spellings))
        tokenize = self._tokenizer.model.tokenize
        encode_suffix = cache(lambda suffix: self._whole(suffix.encode()))
        for word in words:
            text = word.decode(errors="replace")
            stem = text.rstrip(string.punctuation)
            if stem and letters.issuperset(stem):
                tokens = tokenize(stem.translate(self._spellings))
                yield [token.id for token in tokens] + encode_suffix(text[len(stem) :])
            else:
                yield self._whole(word)


_get_encoder = cache(_Encoder)


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letter code points to their preprocessed form, excluding letters that split a word."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    mapping = {}
    for letter in _LETTERS:
        normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
        pieces = [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        if len(pieces) == 1:
            mapping[ord(letter)] = pieces[0][1:-1]
    return mapping
