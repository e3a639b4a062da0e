"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Sequence
from itertools import batched, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quotewright.llm.words import Batches, expand_runs, map_bounded_batches, split_words

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKEN_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 512
# Latin letters and trailing punctuation, excluding apostrophes and special-token delimiters.
_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_PUNCTUATION = '!"#$%&()*+,-./:;?'
_SAMPLE_TEXT = "It's one  Wordling,\nTHEN\ttwo?! Été: 34 (x)."


def get_default_tokenizer_path() -> Path:
    """Return the path of the word-level tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into chunks of at most ``max_tokens``.

    Returns the ``keys`` columns, which must be integers, the zero-based chunk index ``piece``, the
    chunk's ``start`` offset in its document, its ``length`` and its ``ids`` as little-endian uint32
    values. A null or empty text yields only ``eos_id``. Each row is treated as a separate document
    regardless of its id. The tokenizer file is read on the driver and shipped to the executors.
    """
    tokenizer_json = Path(tokenizer_file or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )

    def tokenize_batches(batches: Batches) -> Batches:
        encoder, eos_bytes = None, np.array(eos_id, TOKEN_DTYPE).tobytes()
        chunk_bytes = max_tokens * TOKEN_DTYPE.itemsize
        for batch in batches:
            encoder = encoder or _CachingEncoder(tokenizer_json)
            encoded = [ids + eos_bytes for ids in encoder.encode(batch["text"])]
            lengths = np.array([len(ids) for ids in encoded]) // TOKEN_DTYPE.itemsize
            doc_indices, chunk_indices = expand_runs(-(-lengths // max_tokens))
            chunks = [
                ids[i : i + chunk_bytes]
                for ids in encoded
                for i in range(0, len(ids), chunk_bytes)
            ]
            yield pa.record_batch(
                {
                    **{key: batch[key].take(doc_indices) for key in keys},
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": np.minimum(
                        lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
                    ),
                    "ids": pa.array(chunks, pa.binary()),
                }
            )

    input_df = docs.selectExpr(*(f"bigint({key}) AS {key}" for key in keys), "text")
    fields = [
        *(f"{key} long" for key in keys),
        "piece int, start long, length long, ids binary",
    ]
    return map_bounded_batches(input_df, tokenize_batches, ", ".join(fields))


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word, lowercased and split from punctuation.

    This is only valid for tokenizers that lowercase and split on whitespace and punctuation, which
    is checked against a sample text. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.wordwise = self._by_word(pa.array([_SAMPLE_TEXT])) == [
            self._whole(_SAMPLE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self.wordwise:
            return self._by_word(texts)
        return [self._whole(text or "") for text in texts.to_pylist()]

    def _whole(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        ).tobytes()

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        stem_ids, suffix_ids = map(
            self._ids, _split_trailing_punctuation(words.vocabulary)
        )
        ids_by_word = pc.binary_join_element_wise(
            stem_ids, suffix_ids, pa.scalar(b"", stem_ids.type)
        )
        _, word_offsets, ids = ids_by_word.take(words.codes).buffers()
        text_offsets = np.frombuffer(word_offsets, np.int64, len(words.codes) + 1)[
            words.bounds
        ]
        return [
            ids[start:stop].to_pybytes()
            for start, stop in pairwise(text_offsets.tolist())
        ]

    def _ids(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known = {
                word: self.known[word] for word in distinct_words if word in self.known
            }
        self._learn([word for word in distinct_words if word not in self.known])
        ids = pa.array([self.known[word] for word in distinct_words], pa.large_binary())
        return ids.take(encoded.indices)

    def _learn(self, words: list[str]) -> None:
        cache = self.known
        tokenize = self.tokenizer.model.tokenize
        fallback_words = []
        for word in words:
            if word.isascii() and word.isalpha():
                # Skip normalization and pre-tokenization: they are no-ops here and triple the cost.
                cache[word] = b"".join(
                    [token.id.to_bytes(4, "little") for token in tokenize(word)]
                )
            else:
                fallback_words.append(word)
        for batch in batched(fallback_words, _WORDS_PER_CALL):
            cache.update(zip(batch, self._each(batch), strict=True))

    def _each(self, words: tuple[str, ...]) -> list[bytes]:
        encoded = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, TOKEN_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            * TOKEN_DTYPE.itemsize
        )
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split Latin words into a lowercase stem and punctuation suffix; leave other words intact."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    can_split = pc.equal(
        pc.add(*map(pc.binary_length, (stems, suffixes))), pc.binary_length(words)
    )
    return pc.if_else(can_split, pc.utf8_lower(stems), words), pc.if_else(
        can_split, suffixes, ""
    )
