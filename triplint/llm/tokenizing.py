"""Tokenize text on executors using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from triplint.llm.tasks import ship_package

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Bytes of text encoded per call, and the size limit in bytes of each worker's word cache.
BYTES_PER_CALL = 8 << 20
MEMO_BYTES = 64 << 20

_TEXTS_PER_CALL = 1_000

# Tokenizer steps that never depend on context across whitespace boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_DROPPING_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


class Vocabulary:
    """A tokenizer definition that is read on the driver and broadcast, so executors need no local copy of the file.

    The path defaults to ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        ship_package(spark)
        self.size = Tokenizer.from_str(definition).get_vocab_size()
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text counts. Nulls count as empty."""
        token_ids, end_offsets = _get_encoder(self._definition.value).encode(
            texts.cast(pa.string()).fill_null("")
        )
        return (
            np.insert(token_ids, end_offsets, end_id),
            np.diff(end_offsets, prepend=0) + 1,
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A tokenizer that drops whitespace encodes each word independently of its context, so its encodings are cached per
    word. Words repeat so often that a cache lookup is over ten times faster than re-encoding them.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _encodes_words_independently(json.loads(definition))
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text."""
        if not self.by_word:
            id_lists = self._tokenize(texts)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words.values)
        id_lists = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget_words()
        # Build the hash table on this batch's words, which are far fewer than the cached words.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._tokenize(new_words)]),
        )
        return self._ids.take(cache_indices)

    def _forget_words(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), _to_arrow_id_lists([])

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        chunks = [_to_arrow_id_lists([])]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(_to_arrow_id_lists([encoding.ids for encoding in encodings]))
        return pa.concat_arrays(chunks)


def _to_arrow_id_lists(id_lists: list[list[int]]) -> pa.Array:
    return pa.array(id_lists, pa.list_(pa.uint32()))


def _encodes_words_independently(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and first_step in _SPACE_DROPPING_SPLITS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core.
    return Encoder(definition)
