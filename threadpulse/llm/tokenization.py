"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from threadpulse.llm.tasks import map_texts, cache_per_worker
from threadpulse.operators.partitioning import repartition_if_small

TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 6 * 1024 * 1024
_WORD_CACHE_BYTES = 48 * 1024 * 1024
_WORD_BATCH_SIZE = 2048


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``eos_id`` and split into pieces of ``max_tokens``.

    Each output row has the ``doc_id``, the zero-based ``piece`` index, the ``start`` token offset
    within the document, the ``length`` in tokens, and the token ``ids`` as little-endian 32-bit
    integers. Only the last piece of a document may be shorter than ``max_tokens``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Set ``by_word`` if the tokenizer
    discards whitespace and never uses context across it. Each distinct word is then encoded once,
    which produces the same ids several times faster.

    A null text is treated as empty and produces one piece containing only ``eos_id``. Rows with
    duplicate or null ids are all tokenized. Other columns are ignored, and empty input produces
    empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, _CachedWordEncoder if by_word else _Encoder, tokenizer_json
    )

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // max_tokens)
        starts = offsets[:-1].repeat(piece_counts) + max_tokens * concat_ranges(
            0, piece_counts
        )
        return to_list_array(
            to_binary_array(ids, np.append(starts, len(ids))),
            sizes_to_offsets(piece_counts),
        )

    pieces = map_texts(encode_and_split, F.col("text"), "array<binary>", _SLICE_BYTES)
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", pieces.alias("pieces"))
        .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("bigint") * max_tokens).alias("start"),
            F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}").alias("length"),
            "ids",
        )
    )


class _Encoder:
    """Encodes each text as a whole."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class _CachedWordEncoder(_Encoder):
    """Encodes texts word by word, using a bounded cache of each word's token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.take(
            words.offsets
        ).to_numpy().astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, encoding only cache misses."""
        matches = pc.index_in(self._words, words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        batches = np.array_split(misses, len(misses) // _WORD_BATCH_SIZE + 1)
        new_ids = pa.concat_arrays(
            [self._encode_words(words.take(batch)) for batch in batches]
        )
        ids = pa.concat_arrays([*self._ids.filter(matches.is_valid()).chunks, new_ids])
        if self._words.nbytes + self._ids.nbytes < _WORD_CACHE_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, words.take(misses)])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids.take(np.append(hits, misses).argsort())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), sizes_to_offsets(token_counts)
        )
