"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
import struct
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from macropanel.llm.documents import (
    broadcast,
    doc_id,
    get_encoded_texts,
    slice_text_batches,
)

# Token ids are packed as contiguous little-endian uint32 values.
ID_BYTES = 4

# Per-worker memory budget for the word cache, and the overhead per entry beyond its text and ids.
MAX_CACHE_BYTES = 2**27
_CACHE_ENTRY_BYTES = 120

# Bytes of text encoded at once. Larger slices have a lower proportion of distinct words.
_SLICE_BYTES = 2**23

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "document": pa.struct({"length": pa.int64(), "digest": pa.int64()}),
    }
)

_PUNCTUATION = string.punctuation.encode()

# Sentinel for a letter that requires the full tokenizer pipeline.
_SPECIAL = " "


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int = 0,
    by_word: bool = False,
    with_document: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. ``tokenizer_path`` is read once, on the driver.
    ``by_word`` encodes each distinct word once, which is several times faster, but gives the same
    ids only if the tokenizer drops whitespace and splits punctuation from letters.
    ``with_document`` adds a ``document`` struct with the ``length`` and ``digest`` of the
    document's full token sequence.

    Null or empty text yields one piece containing ``end_id``, and long texts are not truncated.
    Duplicate rows yield duplicate pieces, null ids are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast_encoder = broadcast(docs, Encoder(Path(tokenizer_path).read_bytes()))
    end_token = struct.pack("<I", end_id)
    piece_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoder = broadcast_encoder.value
            texts = get_encoded_texts(batch)
            pieces = []
            encoded = encoder.by_word(texts) if by_word else map(encoder.whole, texts)
            for document_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids = text_ids + end_token
                doc_metadata = len(ids) // ID_BYTES, xxh64_intdigest(ids) - 2**63
                for index, start in enumerate(range(0, len(ids), piece_bytes)):
                    piece = ids[start : start + piece_bytes]
                    pieces.append(
                        (
                            document_id,
                            index,
                            index * capacity,
                            len(piece) // ID_BYTES,
                            piece,
                            doc_metadata,
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    pieces = docs.select(doc_id(), "text").mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECE_SCHEMA)
    )
    return pieces if with_document else pieces.drop("document")


class Encoder(dict):
    """Encodes UTF-8 text as packed token ids, with a size-bounded per-word cache."""

    def __init__(self, tokenizer_json: bytes, memo_bytes: int = MAX_CACHE_BYTES):
        self._memo_bytes = self._room = memo_bytes
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge, self._letters = (
            self._tokenizer.model.tokenize,
            _LetterNormalizationMap(self._tokenizer),
        )

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition, self._memo_bytes)

    def whole(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def by_word(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text, using Arrow dictionary encoding to look up only the distinct words."""
        words = _split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct_words)), pa.large_binary())
        ids_per_text = pa.LargeListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, pa.scalar(b"", ids.type)).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._word(word.strip())
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if (entry_bytes := len(word) + len(ids) + _CACHE_ENTRY_BYTES) <= self._room:
            self[word], self._room = ids, self._room - entry_bytes
        return ids

    def _word(self, word: bytes) -> bytes:
        """Encode one word.

        Normalization and pre-tokenization cost more than applying the merges, so words made of
        plain letters bypass those stages.
        """
        stem = word.rstrip(_PUNCTUATION)
        letters = stem.decode(errors="replace")
        normalized = letters.translate(self._letters) if letters.isalpha() else _SPECIAL
        if _SPECIAL in normalized or not unicodedata.is_normalized("NFKC", letters):
            return self.whole(word)
        if stem != word:
            return self[b" " + stem] + self[word[len(stem) :]]
        ids = [token.id for token in self._merge(normalized)]
        return struct.pack(f"<{len(ids)}I", *ids)


def _split_words(texts: list[bytes]) -> pa.LargeListArray:
    """Split each text before spaces and newlines, and before a period or comma that follows a-z.

    No bytes are dropped, so the words share one buffer and most of them start with a space.
    """
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    byte_values = np.frombuffer(joined, np.uint8)
    is_boundary = np.zeros(len(joined) + 1, bool)
    before, after = byte_values[:-1], byte_values[1:]
    is_boundary[1:-1] = (after == ord(".")) | (after == ord(","))
    is_boundary[1:-1] &= (before >= ord("a")) & (before <= ord("z"))
    is_boundary[1:-1] |= (after == ord(" ")) | (after == ord("\n"))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )


class _LetterNormalizationMap(dict):
    """Lazily maps each code point to its normalized, pre-tokenized form inside a word."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        probe = f"a{chr(code)}a"
        normalized = (
            self._normalizer.normalize_str(probe)
            if self._normalizer is not None
            else probe
        )
        (pre_token, _), *rest = self._splitter.pre_tokenize_str(normalized)
        self[code] = (
            pre_token[1:-1]
            if not rest and pre_token[0] == pre_token[-1] == "a"
            else _SPECIAL
        )
        return self[code]
