"""SentencePiece BPE encoding and decoding that exactly matches the reference library's output.

A merge cannot span two adjacent bytes that never occur together in a piece, so texts are pre-tokenized
into words at those boundaries. The distinct words in each slice of texts are then segmented by backtracking
(:mod:`curbsight.llm.backtracking`). Encoding and decoding both run map-side, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from curbsight.llm.backtracking import FOREIGN, BpeSegmenter
from curbsight.llm.batches import flatten_to_bytes, map_slices
from curbsight.llm.columns import temp_column_name, text_of
from curbsight.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)

# Larger slices benefit more from word deduplication, but encoding uses about 30x the slice size in memory.
_SLICE_BYTES = 3 << 20
_ID_BYTES = 4
_IDS_TYPE = pa.list_(pa.int32())
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model: PieceModel, packed: bool = False) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, wrapped in the BOS and EOS ids.

    The column is an integer array or, if ``packed``, a binary value of little-endian uint32 ids, the format
    training data loaders expect. Null or empty text encodes to just the BOS and EOS ids.
    """

    def encode_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        return (
            _pack_ids(ids) if packed else ids for ids in map(encoder.encode, slices)
        )

    return docs.withColumn(
        "ids",
        map_slices(
            text_of(), encode_slices, pa.binary() if packed else _IDS_TYPE, _SLICE_BYTES
        ),
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, which may be an array or packed binary.

    BOS ids, EOS ids and null elements are skipped, and null ``ids`` decode to an empty string. Out-of-vocabulary
    ids decode as the unknown piece, and each byte piece that is not part of a valid UTF-8 character as U+FFFD.
    """

    def decode_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        return (
            decoder.decode(ids if pa.types.is_list(ids.type) else _unpack_ids(ids))
            for ids in slices
        )

    if isinstance(df.schema["ids"].dataType, BinaryType):
        ids = F.coalesce("ids", F.lit(b""))
    else:
        ids = F.coalesce("ids", F.array()).cast("array<int>")
    return df.withColumn("decoded", map_slices(ids, decode_slices, pa.string()))


def round_trip(docs: DataFrame, model: PieceModel, packed: bool = False) -> DataFrame:
    """Add the ``ids`` column from :func:`encode` and the ``decoded`` column from :func:`decode` in one pass.

    Chaining the two functions needs two Python workers per task. This needs only one, halving worker memory.
    """
    return_type = pa.struct(
        {"ids": pa.binary() if packed else _IDS_TYPE, "decoded": pa.string()}
    )

    def round_trip_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for ids in map(encoder.encode, slices):
            yield pa.StructArray.from_arrays(
                [_pack_ids(ids) if packed else ids, decoder.decode(ids)],
                fields=list(return_type),
            )

    struct_col = temp_column_name("both")
    result_df = docs.withColumn(
        struct_col, map_slices(text_of(), round_trip_slices, return_type, _SLICE_BYTES)
    )
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in return_type.names}
    ).drop(struct_col)


class Encoder:
    """Encodes texts as lists of token ids."""

    def __init__(self, model: PieceModel):
        normal_pieces = model.ids_of(NORMAL)
        byte_pieces = model.ids_of(BYTE)
        self._model = model
        self._splitter = BpeSegmenter(
            {piece: model.scores[piece_id] for piece, piece_id in normal_pieces.items()}
        )
        self._ids = np.array(
            [normal_pieces.get(piece, -1) for piece in self._splitter.pieces], np.int32
        )
        self._byte_ids = np.array(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )

        # Lookup table of byte pairs that are safe to split between: never inside a piece or a UTF-8 character.
        vocab_bytes = np.frombuffer(" ".join(normal_pieces).encode(), np.uint8)
        can_split = np.ones((256, 256), bool)
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = can_split[:, 0x80:0xC0] = False
        self._may_cut = can_split.ravel()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, wrapped in the BOS and EOS ids. Texts must be non-null."""
        if self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = flatten_to_bytes(pc.replace_substring(texts, " ", SPACE_SYMBOL))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()

        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        id_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        bos_eos_ids = np.tile([self._model.begin_id, self._model.end_id], len(texts))
        ids = np.insert(
            ids_by_word.values.to_numpy(), np.repeat(id_offsets, 2)[1:-1], bos_eos_ids
        )
        return pa.ListArray.from_arrays(
            id_offsets + 2 * np.arange(len(id_offsets)), ids
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, using byte fallback for out-of-vocabulary (OOV) characters."""
        joined_words = (
            flatten_to_bytes(pc.binary_join_element_wise(words, "", " "))[0]
            .tobytes()
            .decode()
        )
        pieces, ends = self._splitter.split(joined_words)
        is_oov = pieces == FOREIGN
        oov_chars = [joined_words[end - 1].encode() for end in ends[is_oov].tolist()]
        counts = np.ones(len(pieces), np.intp)
        counts[is_oov] = [len(character) for character in oov_chars]
        ids = np.repeat(self._ids[pieces], counts)
        ids[ids < 0] = self._byte_ids[np.frombuffer(b"".join(oov_chars), np.uint8)]
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1)
        return pa.ListArray.from_arrays(
            np.searchsorted(np.repeat(ends, counts), np.append(0, word_ends)), ids
        )


class Decoder:
    """Decodes lists of token ids to texts."""

    def __init__(self, model: PieceModel):
        def to_surface(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_surface}
                .get(piece_type, piece.replace(SPACE_SYMBOL, " "))
                .encode()
            )

        # A second copy of the vocabulary, with any dummy prefix stripped, decodes the first piece of each text.
        initial_pieces = (
            [piece.removeprefix(SPACE_SYMBOL) for piece in model.pieces]
            if model.dummy_prefix
            else model.pieces
        )
        self._surfaces = pa.array(
            map(to_surface, model.pieces + initial_pieces, model.types * 2), pa.binary()
        )
        self._is_visible = np.array(model.types) != CONTROL
        self._silent_id = model.end_id
        self._unknown_id = model.types.index(UNKNOWN)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text for each list of token ids. Lists must be non-null."""
        vocab_size = len(self._is_visible)
        offsets = id_lists.offsets.to_numpy()
        offsets = offsets - offsets[0]
        ids = id_lists.flatten().fill_null(self._silent_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        is_visible = self._is_visible[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        # Split at BOS and EOS ids so that bytes on either side never combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible))
        segments = _decode_utf8(
            pc.binary_join(
                pa.ListArray.from_arrays(boundaries, self._surfaces.take(ids)), b""
            )
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), segments), ""
        )


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array(
            [
                _ESCAPED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                for text in escaped
            ],
            pa.string(),
        )


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    offsets = id_lists.offsets.to_numpy() * _ID_BYTES
    data = id_lists.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_to_bytes(packed)
    if (offsets % _ID_BYTES).any():
        raise ValueError("packed ids must be a whole number of 32-bit integers")
    return pa.ListArray.from_arrays(offsets // _ID_BYTES, data.view("<i4"))
