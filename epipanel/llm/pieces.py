"""Encode text to SentencePiece token ids with the tokenizers library, and decode ids to text."""

import os
from functools import cached_property
from itertools import batched, chain, pairwise
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from epipanel.functions.columns import column
from epipanel.llm.batches import (
    annotate_with_kernel,
    to_numpy_mask,
    slice_by_size,
    slice_text_batches,
)
from epipanel.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from epipanel.llm.ragged import (
    sizes_to_offsets,
    get_list_lengths,
    sums,
    to_list_array,
    get_utf8_buffers,
)
from epipanel.sources.filesystem import read_bytes

# Each task caches the encoding of every distinct word and clears the cache at this size.
_MEMORY_BYTES = 24 * 2**20
# Limits how much text is converted to Python objects for each tokenizer call.
_BYTES_PER_CALL = 2**16
# Per-string overhead exceeds the cost of encoding a word, so plain words are joined into phrases.
_PHRASE_WORDS = 32
_DECODE_IDS = 2**16
_WORD_SCHEMA = pa.schema(
    {"word": pa.string(), "ids": pa.list_(pa.int32()), "differs": pa.bool_()}
)


class PieceCodec:
    """Encoder and decoder for a broadcast SentencePiece model, rebuilt lazily in each task."""

    def __init__(self, proto: Broadcast, threads: int):
        self._proto, self._threads = proto, threads
        self._known = _WORD_SCHEMA.empty_table()

    def __reduce__(self):
        return type(self), (self._proto, self._threads)

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel.parse(self._proto.value)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # By default, every task would start one thread per CPU core.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        return self._model.tokenizer()

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto.value)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array([*self._model.surfaces(), b""])

    @cached_property
    def _opens_word(self) -> np.ndarray:
        return np.array(
            [piece.startswith(WORD_BOUNDARY_MARKER) for piece in self._model.pieces]
        )

    def encode(self, texts: pa.Array) -> dict:
        """Return each text's token ``ids`` and its ``parity`` and ``round_trip`` check results."""
        ids, parity = self._encode_by_word(texts)
        round_trip = pc.equal(self.decode(ids), texts).combine_chunks()
        return {"ids": ids, "parity": parity, "round_trip": round_trip}

    def decode(self, id_lists: pa.Array) -> pa.ChunkedArray:
        """Decode each list of token ids to text."""
        slices = slice_by_size(get_list_lengths(id_lists), _DECODE_IDS)
        return pa.chunked_array(
            (self._spell(id_lists[rows]) for rows in slices), pa.string()
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._model.pieces)
        surface_indices = np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
        data, offsets = get_utf8_buffers(self._surfaces.take(surface_indices))
        bounds = pairwise(offsets[sizes_to_offsets(get_list_lengths(id_lists))])
        texts = (str(data[start:end], "utf-8", "replace") for start, end in bounds)
        return pa.array(
            [text.removeprefix(" " * self._model.dummy_prefix) for text in texts]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        if self._model.encodes_words_apart:
            segments, n_segments = _split_into_words(texts)
        else:
            segments = texts
            n_segments = np.ones(len(texts), np.int64)
        encoded = self._look_up(segments)
        offsets = sizes_to_offsets(n_segments)
        ids = encoded["ids"].combine_chunks()
        ids_by_text = pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
        return ids_by_text, sums(to_numpy_mask(encoded["differs"]), offsets) == 0

    def _look_up(self, words: pa.Array) -> pa.Table:
        """Return the cached encoding of each word, encoding and caching any misses first."""
        cache = (
            self._known
            if self._known.nbytes < _MEMORY_BYTES
            else _WORD_SCHEMA.empty_table()
        )
        dict_array = words.dictionary_encode()
        # Hash the batch's distinct words and probe with the much larger cache to save memory.
        positions = pc.index_in(cache["word"], dict_array.dictionary)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        is_plain = self._are_plain(dict_array.dictionary.take(misses))
        plain = misses[is_plain]
        special = misses[~is_plain]
        new_entries = []
        for indices, encode in (
            (plain, self._encode_in_phrases),
            (special, self._encode_singly),
        ):
            uncached = dict_array.dictionary.take(indices)
            new_entries += [
                encode(uncached[chunk])
                for chunk in slice_text_batches(uncached, _BYTES_PER_CALL)
            ]
        self._known = pa.concat_tables([cache, *new_entries])

        rows = pa.concat_tables(
            [cache.filter(positions.is_valid()), *new_entries]
        ).drop_columns("word")
        return rows.take(
            np.argsort(np.concatenate([hits, plain, special]))[
                dict_array.indices.to_numpy()
            ]
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words whose normalised form has a boundary marker only at the start."""
        if not self._model.encodes_phrases_alike:
            return np.zeros(len(words), bool)
        return to_numpy_mask(
            pc.match_substring_regex(words, rf"\A[^ {WORD_BOUNDARY_MARKER}]+\z")
        )

    def _encode_in_phrases(self, words: pa.Array) -> pa.Table:
        """Join plain words into phrases, encode them, and split the ids at word boundaries."""
        phrases = [
            " ".join(phrase) for phrase in batched(words.to_pylist(), _PHRASE_WORDS)
        ]
        token_ids, reference_ids = self._encode_both_ways(phrases)
        if token_ids != reference_ids:
            return self._encode_singly(words)
        ids = np.fromiter(chain.from_iterable(token_ids), np.int32)
        sizes = np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))
        return pa.table(
            [words, to_list_array(ids, sizes), np.zeros(len(words), bool)],
            schema=_WORD_SCHEMA,
        )

    def _encode_singly(self, words: pa.Array) -> pa.Table:
        token_ids, reference_ids = self._encode_both_ways(words.to_pylist())
        return pa.table(
            [words, token_ids, list(map(ne, token_ids, reference_ids))],
            schema=_WORD_SCHEMA,
        )

    def _encode_both_ways(
        self, strings: list[str]
    ) -> tuple[list[list[int]], list[list[int]]]:
        """Return the ids from the rebuilt tokenizer and the reference ids from sentencepiece."""
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        reference_ids = self._original.encode(strings, num_threads=self._threads)
        return [encoding.ids for encoding in encodings], reference_ids


def load_codec(spark: SparkSession, model_path: str, threads: int = 2) -> PieceCodec:
    """Load and broadcast a ``.model`` file, so executors do not need access to its path.

    ``threads`` is the number of tokenizer threads per task.
    """
    proto = read_bytes(spark, model_path)
    PieceModel.parse(proto)
    return PieceCodec(spark.sparkContext.broadcast(proto), threads)


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, text_column: str = "text"
) -> DataFrame:
    """Add each text's token ``ids``, without truncation or BOS/EOS tokens, and two check columns.

    Every distinct word is also encoded with the sentencepiece library; ``parity`` is true if both
    libraries agree on all words in the text. They can differ when two segmentations tie under a
    unigram model, because they round summed scores differently. ``round_trip`` is true if the ids
    decode to exactly the input text.

    Null text is treated as empty and produces no ids. All rows are preserved, including duplicates.
    Existing columns with the same names as the outputs are replaced.
    """
    schema = "ids array<int>, parity boolean, round_trip boolean"
    return annotate_with_kernel(docs, column(text_column), codec.encode, schema)


def decode_pieces(
    df: DataFrame,
    codec: PieceCodec,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_column`` into ``text_column``, which is added or replaced.

    Control, null and out-of-vocabulary ids are skipped, and a null list decodes to an empty string.
    Decoding reverses encoding except for the model's normalisation; a literal word boundary marker
    becomes a space.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists).combine_chunks()

    return df.withColumn(text_column, arrow_udf(decode, "string")(column(ids_column)))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on the first space after each word; the model's dummy prefix restores that space.

    Additional spaces stay with the next word, since a piece may contain consecutive markers.
    """
    split = pc.split_pattern(texts, " ")
    parts = split.flatten()
    offsets = sizes_to_offsets(get_list_lengths(split))
    is_empty = np.diff(get_utf8_buffers(parts)[1]) == 0
    is_word_start = np.roll(
        ~is_empty & ~to_numpy_mask(pc.ends_with(parts, WORD_BOUNDARY_MARKER)), 1
    )
    is_word_start[offsets[1:] - 1] &= ~is_empty[offsets[1:] - 1]
    is_word_start[offsets[:-1]] = True
    if not is_word_start.all():
        grouped = to_list_array(
            parts, np.diff(np.flatnonzero(is_word_start), append=len(parts))
        )
        parts = pc.binary_join(grouped, pa.scalar(" ", parts.type))
    return parts, sums(is_word_start, offsets)
