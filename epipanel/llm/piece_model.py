"""Parse a SentencePiece model protobuf and convert it for the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from epipanel.errors import ModelError

# The metaspace marker, which represents a space inside pieces.
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM, _MARKER_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding settings. Token ids index ``pieces``, ``scores`` and ``kinds``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ModelError`` if it cannot be converted exactly."""
        fields = list(_parse_protobuf_fields(proto))
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec = dict(_parse_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normalizer_spec = dict(
            _parse_protobuf_fields(dict(fields).get(_NORMALIZER, b""))
        )
        model = cls(
            pieces=tuple(entry.get(_PIECE_TEXT, b"").decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", x.get(_PIECE_SCORE, bytes(4)))[0] for x in entries
            ),
            kinds=tuple(entry.get(_PIECE_KIND, NORMAL) for entry in entries),
            algorithm=trainer_spec.get(_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )
        checks = {
            "has no piece for unknown text": UNKNOWN not in model.kinds,
            "is neither a unigram nor a BPE model": model.algorithm
            not in (UNIGRAM, BPE),
            "has user-defined or disabled pieces": {USER_DEFINED, UNUSED}
            & set(model.kinds),
            "marks the ends of words": trainer_spec.get(_MARKER_AS_SUFFIX),
            "does not mark spaces": not normalizer_spec.get(_ESCAPE_SPACES, True),
        }
        if reason := next(
            (reason for reason, failed in checks.items() if failed), None
        ):
            raise ModelError(f"Cannot rebuild a SentencePiece model that {reason}")
        return model

    @cached_property
    def encodes_words_apart(self) -> bool:
        """Whether concatenating per-word encodings gives the same ids as encoding the full text."""
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )
        preserves_boundaries = self.squeeze_spaces or not self.character_map
        marks_word_starts = self.dummy_prefix and WORD_BOUNDARY_MARKER in self.pieces
        return marks_word_starts and preserves_boundaries and not spans_words

    @property
    def encodes_phrases_alike(self) -> bool:
        """Whether splitting a phrase's ids at boundary markers always gives the per-word encodings.

        A character map may add or remove spaces, and rounding in a unigram model's cumulative
        scores may break ties differently depending on the preceding words.
        """
        return (
            self.encodes_words_apart
            and self.algorithm == BPE
            and not self.character_map
        )

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizer_steps()))
        # Isolate out-of-vocabulary characters so literal text like <0x41> cannot match a byte token.
        oov_chars = set("<0x123456789ABCDEF>").difference(*self._normal_scores())
        if oov_chars and self.byte_fallback:
            split_pattern = Regex(f"[{''.join(sorted(oov_chars))}]")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(split_pattern, "isolated")
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece.strip("<>"), 16)])
            text = {UNKNOWN: self.unknown_surface, CONTROL: ""}.get(kind, piece)
            return text.replace(WORD_BOUNDARY_MARKER, " ").encode()

        return list(map(decode_piece, self.pieces, self.kinds))

    def _normalizer_steps(self) -> Iterator[normalizers.Normalizer]:
        # Unless spaces are collapsed, the dummy prefix stays even if the map removes all the text.
        prefix_first = self.character_map and not self.squeeze_spaces
        if self.dummy_prefix and prefix_first:
            yield normalizers.Prepend(" ")
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeeze_spaces:
            yield normalizers.Replace(
                Regex(rf"\A +|[ {WORD_BOUNDARY_MARKER}]+\z|(?<= ) +"), ""
            )
        if self.dummy_prefix and not prefix_first:
            yield normalizers.Prepend(WORD_BOUNDARY_MARKER)
        yield normalizers.Replace(" ", WORD_BOUNDARY_MARKER)

    def _normal_scores(self) -> dict[str, float]:
        entries = zip(self.pieces, self.scores, self.kinds)
        return {piece: score for piece, score, kind in entries if kind == NORMAL}

    def _spellings(self) -> list[str]:
        """Return the pieces, prefixing special tokens with a space so that no input matches them.

        This works because normalised text contains no spaces.
        """
        pieces = zip(self.pieces, self.kinds)
        return [
            f" {piece}" if kind in (UNKNOWN, CONTROL) else piece
            for piece, kind in pieces
        ]

    def _unigram(self) -> models.Unigram:
        # A byte token such as <0x41> must score below any other segmentation of that literal text.
        byte_score = len("<0x00>") * min(self.scores) - 1
        scores = [
            byte_score if kind == BYTE else x
            for x, kind in zip(self.scores, self.kinds)
        ]
        vocabulary = list(zip(self._spellings(), scores))
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merge rules because the model file lists none.

        Any two pieces that concatenate to a third form a merge, ordered by descending score.
        """
        piece_scores = self._normal_scores()
        merges = [
            (piece[:split], piece[split:])
            for piece in sorted(
                piece_scores, key=lambda piece: (-piece_scores[piece], -len(piece))
            )
            for split in range(len(piece) - 1, 0, -1)
            if piece[:split] in piece_scores and piece[split:] in piece_scores
        ]
        tokens = self._spellings()
        return models.BPE(
            {piece: piece_id for piece_id, piece in enumerate(tokens)},
            merges,
            unk_token=tokens[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field: an int for varints, otherwise raw bytes."""
    offset = 0

    def read_bytes(length: int) -> bytes:
        nonlocal offset
        if (offset := offset + length) > len(message):
            raise ModelError("The file is cut off, or is no SentencePiece model")
        return message[offset - length : offset]

    def read_varint() -> int:
        value = shift = 0
        while (byte := read_bytes(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ModelError("The file is no SentencePiece model")
        yield field_number, readers[wire_type]()
