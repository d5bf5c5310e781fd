"""Task-local alignment of two tokenizations of the same bytes.

The tokenizer libraries are imported lazily, so that the other corpus operators work without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, pairwise
from pathlib import Path
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

Ids = tuple[int, ...]
Group = tuple[Ids, Ids]

_PIECE_BLANK = "▁"
# A byte-level vocabulary maps these bytes to themselves, and the rest, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), stored in serialized form."""

    byte_level_json: str
    piece_model: bytes

    @classmethod
    def from_files(cls, byte_level_path: str, sentencepiece_path: str) -> TokenizerPair:
        """Read both tokenizer files. Their contents are sent to the executors, so only the driver needs the files."""
        return cls(
            Path(byte_level_path).read_text("utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )

    @cached_property
    def _a(self) -> Tokenizer:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.byte_level_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        code_point_to_byte = dict(zip(count(256), non_printable))
        tokens = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        return [
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._b.is_byte(piece_id)
                else piece.replace(_PIECE_BLANK, " ").encode()
            )
            for piece_id, piece in pieces
        ]

    @cached_property
    def keeps_words_apart(self) -> bool:
        """True if no token spans a word and the following space, so words can be encoded independently."""
        return not any(
            map(re.compile(rb"[^\s\x85\xa0] ").search, self.a_bytes + self.b_bytes)
        )

    def groups(self, text_bytes: bytes) -> tuple[list[int], list[Group]] | None:
        """Return each group's end offset and token ids. The text must start with the space that B would prepend.

        Groups end at token boundaries shared by both tokenizers. Returns None if either fails to round-trip the bytes.
        """
        text = text_bytes.decode()
        a_ids = tuple(
            self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        b_ids = tuple(self._b.encode(text[1:]))
        a_index = _index_by_end(a_ids, self.a_bytes, text_bytes)
        b_index = _index_by_end(b_ids, self.b_bytes, text_bytes)
        if a_index is None or b_index is None:
            return None
        shared_bounds = sorted(a_index.keys() & b_index.keys())
        a_slices = [
            a_ids[start:end] for start, end in pairwise(map(a_index.get, shared_bounds))
        ]
        b_slices = [
            b_ids[start:end] for start, end in pairwise(map(b_index.get, shared_bounds))
        ]
        return shared_bounds[1:], list(zip(a_slices, b_slices))

    def links(self, group: Group) -> Iterator[tuple[int, int]]:
        """Yield the id pairs of a group's overlapping tokens. No inner boundary is shared, so each starts one link."""
        a_ids, b_ids = map(iter, group)
        a_id, b_id = next(a_ids), next(b_ids)
        offset_diff = len(self.a_bytes[a_id]) - len(self.b_bytes[b_id])
        yield a_id, b_id
        while offset_diff:
            if offset_diff < 0:
                offset_diff += len(self.a_bytes[a_id := next(a_ids)])
            else:
                offset_diff -= len(self.b_bytes[b_id := next(b_ids)])
            yield a_id, b_id


def _index_by_end(
    ids: Ids, vocabulary: list[bytes], expected: bytes
) -> dict[int, int] | None:
    """Map each boundary's byte offset to the token count before it; None if ``ids`` don't decode to ``expected``."""
    tokens = list(map(vocabulary.__getitem__, ids))
    return (
        dict(zip(accumulate(map(len, tokens), initial=0), count()))
        if b"".join(tokens) == expected
        else None
    )
