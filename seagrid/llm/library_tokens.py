"""Encoding with the `tokenizers` library, which is asked once for each recurring piece of text.

No token of the vocabularies here crosses from another character into white
space, so texts are cut there and the ids of pieces are kept in a table of
bounded size. Long words and long white space are left to the library whole.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from seagrid.llm.bpe import SPACE
from seagrid.llm.prefix_bpe import PieceTable
from seagrid.llm.words import segments

#: Memory, in bytes, for the ids of recurring pieces in one Python worker.
KEPT_BYTES = 256 << 20


class LibraryEncoder:
    """Encoder for a vocabulary file's content; ids equal those of `Tokenizer.encode(text, add_special_tokens=False)`.

    Strings of special tokens in a text become these tokens, as the library has
    it. Truncation and padding settings of the file are not used.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.size = self.library.get_vocab_size()
        self.kind = "H" if self.size <= 1 << 16 else "I"
        self.cut = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.boundary = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
        self.space_before_space = re.compile(f" (?:[{SPACE}]|\\Z)")
        self.pieces = PieceTable(self._encode, KEPT_BYTES // 8)
        self.after_space = PieceTable(lambda piece: self._encode(" " + piece), KEPT_BYTES // 8 * 7)

    def _encode(self, piece: str) -> bytes:
        # The fast variant leaves out the offsets of tokens.
        found = self.library.encode_batch_fast([piece], add_special_tokens=False)[0]
        return array(self.kind, found.ids).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; a null text counts as empty."""
        coded = []
        for part in segments(text or "", self.boundary):
            if self.space_before_space.search(part):
                coded.append(b"".join(map(self.pieces.__getitem__, self.cut.findall(part))))
            else:
                first, *others = part.split(" ")
                coded.append(self.pieces[first] + b"".join(map(self.after_space.__getitem__, others)))
        return np.frombuffer(b"".join(coded), dtype=self.kind)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> LibraryEncoder:
    """The encoder of a vocabulary file's content, built once in each Python worker."""
    return LibraryEncoder(vocabulary)
