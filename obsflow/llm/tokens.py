"""Token ids of words, for tokenizers whose tokens never span white space.

Such a tokenizer drops white space before it forms tokens, so a text's ids are
the ids of its white-space-separated words, one after the other.  A word is cut
once more, as the tokenizer does, into runs of letters, digits and signs; each
distinct piece goes through the tokenizers library once.  Words and pieces are
remembered up to a fixed number of bytes.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa

#: For all words and pieces together, in one Python process.
REMEMBERED_BYTES = 96 << 20
#: What an entry takes besides its word and ids.
ENTRY_BYTES = 170
PIECES_PER_CALL = 1000
TOKENIZER_FILE = "word_bpe_49k.json"

#: Lower-case words of plain Latin letters, digits and ASCII signs, but "|", which may belong to a special token.
PLAIN = re.compile(r"[!-{}~ß-öø-ÿ]+")
#: How the tokenizer cuts such words; line breaks stand between them.
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{}~]+|\n")
#: Stands between the ids of two words; as ids take less than four whole bytes, it is never part of them.
BETWEEN = b"\xff\xff\xff\xff"


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Ids of words as little-endian unsigned 32-bit numbers, packed as bytes."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = Tokenizer.from_file(path)
        self.pieces.normalizer = normalizers.Sequence([])
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.known_pieces: dict[str, bytes] = {"\n": BETWEEN}
        self.room = REMEMBERED_BYTES
        trial = ["One", "it's", "4x4!?", "Élan"]
        if b"".join(self.encode([[w.encode() for w in trial]])[0]) != self._ids(f" {trial[0]}\t{trial[1]} \n{trial[2]} {trial[3]} "):
            raise ValueError(f"{path}: its tokens depend on white space, or it cuts words in another way")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _settle(self, known: dict, new: dict) -> None:
        """Keep the entries just added while there is room, else take them out again.

        Frequent ones come early, so later rare ones are just encoded again.
        """
        size = sum(map(len, new)) + sum(map(len, new.values())) + ENTRY_BYTES * len(new)
        if size <= self.room:
            self.room -= size
        else:
            for entry in new:
                del known[entry]

    def _piece_ids(self, pieces: list[str]) -> dict[str, bytes]:
        groups = [pieces[i : i + PIECES_PER_CALL] for i in range(0, len(pieces), PIECES_PER_CALL)]
        found: dict[str, bytes] = {}
        for group, coded in zip(groups, self.pieces.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(coded.ids, "<u4")
            packed, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            found.update(zip(group, [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
        return found

    def _look_up(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of words: from their pieces where these are sure, else from the whole word."""
        lower = b"\n".join(words).decode().lower().split("\n") if words else []
        plain = [PLAIN.fullmatch(text) is not None for text in lower]
        found = {word: self._ids(word.decode()) for word, sure in zip(words, plain, strict=True) if not sure}
        if any(plain):
            pieces = PIECE.findall("\n".join(compress(lower, plain)))
            new = self._piece_ids(list(set(pieces).difference(self.known_pieces)))
            self.known_pieces.update(new)
            joined = b"".join(map(self.known_pieces.__getitem__, pieces))
            self._settle(self.known_pieces, new)
            found.update(zip(compress(words, plain), joined.split(BETWEEN), strict=True))
        return found

    def encode(self, texts: Sequence[Sequence[bytes]]) -> list[list[bytes]]:
        """The ids of each word of each text."""
        new = self._look_up(list(set().union(*texts).difference(self.known)))
        self.known.update(new)
        found = [list(map(self.known.__getitem__, text)) for text in texts]
        self._settle(self.known, new)
        return found


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This Python process's encoder for a tokenizer file."""
    return WordEncoder(path)


def release_memory() -> None:
    """Give back what earlier tasks left in this Python process: the encoder with its words, and freed memory.

    Spark hands its Python processes on from one operator to the next, more of them than there are cores.
    """
    encoder.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
