"""Token ids of many texts, encoded word by word.

No token of the vocabularies used here reaches over a space that follows a word, so
the ids of a text are those of its words, each with its leading space.  Words
repeat, and a task encodes each one once as long as it remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np

#: A task forgets its words once there are so many of them.
WORDS_HELD = 1 << 19
#: Words are encoded so many at a time.
WORDS_AT_ONCE = 1 << 10
#: A space that does not follow white space starts a word.
_GAP = re.compile(r" (?<!\s )")

#: The ids of some texts, one text after the other, and their number in each.
Ids = tuple[np.ndarray, np.ndarray]


def tokenizer_dir() -> str:
    """The folder of the tokenizer files, from the environment variable ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of each range, one range after the other."""
    first = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - first, lengths)


class _Index(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Ids of texts by one or more tokenizers, each a function that encodes a list of texts."""

    def __init__(self, *tokenizers: Callable[[list[str]], Ids], held: int = WORDS_HELD):
        self.tokenizers, self.held = tokenizers, held
        self._forget()

    def _forget(self) -> None:
        self.index = _Index()
        self.known = [(np.zeros(0, np.uint32), np.zeros(0, np.int64)) for _ in self.tokenizers]

    def __call__(self, texts: list[str]) -> list[Ids]:
        """The ids of ``texts`` by each tokenizer."""
        if len(self.index) > self.held:
            self._forget()
        known, numbers, firsts = len(self.index), [np.zeros(0, np.int64)], []
        for text in texts:
            # The first word has no space before it and is not remembered: -1, -2, ...
            first, *words = _GAP.split(text)
            firsts.append(first)
            numbers += [np.array([-len(firsts)]), np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]
        fresh, order = [" " + word for word in list(self.index)[known:]], np.concatenate(numbers)
        # Read backwards from the end, first words are found under their negative numbers.
        return [self._look_up(i, fresh, firsts[::-1], order) for i in range(len(self.tokenizers))]

    def _look_up(self, tokenizer: int, fresh: list[str], firsts: list[str], order: np.ndarray) -> Ids:
        encode = self.tokenizers[tokenizer]
        learned = self.known[tokenizer] = tuple(map(np.concatenate, zip(self.known[tokenizer], encode(fresh), strict=True)))
        ids, lengths = map(np.concatenate, zip(learned, encode(firsts), strict=True))
        sizes, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
        before = np.concatenate(([0], np.cumsum(sizes)))
        return ids[ranges(starts, sizes)], np.diff(np.append(before[:-1][order < 0], before[-1]))


#: How byte-level vocabularies split a text before they encode it.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level(path: str, special_as_text: bool = False) -> tuple[Callable[[list[str]], Ids], list[bytes]]:
    """The tokenizer of a byte-level ``tokenizers`` file, without added tokens, and the bytes of each id.

    Strings of special tokens in a text are those tokens, or plain text with
    ``special_as_text``.  The vocabulary is run by ``tiktoken``, which gives the same
    ids in a quarter of the time.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Every byte is written as one letter; those without a letter of their own follow from 256 on.
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    spelled = [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
    ranks = {s: i for i, s in enumerate(spelled) if i not in special.values()}
    encoding = Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    width = np.array([len(s) for s in spelled])
    allowed = set() if special_as_text else "all"

    def encode(texts: list[str]) -> Ids:
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for start in range(0, len(texts), WORDS_AT_ONCE):
            some = texts[start : start + WORDS_AT_ONCE]
            # Words that start with a space may be joined; the tokens' bytes tell where each one ends.
            joined = all(t.startswith(" ") for t in some)
            found = [encoding.encode(t, allowed_special=allowed, disallowed_special=()) for t in (["".join(some)] if joined else some)]
            ids += [np.array(i, np.uint32) for i in found]
            if joined:
                ends = np.searchsorted(np.cumsum(width[ids[-1]]), np.cumsum([len(t.encode()) for t in some]), side="right")
                lengths.append(np.diff(ends, prepend=0))
            else:
                lengths.append(np.array([len(i) for i in found], np.int64))
        return np.concatenate(ids), np.concatenate(lengths)

    return encode, spelled


@cache
def sentence_pieces(path: str) -> tuple[Callable[[list[str]], Ids], list[bytes]]:
    """The tokenizer of a ``sentencepiece`` file for texts that start with a space, and the bytes of each id.

    The library puts a space before every text; here it is the text's own first character.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    spelled = [
        bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]
    space = pieces.piece_to_id("▁")

    def encode(texts: list[str]) -> Ids:
        found = [ids or [space] * bool(text) for text, ids in zip(texts, pieces.encode([t[1:] for t in texts], num_threads=1), strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, lengths.sum()), lengths

    return encode, spelled
