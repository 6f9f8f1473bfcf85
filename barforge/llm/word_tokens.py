"""Token ids of a BPE vocabulary with word ends, equal to its own tokenizer's but much faster.

Such a tokenizer composes and lower-cases a text, drops white space, splits the
rest into contractions, letter runs, single digits and runs of other signs, and
merges bytes inside each word; a word's last byte carries an end mark. Here the
end mark is one byte that no lower-cased text holds, put after every word, so that a
byte-rank encoder merges exactly what the tokenizer does.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from barforge.llm.tokens import bytes_of_tokens

WORD_END = "</w>"
MARK = "Z"
SPACE, LETTER, DIGIT, SIGN = range(4)
LAST_LETTER = 0x34000  # no letter, digit or space has a higher code point


def character_classes() -> np.ndarray:
    """The class of every code point up to LAST_LETTER, which stands for all higher ones."""
    kinds = {"L": LETTER, "N": DIGIT, "Z": SPACE}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(LAST_LETTER)] + [SIGN],
                       dtype=np.uint8)
    classes[[*range(0x09, 0x0E), 0x85]] = SPACE
    return classes


def mark_word_ends(text: str, classes: np.ndarray) -> str:
    """The composed, lower-cased text with MARK after each of its words."""
    # A capital sigma becomes the ordinary small one everywhere, not its form at a word's end.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    chars = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    if not len(chars):
        return ""
    kind = classes[np.minimum(chars, LAST_LETTER)]
    ends = kind == DIGIT
    ends[:-1] |= kind[:-1] != kind[1:]
    ends[-1] = True
    ends &= kind != SPACE
    if "'" in text:
        end_short_forms(chars, kind, ends)
    marks = np.flatnonzero(ends)
    marked = np.repeat(chars, ends + np.uint8(1))
    marked[marks + np.arange(1, len(marks) + 1)] = ord(MARK)
    return marked.tobytes().decode("utf-32-le")


def end_short_forms(chars: np.ndarray, kind: np.ndarray, ends: np.ndarray) -> None:
    """Make 's 't 'm 'd 're 've 'll words of their own, unless the apostrophe continues a run of signs."""
    at = np.flatnonzero(chars == ord("'"))
    at = at[(at == 0) | (kind[at - 1] != SIGN)]
    following = np.concatenate([chars, np.zeros(2, dtype="<u4")])
    one, two = following[at + 1], following[at + 2]
    for letters in ("s", "t", "m", "d", "re", "ve", "ll"):
        found = at[(one == ord(letters[0])) & ((len(letters) == 1) | (two == ord(letters[-1])))]
        ends[found] = False
        ends[found + len(letters)] = True


def word_encoder(tokenizer: str) -> Callable[[str], np.ndarray]:
    """A function from a text to the ids that the tokenizer file (its JSON text) gives it.

    A text that contains one of the file's added tokens goes through the tokenizer itself.
    """
    spec = json.loads(tokenizer)
    added = [t["content"] for t in spec.get("added_tokens", [])]
    ranks = {}
    for token, i in spec["model"]["vocab"].items():
        if token not in added:
            ends = token.endswith(WORD_END) and token != WORD_END
            ranks[bytes_of_tokens(token.removesuffix(WORD_END) if ends else token) + MARK.encode() * ends] = i
    fast = tiktoken.Encoding("words", pat_str=rf"[^{MARK}\s]+{MARK}", mergeable_ranks=ranks, special_tokens={})
    exact, classes = Tokenizer.from_str(tokenizer), character_classes()

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in added):
            return np.array(exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(fast.encode_ordinary(mark_word_ends(text, classes)), dtype="<u4")

    return encode
