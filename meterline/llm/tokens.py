"""Token ids of whole texts, exactly as the tokenizer's own library gives them.

A tokenizer file is read once, on the driver, and sent to the tasks.  Tokenizers that
lower-case, drop white space and never join characters across it give each stretch
between white space the same ids wherever it stands.  For those, each task remembers the
ids of the stretches it has met and asks the library only for new ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A full stop or comma next to another mark or a control character, with which it forms one piece.
TOUCHING_MARK = re.compile(r"[.,](?:(?<=[^\w\s].)|(?<=[_\x1c-\x1f].)|(?=[^\w\s]|[_\x1c-\x1f]))")
#: Lower-cased, this letter ends in a combining mark.
DOTTED_I = "\u0130"
REMEMBERED = 1_000_000
BLOCK_CHARACTERS = 1_000_000


class TokenizerFile:
    """A tokenizer's file content, small enough to travel with the tasks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.is_piece_model = path.endswith(".model")
        self.version = hashlib.sha256(self.content).hexdigest()
        self.drops_white_space = not self.is_piece_model and _drops_white_space(json.loads(self.content))

    def encoder(self) -> "Encoder":
        """The encoder for this file; one per Python process, so its memory serves many tasks."""
        return _encoder(self.version, self)

    def __hash__(self) -> int:
        return hash(self.version)

    def __eq__(self, other) -> bool:
        return isinstance(other, TokenizerFile) and self.version == other.version


def _drops_white_space(config: dict) -> bool:
    steps = (config.get("normalizer") or {}).get("normalizers", [])
    split = ((config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    return (
        [step.get("type") for step in steps] == ["NFC", "Replace", "Lowercase"]
        and steps[1].get("pattern") == {"Regex": r"\s+"}
        and split.get("pattern") == {"Regex": WORD_PATTERN}
        and split.get("invert") is True
        and config["model"].get("end_of_word_suffix") == "</w>"
    )


@lru_cache(maxsize=2)
def _encoder(version: str, file: TokenizerFile) -> "Encoder":
    return Encoder(file)


class Encoder:
    """Turns a text into its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, file: TokenizerFile):
        self.known: dict[bytes, bytes] = {}
        self.by_words = file.drops_white_space
        if file.is_piece_model:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            self.library = lambda text: model.encode(text)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(file.content.decode("utf-8"))
        model.no_truncation()
        model.no_padding()
        self.library = lambda text: model.encode_batch_fast([text], add_special_tokens=False)[0].ids
        self.special = [token.content.encode() for token in model.get_added_tokens_decoder().values()]
        if self.by_words:
            self.ends_word = np.zeros(model.get_vocab_size(), dtype=bool)
            for token, number in model.get_vocab().items():
                self.ends_word[number] = token.endswith("</w>")
            self.many = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, text: str | None) -> bytes:
        """All ids of ``text``; a null text has none."""
        return next(self.ids_of_each([text]))

    def ids_of_each(self, texts: list[str | None]) -> Iterator[bytes]:
        """All ids of each text, in order.  Words new to a block of texts are learnt together."""
        held, size = [], 0
        for text in texts:
            held.append(self._words(text))
            size += len(text or "")
            if size >= BLOCK_CHARACTERS:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _words(self, text: str | None) -> list[bytes] | bytes:
        """The stretches whose ids make up those of ``text``, or its ids if it must be encoded whole."""
        if not text:
            return b""
        raw = text.encode("utf-8")
        if not self.by_words or any(token in raw for token in self.special):
            return self._plain(text)
        raw = raw.lower()
        if is_normalized("NFC", text) and DOTTED_I not in text and not TOUCHING_MARK.search(text):
            raw = raw.replace(b".", b" . ").replace(b",", b" , ")
        return raw.split()

    def _joined(self, held: list[list[bytes] | bytes]) -> Iterator[bytes]:
        words = set().union(*(some for some in held if isinstance(some, list)))
        new = words.difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = words
            self._learn(new)
        for some in held:
            yield some if isinstance(some, bytes) else b"".join(map(self.known.__getitem__, some))

    def _plain(self, text: str) -> bytes:
        return np.asarray(self.library(text), dtype="<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Add the ids of ``words``.  Those of letters only are one piece each and go to the library together."""
        decoded = {word: word.decode("utf-8") for word in words}
        letters = [word for word, text in decoded.items() if text.isalpha()]
        ids = np.asarray(self.library(b" ".join(letters).decode("utf-8")), dtype="<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(letters):
            data = ids.tobytes()
            self.known.update((word, data[a:b]) for word, a, b in zip(letters, [0, *ends], ends))
            rest = [word for word, text in decoded.items() if not text.isalpha()]
        else:
            rest = list(words)
        for word, ids in zip(rest, self.many([decoded[word] for word in rest])):
            self.known[word] = np.asarray(ids, dtype="<u4").tobytes()
