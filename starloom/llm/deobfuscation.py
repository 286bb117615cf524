"""Restoring words that were disguised to pass filters.

A disguised word is taken as the output of a noisy channel: someone meant a
plain word and replaced letters with look-alikes (``1d10t``), wrote them more
than once (``stuupid``) or set something between them (``l.o.s.e.r``,
``l 0 s e r``, ``st upid``). The lattice holds, for each character, what it may
stand for; a space may stand for nothing or for the end of a word. The Viterbi
algorithm finds the path with the best sum of channel costs and of a character
trigram model, which is counted over the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import text_values

#: Letters that a character may stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
BETWEEN = ".-_*~"
#: Natural logarithms of the channel's probabilities.
_REPLACED, _AS_WRITTEN, _STRETCHED, _DOUBLED, _SPLIT = -1.0, -6.0, -1.0, -5.0, -1.0

#: Symbols of the trigram model: a to z, any other letter, and the space
#: between words, which all other characters count as.
_OTHER, _SPACE, _SYMBOLS = 26, 27, 28
_SYMBOL_OF_BYTE = np.array([_OTHER if b >= 128 else ord(chr(b).lower()) - 97 if chr(b).isalpha() else _SPACE for b in range(256)], np.int64)
_CHUNK = 1 << 20

_MARKS = re.escape("".join(LOOKS_LIKE))
_LETTER = re.compile(r"[^\W\d_]")
_LOOK_ALIKE = re.compile(f"[{_MARKS}]")
_INSIDE = re.compile(f"[{_MARKS}{re.escape(BETWEEN)}]")
_REPEATED = re.compile(r"([a-z])\1|([^\W\d_])\2\2")
_SPACED = re.compile(rf"(?<!\S)(?:[a-z{_MARKS}] ){{2,}}[a-z{_MARKS}](?!\S)")
_RUN = re.compile(r"(.)\1*", re.DOTALL)


def _disguised(word: str) -> bool:
    """Whether a word has letters together with characters that may stand for
    letters or for nothing, or a letter more than once in a row."""
    letter, other = _LETTER.search(word), _LOOK_ALIKE.search(word)
    return bool(
        letter and _INSIDE.search(word, letter.end()) or other and _LETTER.search(word, other.end()) or _REPEATED.search(word)
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros(_SYMBOLS**3, np.int64)
        for text in text_values(batch["text"]):
            for start in range(0, len(text or b""), _CHUNK):
                # Each chunk brings the two bytes before it.
                part = _SYMBOL_OF_BYTE[np.frombuffer(text[max(0, start - 2) : start + _CHUNK], np.uint8)]
                if len(part) > 2:
                    counts += np.bincount((part[:-2] * _SYMBOLS + part[1:-1]) * _SYMBOLS + part[2:], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["trigram", "n"])


def trigram_model(documents: DataFrame) -> np.ndarray:
    """Logarithms of P(third symbol | first two), from all texts. The table has
    one entry for each of 28 x 28 x 28 trigrams, whatever the corpus."""
    texts = documents.select(F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(_counted, "trigram int, n bigint").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(_SYMBOLS**3, 0.1)
    counts[rows["trigram"].to_numpy(np.int64)] += rows["n"].to_numpy(float)
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Decoder:
    """Restores the words of a text; remembers the words that it has seen."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.options: dict[str, list[tuple[str, list[int], float]]] = {}

    def restore(self, word: str) -> str:
        """The most likely plain form of a word in lower case."""
        return self._decoded(word) if _disguised(word) else word

    def respaced(self, text: str) -> str:
        """The text with its runs of single characters decoded, each run as one
        lattice; three characters or more with a space between each."""
        return _SPACED.sub(lambda run: self._decoded(run[0]) if len(_LETTER.findall(run[0])) > 1 else run[0], text)

    def joined(self, first: str, second: str) -> str:
        """Two neighbouring words, as one if they are likelier one."""
        return self._decoded(f"{first} {second}")

    def _decoded(self, written: str) -> str:
        # Paths by their last two symbols: (score, letters, the path before).
        # Letters are gathered at the end, so time is linear in the length.
        paths = {(_SPACE, _SPACE): (0.0, "", None)}
        for match in _RUN.finditer(written):
            options = self.options.get(match[0]) or self._options(match[0])
            found: dict[tuple[int, int], tuple] = {}
            for (first, second), path in paths.items():
                for letters, symbols, cost in options:
                    a, b, total = first, second, path[0] + cost
                    for symbol in symbols:
                        total += self.model[a][b][symbol]
                        a, b = b, symbol
                    if (a, b) not in found or total > found[a, b][0]:
                        found[a, b] = (total, letters, path)
            paths = found
        path = max(((path[0] + self.model[a][b][_SPACE], path) for (a, b), path in paths.items()), key=lambda end: end[0])[1]
        pieces = []
        while path:
            pieces.append(path[1])
            path = path[2]
        return "".join(reversed(pieces))

    def _options(self, run: str) -> list[tuple[str, list[int], float]]:
        """What a run of one character may stand for, with the channel's cost."""
        character, count = run[0], len(run)
        if character == " ":
            options = [(" ", 0.0), ("", _SPLIT)]
        elif character.isalpha() and count < 3:
            options = [(run, 0.0)]
            if count == 2 and "a" <= character <= "z":
                options.append((character, _DOUBLED))
        elif character.isalpha():
            options = [(character, _STRETCHED), (character * 2, _STRETCHED)]
        else:
            options = [(character * min(count, 2), _AS_WRITTEN)]
            options += [(letter * k, _REPLACED) for letter in LOOKS_LIKE.get(character, "") for k in range(1, min(count, 2) + 1)]
            if character in BETWEEN:
                options.append(("", _REPLACED))
        found = [(letters, [_symbol(letter) for letter in letters], cost) for letters, cost in options]
        if count < 3 and character < "\x80":
            self.options[run] = found
        return found


def _symbol(letter: str) -> int:
    if "a" <= letter <= "z":
        return ord(letter) - 97
    return _OTHER if letter.isalpha() else _SPACE
