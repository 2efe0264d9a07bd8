"""Token ids of whole texts, each distinct word being tokenised once per worker."""

import re
import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4

# Separators that str.split() splits at but the tokenizers' white space lacks.
_OTHER_SPACE = re.compile("[\x1c-\x1f]")


def _byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Cache(dict):
    """Encoded strings by string, made by ``make`` when missing.

    When full, the entries become the older generation; those used again move
    back, the others go with the next change of generation.
    """

    def __init__(self, make, most: int):
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.make(key) if value is None else value
        return value


class WordTokenizer:
    """Same ids as ``tokenizers`` gives without special tokens, for BPE models that split at white space.

    Ids come as little-endian 32-bit integers.  Words are looked up in a cache
    of bounded size, and only unknown ones go through the model.
    """

    def __init__(self, definition: str, cached_words: int = 400_000):
        self.tokenizer = Tokenizer.from_str(definition)
        pattern = re.search(r'"type":"Split","pattern":\{"Regex":"((?:[^"\\]|\\.)*)"', definition)[1]
        self.split = regex.compile(pattern.replace("\\\\", "\\"))
        specials = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(specials) or "(?!)")
        self.alphabet = _byte_alphabet()
        self.words = _Cache(self._word, cached_words)
        self.pieces = _Cache(self._piece, cached_words)

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(definition: str) -> "WordTokenizer":
        """One tokenizer per Python worker, so that its cache serves one task after another."""
        return WordTokenizer(definition)

    @staticmethod
    def read(spark: SparkSession, path: str) -> str:
        """The tokenizer definition at ``path``, local to the driver or on any storage Spark reads."""
        if "://" in path:
            return spark.read.text(path, wholetext=True).first()[0]
        with open(path, encoding="utf-8") as file:
            return file.read()

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return b"".join(i.to_bytes(ID_BYTES, "little") for i in ids)

    def _piece(self, piece: str) -> bytes:
        written = piece.encode().decode("latin-1").translate(self.alphabet)
        return self._pack([t.id for t in self.tokenizer.model.tokenize(written)])

    def _word(self, word: str) -> bytes:
        if self.special.search(word):
            return self._whole(word)
        # str.lower() treats a final capital sigma by its place in the word
        plain = word.isascii() or (unicodedata.is_normalized("NFC", word) and "\u03a3" not in word)
        normal = word.lower() if plain else self.tokenizer.normalizer.normalize_str(word)
        return b"".join(map(self.pieces.__getitem__, self.split.findall(normal)))

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        if _OTHER_SPACE.search(text):
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.split()))
