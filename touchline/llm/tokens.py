"""Token ids of whole texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Characters that the usual normalisation (NFC, white space, lower case) treats one by one.
PLAIN = re.compile(r"[\t-\r\x20-\x7e\xa0-\xff]*")
#: Words, and pieces of other kinds, whose ids a worker keeps: the first it meets, about 200 MB.
KEPT_WORDS = 600_000


class _WordIds(dict):
    """Ids of each word as bytes, filled as words are first met. A word is what the tokenizer encodes as one."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        spelled = word if word.isascii() else self.as_bytes.pre_tokenize_str(word)[0][0]
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids


class _PieceIds(dict):
    """Ids of each piece between white space, such as a word with the comma behind it."""

    def __init__(self, pattern: regex.Pattern, words: _WordIds):
        super().__init__()
        self.pattern, self.words = pattern, words

    def __missing__(self, piece: str) -> bytes:
        ids = self.words[piece] if piece.isalpha() else b"".join(map(self.words.__getitem__, self.pattern.findall(piece)))
        if len(self) < KEPT_WORDS:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    Corpora repeat their words. Where the file says that words are encoded
    one by one (its splitter drops all that lies between them), each word is
    encoded once and remembered; other files and unusual characters take the
    library's plain path. Both give the same ids.
    """

    def __init__(self, path: str, end_id: int | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        self.end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        pattern = _word_pattern(json.loads(self.tokenizer.to_str()))
        self.pieces = pattern and _PieceIds(pattern, _WordIds(self.tokenizer))

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (none for null) and the end id."""
        text = text or ""
        if self.pieces is None or not PLAIN.fullmatch(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + self.end
        return b"".join(map(self.pieces.__getitem__, text.lower().split())) + self.end


def _word_pattern(config: dict) -> regex.Pattern | None:
    """The pattern of the words that ``config`` encodes one by one, if these are runs of letters and the like."""
    normal = [n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])]
    split = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    alone = [s["type"] for s in split] == ["Split", "ByteLevel"] and split[0]["behavior"] == "Removed" and split[0]["invert"]
    if config["model"]["type"] != "BPE" or normal != ["NFC", "Replace", "Lowercase"] or not alone:
        return None
    pattern = split[0]["pattern"]["Regex"]
    whole = "[\\p{L}]+" in pattern and not re.search(r" |(?<!\[\^)\\s", pattern)
    return regex.compile(pattern) if whole else None


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int | None = None) -> TextEncoder:
    """One encoder a worker, so that its words serve all of the worker's tasks."""
    return TextEncoder(path, end_id)


def encode_column(texts: pa.Array, path: str, end_id: int | None) -> pa.Array:
    """The ids of each text as bytes."""
    encode = encoder(path, end_id).encode
    return pa.array((encode(t) for t in texts.to_pylist()), pa.binary())
