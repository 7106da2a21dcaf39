"""License notices in texts, found even where they were altered a little.

A notice of n characters with at most k edits, cut in k + 1 pieces, has a piece
that was left as it is. One pass of an automaton over the text finds all pieces
of all notices; only around those does a regular expression with bounded errors
look for the whole notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening words of short notices, by label.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "licensed under a creative commons attribution": "cc-by",
    "all rights reserved no part of this publication may be reproduced": "proprietary",
}
#: One edit for so many characters of a notice.
CHARACTERS_PER_EDIT = 12
#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a blank.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "array<struct<label string, errors int, first_word int, last_word int, start int, end int>>"


class Match(NamedTuple):
    """A license named by words first_word to last_word."""

    label: str
    errors: int
    first_word: int
    last_word: int


class NoticeSearch:
    """Searches word sequences, joined by single blanks, for a set of notices."""

    def __init__(self, notices: dict[str, str], characters_per_edit: int):
        self.notices, self.seeds = [], ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, label) in enumerate(notices.items()):
            edits = len(notice) // characters_per_edit
            self.notices.append((notice, label, edits, regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}")))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(notice[start:end], []).append((k, start))
        for piece, places in pieces.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def matches(self, flat: str) -> list[Match]:
        """The best reading of every place; of overlapping ones, that with the smaller share of edits."""
        windows: dict[int, list[list[int]]] = {}
        for last, (length, places) in self.seeds.iter(flat):
            for k, offset in places:
                notice, _, edits, _ = self.notices[k]
                low = last + 1 - length - offset - edits
                high, known = low + len(notice) + 2 * edits, windows.setdefault(k, [])
                if known and low <= known[-1][1]:
                    known[-1] = [min(low, known[-1][0]), max(high, known[-1][1])]
                else:
                    known.append([low, high])
        found = []
        for k, spans in windows.items():
            notice, label, _, pattern = self.notices[k]
            for low, high in spans:
                for m in pattern.finditer(flat, max(0, low), high):
                    errors = sum(m.fuzzy_counts)
                    found.append((errors / len(notice), -len(notice), m.start(), m.end(), label, errors))
        best: list[tuple] = []
        for share, size, start, end, label, errors in sorted(found):
            if all(end <= b[2] or start >= b[3] for b in best):
                best.append((share, size, start, end, label, errors))
        at = lambda place: flat.count(" ", 0, place)
        return [Match(x[4], x[5], at(x[2] + (flat[x[2]] == " ")), at(x[3] - (flat[x[3] - 1] == " "))) for x in sorted(best, key=lambda b: b[2])]


@lru_cache(maxsize=4)
def _search(notices: tuple[tuple[str, str], ...], characters_per_edit: int) -> NoticeSearch:
    return NoticeSearch(dict(notices), characters_per_edit)


def phrase_places(flat: bytes, phrase: str) -> list[int]:
    """Numbers of the words at which ``phrase`` starts in `` word word ``; places may overlap."""
    wanted, places, at = b" " + phrase.encode() + b" ", [], -1
    while (at := flat.find(wanted, at + 1)) >= 0:
        places.append(flat.count(b" ", 0, at))
    return places


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    characters_per_edit: int = CHARACTERS_PER_EDIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """What every whole text says about its license.

    Returns id, n_words, phrases and notices. Words are runs of ASCII letters and
    digits and of all other characters beyond ASCII, with A-Z lower-cased. Both
    lists hold label, errors (edits), first and last word, and the span in the
    text (start, end in characters). Null and empty texts have no words.
    """
    known = tuple(notices.items())

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search(known, characters_per_edit)
        for batch in batches:
            counts, exact, fuzzy = [], [], []
            for text in batch.column(1).to_pylist():
                words = (text or "").encode().translate(TO_WORDS).split()
                flat = b" ".join(words)
                padded = b" " + flat + b" "
                named = [Match(label, 0, w, w + phrase.count(" ")) for phrase, label in phrases.items() for w in phrase_places(padded, phrase)]
                near = search.matches(flat.decode())
                spans = [m.span() for m in WORD.finditer(text)] if named or near else []
                counts.append(len(words))
                for column, some in ((exact, named), (fuzzy, near)):
                    column.append([{**m._asdict(), "start": spans[m.first_word][0], "end": spans[m.last_word][1]} for m in some])
            kind = pa.list_(pa.struct([("label", pa.string()), *((n, pa.int32()) for n in ("errors", "first_word", "last_word", "start", "end"))]))
            lists = [pa.array([[{n: m[n] for n in kind.value_type.names} for m in row] for row in c], kind) for c in (exact, fuzzy)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *lists], ["id", "n_words", "phrases", "notices"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(scanned, f"id {kind}, n_words long, phrases {FOUND}, notices {FOUND}")
