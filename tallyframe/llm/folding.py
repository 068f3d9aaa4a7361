"""Normalization of obfuscated spellings, such as leetspeak ("1d10t") or Cyrillic homoglyphs."""

from __future__ import annotations

import re
import unicodedata

# Maps each Latin letter to its homoglyphs (Cyrillic, Greek and others) and leetspeak digits.
# "1" can stand for "i" or "l", so both letters normalize to "i".
HOMOGLYPHS = {
    "a": "АаΑαɑ4",
    "b": "ВвЬьΒβ8",
    "c": "Ссϲ",
    "d": "ԁđ",
    "e": "ЕеЄєΕε3",
    "g": "ɡ9",
    "h": "НнһΗ",
    "i": "ІіӀӏΙιılLłŁ1",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "пΝη",
    "o": "ОоΟοσøØ0",
    "p": "РрΡρ",
    "q": "ԛ",
    "r": "г",
    "s": "Ѕѕ5",
    "t": "ТтΤτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}

# Symbols count as letters only before a word character. After a word they are punctuation.
_LEET_SYMBOL_PATTERN = re.compile(r"[@$!](?:(?<=[@$])[@$]?|(?<=\w!))(?=\w)")
_LEET_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
_NUMBER_PATTERN = re.compile(r"[0-9](?<!\w[0-9])[0-9]*+(?!\w)")


class TextNormalizer(dict):
    """Text normalizer that acts as a translation table, caching the result for each code point."""

    def __missing__(self, code_point: int) -> str:
        normalized = ""
        for char in unicodedata.normalize("NFKD", chr(code_point)):
            if char.isalnum():
                normalized += _HOMOGLYPH_TO_LETTER.get(char) or "".join(
                    _HOMOGLYPH_TO_LETTER.get(c, c) for c in char.casefold()
                )
            elif unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf"):
                normalized += " "
        self[code_point] = normalized
        return normalized

    def words(self, text: str | None) -> list[str]:
        """Tokenize text into lowercase words without accents, invisible characters or homoglyphs.

        Standalone numbers are not leetspeak: each becomes the token "2", which no letter maps to.
        """
        decoded = _LEET_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_LEET_SYMBOL_TO_LETTER), text or ""
        )
        return _NUMBER_PATTERN.sub("2", decoded).translate(self).split()
