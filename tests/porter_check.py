"""A plain-Python Porter stemmer used only to check the Spark expression.

It follows the 1980 paper step by step on a character buffer, with the two
later amendments ('bli' -> 'ble' in step 2 and the extra 'logi' -> 'log'
rule), and leaves words of one or two letters alone.  It shares no code or
regular expressions with ``cohortlens.functions.text``.
"""

from __future__ import annotations

import re


class _Word:
    def __init__(self, word: str):
        self.b = list(word)
        self.k = len(word) - 1  # last index of the current word
        self.j = 0

    def cons(self, i: int) -> bool:
        ch = self.b[i]
        if ch in "aeiou":
            return False
        if ch == "y":
            return True if i == 0 else not self.cons(i - 1)
        return True

    def m(self) -> int:
        """Number of VC sequences in b[0..j]."""
        n, i = 0, 0
        j = self.j
        while True:
            if i > j:
                return n
            if not self.cons(i):
                break
            i += 1
        i += 1
        while True:
            while True:
                if i > j:
                    return n
                if self.cons(i):
                    break
                i += 1
            i += 1
            n += 1
            while True:
                if i > j:
                    return n
                if not self.cons(i):
                    break
                i += 1
            i += 1

    def vowel_in_stem(self) -> bool:
        return any(not self.cons(i) for i in range(0, self.j + 1))

    def doublec(self, j: int) -> bool:
        return j >= 1 and self.b[j] == self.b[j - 1] and self.cons(j)

    def cvc(self, i: int) -> bool:
        if i < 2 or not self.cons(i) or self.cons(i - 1) or not self.cons(i - 2):
            return False
        return self.b[i] not in "wxy"

    def ends(self, s: str) -> bool:
        n = len(s)
        if n > self.k + 1:
            return False
        if "".join(self.b[self.k - n + 1 : self.k + 1]) != s:
            return False
        self.j = self.k - n
        return True

    def setto(self, s: str) -> None:
        self.b[self.j + 1 :] = list(s)
        self.k = self.j + len(s)

    def r(self, s: str) -> None:
        if self.m() > 0:
            self.setto(s)

    def text(self) -> str:
        return "".join(self.b[: self.k + 1])


def _step1ab(w: _Word) -> None:
    if w.b[w.k] == "s":
        if w.ends("sses"):
            w.k -= 2
        elif w.ends("ies"):
            w.setto("i")
        elif w.b[w.k - 1] != "s":
            w.k -= 1
    w.b = w.b[: w.k + 1]
    if w.ends("eed"):
        if w.m() > 0:
            w.k -= 1
    elif (w.ends("ed") or w.ends("ing")) and w.vowel_in_stem():
        w.k = w.j
        w.b = w.b[: w.k + 1]
        if w.ends("at"):
            w.setto("ate")
        elif w.ends("bl"):
            w.setto("ble")
        elif w.ends("iz"):
            w.setto("ize")
        elif w.doublec(w.k):
            w.k -= 1
            if w.b[w.k] in "lsz":
                w.k += 1
        else:
            w.j = w.k
            if w.m() == 1 and w.cvc(w.k):
                w.setto("e")
    w.b = w.b[: w.k + 1]


def _step1c(w: _Word) -> None:
    if w.ends("y") and w.vowel_in_stem():
        w.b[w.k] = "i"


_STEP2_RULES = {
    "a": [("ational", "ate"), ("tional", "tion")],
    "c": [("enci", "ence"), ("anci", "ance")],
    "e": [("izer", "ize")],
    "l": [("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous")],
    "o": [("ization", "ize"), ("ation", "ate"), ("ator", "ate")],
    "s": [("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous")],
    "t": [("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")],
    "g": [("logi", "log")],
}

_STEP3_RULES = {
    "e": [("icate", "ic"), ("ative", ""), ("alize", "al")],
    "i": [("iciti", "ic")],
    "l": [("ical", "ic"), ("ful", "")],
    "s": [("ness", "")],
}


def _table_step(w: _Word, rules: dict, at: int) -> None:
    if w.k + at < 0:
        return
    for suffix, repl in rules.get(w.b[w.k + at], []):
        if w.ends(suffix):
            w.r(repl)
            break
    w.b = w.b[: w.k + 1]


_STEP4_SUFFIXES = {
    "a": ["al"], "c": ["ance", "ence"], "e": ["er"], "i": ["ic"], "l": ["able", "ible"],
    "n": ["ant", "ement", "ment", "ent"], "o": ["ion", "ou"], "s": ["ism"],
    "t": ["ate", "iti"], "u": ["ous"], "v": ["ive"], "z": ["ize"],
}


def _step4(w: _Word) -> None:
    if w.k < 1:
        return
    found = False
    for suffix in _STEP4_SUFFIXES.get(w.b[w.k - 1], []):
        if w.ends(suffix):
            if suffix == "ion" and not (w.j >= 0 and w.b[w.j] in "st"):
                continue
            found = True
            break
    if found and w.m() > 1:
        w.k = w.j
    w.b = w.b[: w.k + 1]


def _step5(w: _Word) -> None:
    w.j = w.k
    if w.b[w.k] == "e":
        a = w.m()
        if a > 1 or (a == 1 and not w.cvc(w.k - 1)):
            w.k -= 1
    if w.b[w.k] == "l" and w.doublec(w.k) and w.m() > 1:
        w.k -= 1
    w.b = w.b[: w.k + 1]


def stem(token: str) -> str:
    """Stem of a lower-case token; tokens that are not 3+ ASCII letters are
    returned unchanged."""
    if not re.fullmatch(r"[a-z]{3,}", token):
        return token
    w = _Word(token)
    _step1ab(w)
    if w.k > 0:
        _step1c(w)
        _table_step(w, _STEP2_RULES, -1)
        _table_step(w, _STEP3_RULES, 0)
        _step4(w)
        _step5(w)
    return w.text()
