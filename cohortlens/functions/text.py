"""Text analysis as Spark column expressions.

Everything here is a pure function of its input column and compiles to JVM
expressions, so it runs inside whole-stage code generation on the executors.

* ``tokens``            - array of lower-cased word tokens of a text
* ``porter_stem``       - Porter (1980) stem of one lower-case token
* ``whitespace_words``  - number of whitespace-separated words in a text

The stemmer follows Porter's published algorithm with the two amendments of
his own published implementation ('bli' -> 'ble' in step 2, and the extra
'logi' -> 'log' rule).  It is written as one *linear* chain of
``regexp_replace`` calls, each using the previous result exactly once, so the
plan stays small when the optimizer pushes filters through it (nested
``when`` chains grow exponentially instead).

For tables of tokens, ``stem_column`` applies the same steps as separate
projections, each behind a cheap suffix test, so a typical token runs a
handful of regular expressions instead of the whole chain.

Porter's conditions look at the "measure" of the stem, which depends on
whether a ``y`` is a vowel or a consonant.  The chain first upper-cases every
consonant ``y`` to ``Y``; after that the vowels are exactly ``[aeiouy]`` and
every other character is a consonant, so each condition is a plain regular
expression.  Within a step Porter only tries the longest matching suffix, so
each step first marks that suffix with ``#``, drops the mark when the stem
fails the step's condition, and only then rewrites the marked suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters (Lu, Ll, Lt, Lm, Lo) or decimal
# digits (Nd); every other character separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

# Tokens longer than this many characters are dropped.
MAX_TOKEN_LENGTH = 255

# Words separated by space, tab, line feed, carriage return or form feed.
WHITESPACE_PATTERN = r"[ \t\n\r\f]+"

# Only tokens made of at least three ASCII lower-case letters are stemmed;
# every other token is its own stem.
STEMMABLE_PATTERN = r"^[a-z]{3,}$"

_V = "[aeiouy]"  # vowel, once consonant y is written Y
_C = "[^aeiouy#]"  # consonant (includes Y), never the step marker

# Suffixes of Porter's steps 2, 3 and 4, each with its replacement.
_STEP2 = [
    ("ate", ["ational", "ation", "ator"]),
    ("tion", ["tional"]),
    ("ence", ["enci"]),
    ("ance", ["anci"]),
    ("ize", ["izer", "ization"]),
    ("ble", ["bli", "biliti"]),
    ("al", ["alli", "alism", "aliti"]),
    ("ent", ["entli"]),
    ("e", ["eli"]),
    ("ous", ["ousli", "ousness"]),
    ("ive", ["iveness", "iviti"]),
    ("ful", ["fulness"]),
    ("log", ["logi"]),
]
_STEP3 = [
    ("ic", ["icate", "iciti", "ical"]),
    ("", ["ative", "ful", "ness"]),
    ("al", ["alize"]),
]
# Step 4 removes these suffixes; 'ion' only after 's' or 't'.
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "(?<=[st])ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _alternation(suffixes: list[str]) -> str:
    # Longest first, so the regex picks the longest suffix at each position.
    ordered = sorted(suffixes, key=lambda s: -len(s.replace("(?<=[st])", "")))
    return "(" + "|".join(ordered) + ")"


def _rx(col: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(col, F.lit(pattern), F.lit(replacement))


def _mark_consonant_y(w: Column) -> Column:
    w = _rx(w, r"^y", "Y")  # y at the start is a consonant
    w = _rx(w, r"([aeiou])y", "$1Y")  # y after a vowel is a consonant
    # In a run of y's after a consonant, vowel and consonant alternate.
    return _rx(w, r"yy", "yY")


def _step1a(w: Column) -> Column:
    # Plurals.
    w = _rx(w, r"sses$", "ss")
    w = _rx(w, r"ies$", "i")
    return _rx(w, r"([^s])s$", "$1")


def _step1b(w: Column) -> Column:
    # 'eed' with m > 0 loses its d; other 'eed' words keep it and skip
    # the 'ed'/'ing' rule.
    w = _rx(w, rf"^(.*{_V}{_C}.*)eed$", "$1ee")
    w = _rx(w, rf"^(.*{_V}.*)(?<!e)ed$", "$1#")
    w = _rx(w, rf"^(.*{_V}.*)ing$", "$1#")
    # Repairs after removing 'ed' or 'ing' (marked by '#'); the first
    # repair that applies consumes the mark.
    w = _rx(w, r"at#$", "ate")
    w = _rx(w, r"bl#$", "ble")
    w = _rx(w, r"iz#$", "ize")
    w = _rx(w, r"([^aeiouylsz#])\1#$", "$1")
    # 'yy' ending in a consonant y is a double consonant too.
    w = _rx(w, r"yY#$", "y")
    w = _rx(w, rf"^({_C}+{_V}[^aeiouywxY#])#$", "$1e")
    return _rx(w, r"#$", "")


def _step1c(w: Column) -> Column:
    # Terminal y becomes i when the stem has a vowel.
    return _rx(w, rf"^(.*{_V}.*)[yY]$", "$1i")


def _suffix_step(w: Column, rules, keep_if_stem: str) -> Column:
    suffixes = [s for _, group in rules for s in group]
    w = _rx(w, _alternation(suffixes) + "$", "#$1")
    w = _rx(w, keep_if_stem, "$1")
    for replacement, group in rules:
        w = _rx(w, "#" + _alternation(group) + "$", replacement)
    return w


def _step4(w: Column) -> Column:
    w = _rx(w, _alternation(_STEP4) + "$", "#$1")
    # Keep the suffix when the stem has m <= 1.
    w = _rx(w, rf"^({_C}*{_V}*{_C}*{_V}*)#", "$1")
    return _rx(w, r"#.*$", "")


def _step5(w: Column) -> Column:
    # 5a: drop a final e when m > 1, or when m = 1 and the stem does not
    # end consonant-vowel-consonant (last consonant not w, x or Y).
    w = _rx(w, rf"^(.*{_V}{_C}.*{_V}{_C}.*)e$", "$1#")
    w = _rx(
        w,
        rf"^({_C}*{_V}+{_C}+{_V}*)(?<!{_C}{_V}[^aeiouywxY#])e$",
        "$1#",
    )
    w = _rx(w, r"#$", "")
    # 5b: -ll becomes -l when m > 1.
    return _rx(w, rf"^(?=.*{_V}{_C}.*{_V}{_C})(.*l)l$", "$1")


# Porter's steps as (gate, rewrite) pairs.  A rewrite runs only when its gate
# (a cheap suffix test) matches; most tokens pass most gates untouched.
_STAGES = [
    ("y", _mark_consonant_y),
    ("s$", _step1a),
    ("(ed|ing)$", _step1b),
    ("[yY]$", _step1c),
    (_alternation([s for _, g in _STEP2 for s in g]) + "$",
     lambda w: _suffix_step(w, _STEP2, rf"^({_C}*{_V}*)#")),
    (_alternation([s for _, g in _STEP3 for s in g]) + "$",
     lambda w: _suffix_step(w, _STEP3, rf"^({_C}*{_V}*)#")),
    (_alternation(_STEP4) + "$", _step4),
    ("[el]$", _step5),
]


def porter_stem(token: Column) -> Column:
    """Porter stem of a lower-cased token as one column expression; tokens
    that are not at least three ASCII letters are returned unchanged.

    Every step is applied unconditionally here; ``stem_column`` is the
    faster, gated form for tables of tokens.
    """
    w = token
    for _, rewrite in _STAGES:
        w = rewrite(w)
    stem = F.translate(w, "Y", "y")
    return F.when(token.rlike(STEMMABLE_PATTERN), stem).otherwise(token)


def stem_column(df, token: str = "token", out: str = "stem"):
    """Add ``out`` = Porter stem of ``token`` (same result as ``porter_stem``).

    Each step is a separate projection guarded by its gate, ``when(gate,
    rewrite(w)).otherwise(w)``.  The step's input is referenced more than
    once, so the optimizer keeps the projections apart instead of inlining
    them, and the plan grows linearly with the number of steps.  Tokens that
    cannot be stemmed skip every step (their working value is NULL).

    The stem is finally produced by a generator over a one-element array.
    Filters and semi joins on a generator's output cannot be pushed below
    it, so a predicate on the stem cannot move under the aggregation that
    made the tokens distinct: the chain runs once per distinct token there,
    never once per occurrence.
    """
    work = "_stem_work"
    tok = F.col(token)
    df = df.withColumn(work, F.when(tok.rlike(STEMMABLE_PATTERN), tok))
    for gate, rewrite in _STAGES:
        w = F.col(work)
        df = df.withColumn(work, F.when(w.rlike(gate), rewrite(w)).otherwise(w))
    stem = F.coalesce(F.translate(F.col(work), "Y", "y"), tok)
    return df.select(*[c for c in df.columns if c != work], F.explode(F.array(stem)).alias(out))


def token_runs(text: Column) -> Column:
    """Runs of letters and digits of a text as written; lower-cased and not too long they are its tokens."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order; NULL text gives NULL."""
    lowered = F.transform(token_runs(text), lambda t: F.lower(t))
    return F.filter(lowered, lambda t: F.length(t) <= MAX_TOKEN_LENGTH)


def whitespace_words(text: Column) -> Column:
    """Number of whitespace-separated words; NULL or empty text gives 0."""
    words = F.array_remove(F.split(text, WHITESPACE_PATTERN), "")
    return F.coalesce(F.array_size(words), F.lit(0)).cast("long")
