"""Column expressions for word tokens.

All of these are built-in Spark expressions (regular expressions, ``translate``,
``lower``), so they run inside whole-stage code generation with no Python in
the data path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the tokenizer deletes from every piece of text: the ASCII
# punctuation ! " # $ % & ' ( ) * + , - . /, the digits, : ; = ? ^ _ ` | ~
# and the whitespace controls TAB, LF, VT, FF, CR. The marks < > @ [ \ ] { }
# survive, so '@name' stays one token.
DROP_PATTERN = r"[!-/0-9:;=?^_`|~\t\n\x0B\f\r]"

# Emoji code points removed before dictionary matching: the pictograph
# blocks U+1F000-1FAFF, miscellaneous symbols and dingbats U+2600-27BF,
# arrows and symbols U+2B00-2BFF, technical symbols U+2300-23FF, the
# emoji variation selector U+FE0F, the zero-width joiner U+200D, the
# keycap mark U+20E3 and the tag characters U+E0020-E007F.
EMOJI_PATTERN = (
    r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{2300}-\x{23FF}"
    r"\x{FE0F}\x{200D}\x{20E3}\x{E0020}-\x{E007F}]"
)

# Combining diacritical marks, deleted after precomposed letters are folded.
COMBINING_MARKS_PATTERN = r"[\x{0300}-\x{036F}]"

# Leading and trailing characters up to U+0020 (spaces and controls), the
# set that Java's String.trim removes.
EDGE_CONTROLS_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# A token made only of printable ASCII, U+0020 to U+007E.
PRINTABLE_ASCII_PATTERN = r"\A[ -~]+\z"

# A word that no step of normalization changes but lower-casing: ASCII without spaces and controls.
PLAIN_PATTERN = r"\A[!-~]+\z"

# Letter ranges whose precomposed characters are folded: Latin-1 Supplement
# and Latin Extended-A/B (U+00C0-024F) and Latin Extended Additional
# (U+1E00-1EFF).
_FOLD_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))

# Letters with a stroke, which have no canonical decomposition but are
# folded all the same.
_EXTRA_FOLDS = {"ł": "l", "Ł": "L"}


def _accent_fold_map() -> tuple[str, str]:
    """Build the source and target strings for ``translate``.

    A character is folded when its canonical decomposition (NFD) is a single
    ASCII letter followed only by combining marks. The table is derived from
    Unicode data at import time rather than written out by hand.
    """
    src: list[str] = []
    dst: list[str] = []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            nfd = unicodedata.normalize("NFD", ch)
            if len(nfd) < 2 or nfd == ch:
                continue
            base, marks = nfd[0], nfd[1:]
            if not ("a" <= base <= "z" or "A" <= base <= "Z"):
                continue
            if all(unicodedata.combining(m) for m in marks):
                src.append(ch)
                dst.append(base)
    for ch, base in _EXTRA_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


ACCENT_SOURCE, ACCENT_TARGET = _accent_fold_map()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Lower-case ``text`` and delete the tokenizer's dropped characters.

    Lower-casing is Spark's ``lower``, which applies full Unicode case
    mapping ('İ' becomes 'i' followed by U+0307).
    """
    return F.regexp_replace(F.lower(_col(text)), DROP_PATTERN, "")


def split_tokens(text: Column | str, separator: str = " ") -> Column:
    """Array of raw tokens of ``text``: cleaned, then split on ``separator``.

    Only the separator splits; other whitespace has already been deleted, so
    words on either side of a line break are glued together. Empty pieces
    remain in the array and are dropped by the caller after ``explode``.
    """
    return F.split(clean_text(text), separator)


def strip_emoji(word: Column | str) -> Column:
    """Delete emoji code points (see ``EMOJI_PATTERN``)."""
    return F.regexp_replace(_col(word), EMOJI_PATTERN, "")


def trim_controls(word: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.regexp_replace(_col(word), EDGE_CONTROLS_PATTERN, "")


def fold_accents(word: Column | str) -> Column:
    """Fold precomposed Latin letters to their ASCII base and drop marks."""
    folded = F.translate(_col(word), ACCENT_SOURCE, ACCENT_TARGET)
    return F.regexp_replace(folded, COMBINING_MARKS_PATTERN, "")


def is_printable_ascii(word: Column | str) -> Column:
    """True when ``word`` is non-empty and only printable ASCII."""
    return _col(word).rlike(PRINTABLE_ASCII_PATTERN)


def normalize_word(word: Column | str) -> Column:
    """Emoji removed, edges trimmed, lower-cased and accents folded.

    The caller keeps the result only where ``is_printable_ascii`` holds.
    """
    # Most words are plain, and one look at them is cheaper than all the steps.
    plain = _col(word).rlike(PLAIN_PATTERN)
    return F.when(plain, F.lower(_col(word))).otherwise(fold_accents(F.lower(trim_controls(strip_emoji(word)))))
