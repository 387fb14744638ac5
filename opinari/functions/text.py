"""Text cleaning expressions.

Cleaning keeps only ASCII letters, digits, ``_`` and the six white-space characters
of a regular-expression ``\\s`` (space, tab, newline, vertical tab, form feed,
carriage return). Everything else - punctuation, emoji, accented letters, the
no-break space - is deleted without leaving a space, so ``99.9%`` becomes ``999``
and ``año`` becomes ``ao``. Use :func:`fold_accents` first to keep accented
letters as their base letters.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that cleaning deletes. The kept ones are listed one by one, since Java looks
# such a class up in a table but tries the ranges of another one after the other.
_NOT_KEPT = f"[^{string.ascii_letters}{string.digits}_ \\t\\n\\x0B\\f\\r]+"
# White space that is not one plain space already, so that most texts are only read.
_WHITE_RUN = r"[\t\n\x0B\f\r][ \t\n\x0B\f\r]*| [ \t\n\x0B\f\r]+"
# Unicode white space (the six control spaces, next-line, every space separator such as
# the no-break space, line and paragraph separators), for stripping submitted texts at both ends.
_EDGE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
_UNICODE_EDGE_SPACE = f"^{_EDGE_SPACE_CLASS}+|{_EDGE_SPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, collapse: bool = True) -> Column:
    """Lower-case, delete every character that is not kept, collapse white-space runs.

    Lower-casing comes first and is Unicode-aware, so e.g. the Kelvin sign becomes
    ``k``. White space is not trimmed: ``" hi "`` stays ``" hi "``. Null stays null.
    With ``collapse=False`` runs of white space are kept as they are.
    """
    out = F.regexp_replace(F.lower(_col(c)), _NOT_KEPT, "")
    if collapse:
        out = F.regexp_replace(out, _WHITE_RUN, " ")
    return out


def clean_text_adhoc(c: Column | str) -> Column:
    """Cleaning of the ad-hoc scoring path: delete what is not kept, then lower-case.

    White space is neither collapsed nor trimmed (``good - bad`` gives ``good  bad``).
    """
    return F.lower(F.regexp_replace(_col(c), _NOT_KEPT, ""))


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and their base letters, derived by a rule.

    A character is folded when its canonical decomposition is one ASCII letter
    followed only by combining marks (acute, grave, circumflex, tilde, diaeresis,
    cedilla, ring, caron, ...). The Latin-1 Supplement and Latin Extended-A/B
    blocks, and Latin Extended Additional, hold every such letter used by Spanish
    and the other languages written in Latin script.
    """
    src, dst = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[:1], parts[1:]
        if (len(parts) > 1 and base.isascii() and base.isalpha()
                and all(unicodedata.combining(m) for m in marks)):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED_LETTERS, BASE_LETTERS = _accent_table()


def fold_accents(c: Column | str) -> Column:
    """Replace each accented Latin letter by its base letter (``á``->``a``, ``Ñ``->``N``)."""
    return F.translate(_col(c), ACCENTED_LETTERS, BASE_LETTERS)


def clean_text_folded(c: Column | str) -> Column:
    """Fold accents, then clean as :func:`clean_text` (``¡Qué año!`` -> ``que ano``)."""
    return clean_text(fold_accents(c))


def strip_text(c: Column | str) -> Column:
    """Strip Unicode white space (the no-break space included) from both ends."""
    return F.regexp_replace(_col(c), _UNICODE_EDGE_SPACE, "")


def split_words(c: Column | str) -> Column:
    """Split cleaned text at every single space, keeping empty pieces.

    A leading, trailing or doubled space therefore yields the empty word.
    """
    return F.split(_col(c), " ", -1)
