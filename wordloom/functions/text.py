"""Column expressions for cutting text into pieces and tokens.

The tokenizer rule: lower-case a line (unless case is kept), cut it at every
CR or LF, and within each sub-line cut at every boundary between a maximal run
of word characters (Unicode letters, decimal digits, nonspacing marks,
underscore) and the text around it. ASCII blanks that touch a run are
dropped. Each run and each stretch between runs is a piece; a piece is a
token when it is non-empty and made only of characters in the ASCII range
``A``..``z`` (letters plus ``[ \\ ] ^ _```). So ``Don't`` gives ``don`` and
``t``, ``abc123`` and ``café`` give nothing, and ``a [b] c`` gives
``a [ b ] c``.

Everything here is a built-in Spark expression, so the tokenizer runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: Unicode letters, decimal digits, nonspacing marks, underscore.
WORD_CHAR = r"[\p{L}\p{Nd}\p{Mn}_]"
# ASCII whitespace other than the line breaks CR and LF.
INLINE_BLANK = r"[ \t\x0B\f]"
# Line breaks that cut a line into sub-lines.
LINE_BREAK = r"[\r\n]"

# A run with the blanks around it becomes LF + run + LF; splitting on CR/LF
# then yields runs, stretches between runs, and the sub-line cuts in one pass.
# Blanks before a run match from the first of them only and are not given back,
# so a long stretch of blanks is read once, not once from each blank.
_RUN_WITH_BLANKS = (
    "(?:(?<!" + INLINE_BLANK + ")" + INLINE_BLANK + "++)?(" + WORD_CHAR + "++)" + INLINE_BLANK + "*+"
)

# Which pieces count as tokens, by tokenizer mode.
TOKEN_PATTERNS = {
    # ASCII A..z: letters and [ \ ] ^ _ ` (the historical character range).
    "range": r"\A[A-z]+\z",
    # ASCII letters only.
    "letters": r"\A[A-Za-z]+\z",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(text: Column | str, case_sensitive: bool = False) -> Column:
    """Lower-case (Unicode) unless case is kept."""
    return _col(text) if case_sensitive else F.lower(_col(text))


def pieces(text: Column | str, case_sensitive: bool = False) -> Column:
    """Array of the pieces of a line, empty strings included; null for null."""
    marked = F.regexp_replace(fold(text, case_sensitive), _RUN_WITH_BLANKS, "\n$1\n")
    return F.split(marked, LINE_BREAK)


def is_token(piece: Column | str, mode: str = "range") -> Column:
    """True when a piece is a token under the given mode."""
    try:
        pattern = TOKEN_PATTERNS[mode]
    except KeyError:
        raise ValueError(f"unknown tokenizer mode {mode!r}; use one of {sorted(TOKEN_PATTERNS)}")
    return _col(piece).rlike(pattern)


def token_count(text: Column | str, case_sensitive: bool = False, mode: str = "range") -> Column:
    """Number of tokens in a line (0 for null), without exploding it."""
    return F.coalesce(
        F.size(F.filter(pieces(text, case_sensitive), lambda p: p.rlike(TOKEN_PATTERNS[mode]))),
        F.lit(0),
    ).cast("bigint")


def piece_count(text: Column | str) -> Column:
    """Number of non-empty pieces in a line (0 for null)."""
    return F.coalesce(F.size(F.filter(pieces(text), lambda p: p != "")), F.lit(0)).cast("bigint")


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path, exactly as stored."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden(name: Column | str) -> Column:
    """Marker and temporary files: names starting with '_' or '.'."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".")


# Folder under which every corpus collection lives.
CORPUS_ROOT = "/data/corpus/"


def collection(path: Column | str, root: str = CORPUS_ROOT) -> Column:
    """The path segment right after ``root`` (the collection of a file)."""
    p = _col(path)
    rest = F.when(p.startswith(root), F.substring(p, len(root) + 1, 1 << 30))
    return F.substring_index(rest, "/", 1)
