"""Text clean-up for names, questions and model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: Unicode white space plus the
# ASCII file, group, record and unit separators.
_WS = r"[\s\x1c-\x1f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: Column | str) -> Column:
    """Remove outer Unicode white space."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def question_key(c: Column | str) -> Column:
    """Normalise a question: lower case, one space between words, no end punctuation."""
    x = F.lower(_col(c))
    x = strip_white(x)
    x = F.regexp_replace(x, rf"(?U){_WS}+", " ")
    return F.regexp_replace(x, r"[?.! ]+$", "")


def name_key(c: Column | str) -> Column:
    """Matching key of a spelling: lower case, letters/digits/spaces only, single spaces."""
    x = F.lower(_col(c))
    x = F.regexp_replace(x, r"(?U)[^\p{L}\p{N}\s]", "")
    x = F.regexp_replace(x, r"(?U)\s+", " ")
    return F.trim(x)


# The first fenced block, with an optional 'sql' tag; group 1 is its body.
_FENCE = r"(?s)(?i)(?U)```(?:sql)?\s*(.*?)```"
# The first whole word WITH or SELECT and all that follows.
_START = r"(?s)(?i)(?U)\b(?:with|select)\b"
_FROM_START = r"(?s)(?i)(?U)^.*?(\b(?:with|select)\b.*)$"


def extract_sql(c: Column | str) -> Column:
    """Pull one SQL statement out of free-form reply text.

    Steps: drop every <think>...</think> block; keep the body of the first
    fenced block if there is one; cut to the first whole word WITH or SELECT;
    strip white space, trailing semicolons, then white space again.
    """
    text = _col(c)
    x = F.regexp_replace(text, r"(?s)<think>.*?</think>", "")
    x = F.when(x.rlike(_FENCE), F.regexp_extract(x, _FENCE, 1)).otherwise(x)
    x = F.when(x.rlike(_START), F.regexp_extract(x, _FROM_START, 1)).otherwise(x)
    x = strip_white(x)
    x = F.regexp_replace(x, r";+$", "")
    x = strip_white(x)
    return F.when(text.isNotNull(), x)


def starts_with_query(c: Column | str) -> Column:
    """True when the text begins with the whole word SELECT or WITH, any case."""
    return F.coalesce(_col(c).rlike(r"(?i)(?U)^(?:select|with)\b"), F.lit(False))


# Parts of a SQL text: quoted names, strings, numbers, words, and all other characters one by one.
_SQL_PARTS = (
    r"""(?s)`[^`]*+`|'(?:[^'\\]|\\.|'')*+'|"(?:[^"\\]|\\.|"")*+\""""
    r"|(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\w*+|\w++|."
)


def sql_shape(c: Column | str) -> Column:
    """A query with its constants replaced by '?', in lower case and with single spaces."""
    x = F.regexp_replace(_col(c), r"[\s;]+$", "")
    parts = F.regexp_extract_all(x, F.lit(_SQL_PARTS), F.lit(0))
    x = F.array_join(F.transform(parts, lambda p: F.when(p.rlike(r"""^(?:['"0-9]|\.[0-9])"""), "?").otherwise(p)), "")
    return F.regexp_replace(F.lower(x), r"\s+", " ")
