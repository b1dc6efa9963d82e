"""Search tokenization. A term is a maximal run of Unicode letters and numbers, lowercased."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.defaults import HIGHLIGHT_TAGS

_WORD = r"[\p{L}\p{N}]+"
_SEPARATOR = r"[^\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """Tokenize ``text``, preserving order and duplicates. Literal input is constant-folded."""
    # Extract words first, because lowercasing a letter can add a non-letter combining mark.
    words = F.array_join(F.regexp_extract_all(text, F.lit(_WORD), 0), " ")
    return F.array_remove(F.split(F.lower(words), " "), "")


def count_shared_terms(text: Column, phrase: Column) -> Column:
    """Count the distinct terms of ``phrase`` that occur in ``text``; null if either is null."""
    return F.array_size(F.array_intersect(terms(text), terms(phrase)))


def highlight(
    text: Column, phrase: Column, tags: tuple[str, str] = HIGHLIGHT_TAGS
) -> Column:
    """Wrap ``tags`` around each whole word in ``text`` that matches a term of ``phrase``."""
    pre_tag, post_tag = map(F.lit, tags)

    def highlight_token(token: Column) -> Column:
        is_match = F.array_contains(terms(phrase), F.lower(token))
        return F.when(is_match, F.concat(pre_tag, token, post_tag)).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(f"{_WORD}|{_SEPARATOR}"), 0)
    return F.array_join(F.transform(tokens, highlight_token), "")
