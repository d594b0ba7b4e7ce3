"""Tokenizers and text cleaners as Spark column expressions (JVM-side, codegen-friendly).

Each counting job in this library has its own tokenizer and they give different answers on
the same line, so each is a separate function here; the counting itself is shared.
Java regular expressions are used throughout: ``(?U)`` makes ``\\s`` match Unicode white space,
and word characters are spelled out as ``[\\p{L}\\p{N}_]`` so that they are Unicode letters,
digits and the underscore in every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(col_of(c), EDGE_SPACE, "")


def split_single_space(c) -> Column:
    """Split on every single space; adjacent spaces give empty tokens, '' gives ['']."""
    return F.split(col_of(c), " ", -1)


def split_white_runs(c) -> Column:
    """Split on runs of Unicode white space, with no empty tokens."""
    parts = F.split(strip(c), r"(?U)\s+", -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def tokens_space(line) -> Column:
    """Strip the line, then split on each single space (empty tokens kept)."""
    return split_single_space(strip(line))


def tokens_nonword(line) -> Column:
    """Split on maximal runs of non-word characters; edge runs give empty tokens."""
    return F.split(col_of(line), NON_WORD + "+", -1)


def tokens_boundary(line, upper: bool = False) -> Column:
    """Alternating maximal runs of word and non-word characters, each stripped, empties dropped."""
    text = F.upper(col_of(line)) if upper else col_of(line)
    runs = F.regexp_extract_all(text, F.lit(f"{WORD}+|{NON_WORD}+"), 0)
    return F.filter(F.transform(runs, strip), lambda t: t != F.lit(""))


def tokens_lower_wordchars(line) -> Column:
    """White-space runs, lower-cased, then every non-word character deleted (may leave '')."""
    return F.transform(
        split_white_runs(line), lambda t: F.regexp_replace(F.lower(t), r"(?U)[^\p{L}\p{N}_\s]", "")
    )


# Characters the top-word job deletes from each upper-cased token.
TOP_WORD_DELETED = "-+.^:,"


def tokens_top_word(line, deleted: str = TOP_WORD_DELETED) -> Column:
    """Upper-case, split on single spaces, delete the given characters, drop blank tokens."""
    toks = split_single_space(F.upper(col_of(line)))
    toks = F.transform(toks, lambda t: F.translate(t, deleted, ""))
    return F.filter(toks, lambda t: strip(t) != F.lit(""))


def bigrams(tokens) -> Column:
    """Adjacent token pairs joined by one space; arrays shorter than two give []."""
    t = col_of(tokens)
    n = F.size(t)
    pairs = F.zip_with(
        F.slice(t, 1, F.greatest(n - 1, F.lit(1))),
        F.slice(t, 2, F.greatest(n - 1, F.lit(1))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


# Cleaner A, step by step: punctuation runs before white space, a final period, then deletions.
CLEANER_A_PUNCT_RUN = r"(?U)[.:,]+\s+"
CLEANER_A_FINAL_PERIOD = r"\.\z"
CLEANER_A_DELETED = r"'|\(TM\)|\(R\)|\(|\)|\"|\n+"
# Cleaner B: the same punctuation in one alternation, each match replaced by a space.
CLEANER_B_PATTERN = r"(?U)[.:,]+\s+|\.\z|'|\(TM\)|\(R\)|\(|\)|\""


def clean_a(text) -> Column:
    t = F.regexp_replace(col_of(text), CLEANER_A_PUNCT_RUN, " ")
    t = F.regexp_replace(t, CLEANER_A_FINAL_PERIOD, "")
    t = F.regexp_replace(t, CLEANER_A_DELETED, "")
    return strip(F.lower(t))


def clean_b(text) -> Column:
    t = F.regexp_replace(col_of(text), CLEANER_B_PATTERN, " ")
    return F.lower(strip(t))


def clean_ascii_words(text) -> Column:
    """Keep ASCII letters, digits, '_' and ASCII white space; lower-case."""
    return F.lower(F.regexp_replace(col_of(text), r"[^A-Za-z0-9_ \t\n\x0B\f\r]", ""))


def drop_words(tokens, words, case_sensitive: bool = False) -> Column:
    """Remove tokens found in a small fixed word list (an InSet check per token)."""
    words = list(words)
    if case_sensitive:
        return F.filter(col_of(tokens), lambda t: ~t.isin(words))
    lowered = sorted({w.lower() for w in words})
    return F.filter(col_of(tokens), lambda t: ~F.lower(t).isin(lowered))
