"""Column expressions for paths, decoding and tokenizing.

Everything here builds JVM-side Catalyst expressions, so it stays inside whole-stage code generation
and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line ends accepted by line-oriented readers: CRLF, LF or a lone CR.
EOL_PATTERN = r"\r\n|\r|\n"
# Separators of whitespace tokens: space, tab, CR and LF.
WHITESPACE_TOKEN_PATTERN = r"[^ \t\r\n]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------------------------
# Paths
# ---------------------------------------------------------------------------------------------


def path_segments(path: Column | str) -> Column:
    """Segments of a '/'-separated path below the root, with one trailing '/' ignored.

    '/corpora/newswire/region/UK/1.txt' gives ['corpora', 'newswire', 'region', 'UK', '1.txt'].
    Segments are kept byte for byte: no percent-decoding, trimming or case change.
    """
    p = F.regexp_replace(_col(path), "/+$", "")
    p = F.regexp_replace(p, "^/", "")
    return F.split(p, "/", -1)


def path_label(path: Column | str) -> Column:
    """Second-last path segment, the class folder of a corpus file; null with fewer than two."""
    segs = path_segments(path)
    return F.when(F.size(segs) >= 2, F.element_at(segs, -2))


def path_doc_name(path: Column | str) -> Column:
    """Last path segment, the file name."""
    return F.element_at(path_segments(path), -1)


def path_facet(path: Column | str) -> Column:
    """Third segment below the root (the facet folder in /corpora/<set>/<facet>/<label>/<file>)."""
    return F.try_element_at(path_segments(path), F.lit(3))


def doc_id_of(label: Column | str, doc_name: Column | str) -> Column:
    """Document identity: label || '/' || doc_name (null when the label is null)."""
    return F.concat(_col(label), F.lit("/"), _col(doc_name))


# ---------------------------------------------------------------------------------------------
# Decoding
# ---------------------------------------------------------------------------------------------


def decode_utf8(content: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid sequence becomes U+FFFD and one leading BOM is dropped.

    Empty content gives the empty string, null content gives null.
    """
    text = F.make_valid_utf8(_col(content).cast("string"))
    return F.regexp_replace(text, "^\ufeff", "")


def is_valid_utf8_bytes(content: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(_col(content).cast("string"))


# ---------------------------------------------------------------------------------------------
# Tokenizers
# ---------------------------------------------------------------------------------------------


def line_terms(text: Column | str) -> Column:
    """One term per line: cut at CRLF, LF or CR; a final line break adds no empty term.

    Blank interior lines give the empty term; terms keep case, blanks and tabs. Empty or null text
    gives an empty array.
    """
    parts = F.split(F.coalesce(_col(text), F.lit("")), EOL_PATTERN, -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def whitespace_terms(text: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, CR and LF; null text gives none."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def tokenize(text: Column | str, tokenizer: str) -> Column:
    """Dispatch on the tokenizer name: ``"lines"`` or ``"whitespace"``."""
    if tokenizer == "lines":
        return line_terms(text)
    if tokenizer == "whitespace":
        return whitespace_terms(text)
    raise ValueError(f"unknown tokenizer {tokenizer!r}; use 'lines' or 'whitespace'")


def space_words(line: Column | str) -> Column:
    """Words of one text line under the word-count rules.

    Trailing U+0020 spaces are removed; an empty remainder has no words; otherwise the line is split
    at every single space and every piece is kept, including the empty words that leading or doubled
    spaces produce. Tabs, punctuation and case stay inside words.
    """
    trimmed = F.rtrim(_col(line))
    return F.when(
        trimmed == "", F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))


# ---------------------------------------------------------------------------------------------
# Seeded split hash
# ---------------------------------------------------------------------------------------------


def split_hash(doc_id: Column | str, seed: int | Column) -> Column:
    """First 8 hex digits of md5(seed || ':' || doc_id), read as an unsigned 32-bit integer.

    The value depends only on the seed and the id, so it is stable under retries, re-partitioning
    and re-runs.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), _col(doc_id)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_side(h: Column | str, train_fraction: float) -> Column:
    """'train' when the hash is below train_fraction * 2^32, else 'test'."""
    return F.when(_col(h) < F.lit(float(train_fraction) * 4294967296.0), "train").otherwise("test")
