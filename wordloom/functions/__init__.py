"""Column expressions shared by the operators."""

from wordloom.functions.text import (
    EOL_PATTERN,
    decode_utf8,
    doc_id_of,
    is_valid_utf8_bytes,
    line_terms,
    path_doc_name,
    path_facet,
    path_label,
    path_segments,
    space_words,
    split_hash,
    split_side,
    tokenize,
    whitespace_terms,
)

__all__ = [
    "EOL_PATTERN",
    "decode_utf8",
    "doc_id_of",
    "is_valid_utf8_bytes",
    "line_terms",
    "path_doc_name",
    "path_facet",
    "path_label",
    "path_segments",
    "space_words",
    "split_hash",
    "split_side",
    "tokenize",
    "whitespace_terms",
]
