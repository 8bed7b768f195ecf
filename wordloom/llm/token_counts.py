"""Token counts by section of a document.

A document is encoded once, as a whole, so the counts add up to what a model would read. Each token
has a span of characters; the spans are joined to the sections they overlap. A token that crosses a
border counts for one section only, by an explicit rule: the one that holds its first character.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.llm.arrays import slices, text_bytes
from wordloom.llm.byte_bpe import SLICE_BYTES, Encoder, read_ranks


def section_token_counts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and line: the line's character span, its tokens, and those that run on.

    Sections are lines, each with its line feed, numbered from 0. ``n_tokens`` counts the tokens whose
    first character lies in the section, ``n_crossing`` those of them that end in a later one. A
    character cut by a token border belongs to the token with its first byte. A null or empty text has
    one empty section without tokens, so every document has a row; repeated rows stay apart; other
    columns are ignored. ``ranks`` is the path of a rank file that every executor can read.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks))
        for rows in slices(batches, size=SLICE_BYTES):
            texts = rows.column("text")
            data, offsets = text_bytes(texts)
            ids, bounds = encoder.encode(texts)
            ends = np.cumsum(encoder.lengths[ids])
            starts = ends - encoder.lengths[ids]
            # A section opens at each text's start and behind each line feed inside a text.
            feeds = np.flatnonzero(data == 0x0A) + 1
            feeds = feeds[~np.isin(feeds, offsets)]
            opens = np.r_[offsets[:-1], feeds]
            document = np.r_[np.arange(len(texts)), np.searchsorted(offsets, feeds, "right") - 1]
            by = np.lexsort((opens, document))
            opens, document = opens[by], document[by]
            closes = np.r_[opens[1:], len(data)]
            # Of sections with equal starts only the last can hold characters.
            section = np.searchsorted(opens, starts, "right") - 1
            crossing = ends > closes[section]
            characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            first = np.searchsorted(document, np.arange(len(texts)))
            base = characters[offsets[document]]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id").take(pa.array(document)), pa.array(np.arange(len(opens)) - first[document]),
                    pa.array(characters[opens] - base), pa.array(characters[closes] - base),
                    pa.array(np.bincount(section, minlength=len(opens))),
                    pa.array(np.bincount(section[crossing], minlength=len(opens))),
                ],
                ["id", "section", "start", "end", "n_tokens", "n_crossing"],
            )

    source = docs.selectExpr(f"`{id_col}` as id", f"`{text}` as text")
    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInArrow(counted, f"id {kind}, section long, start long, end long, n_tokens long, n_crossing long")
    return out.withColumnRenamed("id", id_col)


def line_token_counts(spark, tables: str) -> DataFrame:
    """Tokens of every line of every text in the ``documents`` table."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return section_token_counts(spark.read.parquet(f"{tables}/documents.parquet"), ranks)
