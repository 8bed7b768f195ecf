"""Reading folders given as paths: which files count, their names, and their text."""

from __future__ import annotations

import os
import re

import pytest

from wordloom.sources import text_files
from wordloom.sources.corpus import list_corpus, read_corpus, read_corpus_files, read_terms
from wordloom.sources.text_files import read_lines

# Made-up files: hidden ones, names with blanks, signs and accents, empty ones, odd bytes.
FILES = {
    "U K+%41é/a 1+%20.txt": b"x\r\ny\r\n",
    "U K+%41é/empty é.txt": b"",
    "U K+%41é/_staging/full.txt": b"no",
    "U K+%41é/_staging/empty.txt": b"",
    "U K+%41é/_a=b": b"no",
    "U K+%41é/.hidden": b"no",
    "U K+%41é/_SUCCESS": b"",
    "U K+%41é/deeper/b.txt": b"deep\n",
    "{x}[1]/c.txt": b"\xef\xbb\xbf\xef\xbb\xbfa\rb\n\nlast \xe9\xe2\x82\nend\xff",
    "{x}[1]/none.txt": b"",
}


@pytest.fixture()
def root(out_dir):
    # The folder above is hidden itself; that doesn't matter.
    root = f"{out_dir}/_top/.files"
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as file:
            file.write(content)
    return root


def visible(name: str) -> bool:
    return not any(part[0] in "_." for part in name.split("/"))


def test_whole_tree(spark, root):
    found = {r.path: bytes(r.content) for r in read_corpus_files(spark, root).collect()}
    assert found == {f"{root}/{name}": content for name, content in FILES.items() if visible(name)}


def test_documents_and_terms_of_folders(spark, root):
    folder = f"{root}/U K+%41é"
    assert sorted(map(tuple, list_corpus(spark, folder).collect())) == [
        ("U K+%41é/a 1+%20.txt", "U K+%41é", "a 1+%20.txt"), ("U K+%41é/empty é.txt", "U K+%41é", "empty é.txt"), ("deeper/b.txt", "deeper", "b.txt")]
    assert {r.doc_name: r.text for r in read_corpus(spark, folder).collect()} == {"a 1+%20.txt": "x\r\ny\r\n", "empty é.txt": "", "b.txt": "deep\n"}
    assert sorted(r.term for r in read_terms(spark, folder).collect()) == ["deep", "x", "y"]


@pytest.mark.parametrize("read", [read_corpus_files, read_lines])
def test_files_are_listed_by_tasks(spark, root, read):
    # A scan that the driver has listed names its files.
    assert not any("/.files/" in name for name in read(spark, root).inputFiles())


@pytest.mark.parametrize("whole", [0, 12, 1 << 20])
def test_lines_equal_whole_file_decoding(spark, root, monkeypatch, whole):
    monkeypatch.setattr(text_files, "WHOLE_BYTES", whole)
    expected = []
    for name, content in FILES.items():
        if visible(name):
            text = content.decode("utf-8", errors="replace").removeprefix("﻿")
            lines = re.split(r"\r\n|\r|\n", text)
            expected += [(f"{root}/{name}", line) for line in (lines[:-1] if lines[-1] == "" else lines)]
    assert sorted(map(tuple, read_lines(spark, root).collect())) == sorted(expected)
