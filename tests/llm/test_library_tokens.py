"""Piece-wise encoding equals the tokenizers library on whole texts, also on unusual ones."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from seagrid.llm import library_tokens, token_files
from seagrid.llm.bpe import vocabulary_path

# Made-up strings with odd white space, special tokens, joined characters and no spaces.
ODD = [
    "", " ", "  a", "a  ", "a \n b", "x<|endoftext|>  y", " <|endoftext|> <|endoftext|>", "é é à la", "ὈΔΥΣΣΕΎΣ Σ",
    "don't we'll", "漢字かな 混じり", "👩‍👩‍👧 ok", "\x1c\x1d a\x85b", " 　 x", "<|startoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_equals_encoding_whole_texts(name):
    text = open(vocabulary_path(name), encoding="utf-8").read()
    ours, library = library_tokens.LibraryEncoder(text), Tokenizer.from_str(text)
    rng = random.Random(1)
    made_up = ["".join(rng.choices("ab é\n\t ,.'1<|>", k=rng.randrange(40))) for _ in range(3000)]
    for t in ODD + made_up:
        assert ours.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids, repr(t)


def test_a_million_spaces_and_a_long_word_go_into_a_token_table(spark, scratch):
    path = vocabulary_path("byte_bpe_50k.json")
    texts = [" " * 1_000_000, "x" + "\n" * 1_000_000 + "y", "ab" * 250_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    token_files.write_token_table(docs, path, f"{scratch}/tokens")
    library = Tokenizer.from_file(path)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    got = token_files.read_token_table(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == want
