"""Encoding by distinct words against the tokenizers library."""

import random

from tokenizers import Tokenizer

from qacorpus.llm.tokens import Splitter, default_tokenizer, encode_corpus
from tests.llm.conftest import ODD


def test_encodes_and_decodes_like_the_library(odd_docs, no_docs):
    library = Tokenizer.from_file(default_tokenizer())
    found = sorted((r.doc_id or 0, bytes(r.ids), r.decoded) for r in encode_corpus(odd_docs, chunk_bytes=4000).collect())
    ids = [(i or 0, library.encode(t or "", add_special_tokens=False).ids) for i, t in ODD]
    assert found == sorted((i, b"".join(x.to_bytes(4, "little") for x in own), library.decode(own, skip_special_tokens=False))
                           for i, own in ids)
    assert encode_corpus(no_docs).count() == 0


def test_words_encode_alike_alone_and_in_the_text():
    library, split, rng = Tokenizer.from_file(default_tokenizer()), Splitter(default_tokenizer()), random.Random(2)
    parts = [" ", " ", "  ", "\n", "　", "a", "b.", "'s", "7", "<|endoftext|>", "\x1c", "é", "中"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        alone = [i for w in split(text) for i in library.encode(w, add_special_tokens=False).ids]
        assert alone == library.encode(text, add_special_tokens=False).ids, text


def test_ids_alone_are_the_same(spark, odd_docs):
    both, ids = (sorted((r.doc_id or 0, bytes(r.ids)) for r in encode_corpus(odd_docs, decode=d).collect()) for d in (True, False))
    assert both == ids and "decoded" not in encode_corpus(odd_docs, decode=False).columns
