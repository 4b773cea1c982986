import os
import random

import pytest
from conftest import ODD_TEXTS
from tokenizers import Tokenizer

from zonestats.llm.bpe import BpeDecoder, BpeTokenizer, decode_texts, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(packed):
    return [int.from_bytes(packed[k : k + 4], "little") for k in range(0, len(packed), 4)]


def test_pieces_match_the_library(library):
    tokenizer, decoder, rng = BpeTokenizer(read_vocabulary()), BpeDecoder(read_vocabulary()), random.Random(3)
    letters = ["aeinorst", "abcdefghijklmnopqrstuvwxyz", " \n\t.,!?-=0123456789'", "éüßñ漢字🙂​ ", "aA", "-=_*"]
    texts = ["".join(rng.choices(rng.choice(letters) + rng.choice(letters), k=rng.randint(1, 80))) for _ in range(6000)]
    texts += ["a" * 3000, " " * 500 + "x", "don't we'll I'M <|endoftext|> x<|endoftext|><|endoftext|>", "<|endoftext|"]
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        packed = tokenizer.encode(text)
        assert ids_of(packed) == want.ids, text
        assert decoder.decode(packed) == library.decode(want.ids, skip_special_tokens=False) == text


def test_frames(spark, library, copied_texts):
    texts = [*copied_texts, *ODD_TEXTS]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    definition = read_vocabulary()
    got = {r.doc_id: r for r in decode_texts(encode_texts(docs, definition), definition).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert got[k].text == (text or "")
        assert ids_of(got[k].ids) == library.encode(text or "", add_special_tokens=False).ids
    assert encode_texts(docs.limit(0), definition).count() == 0
