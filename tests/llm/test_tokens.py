"""Token ids and counts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from sparkrec.llm import queries
from sparkrec.llm.byte_bpe import ByteBpe, decode_documents, encode_documents, round_trip
from sparkrec.llm.unigram_tokens import SPACE, TokenCounter, Vocabulary, count_tokens, read_vocabulary

ODD_TEXTS = [
    None,
    "",
    " ",
    "a" * 5000,
    "ab" * 3000,
    " " * 300 + "x",
    "\x1c\x1d a\x85b 　 x  y",
    "<|endoftext|>hi <|endoftext|><|endoftext",
    "é" * 100 + " ñ²³½ _a_ 1_2",
    "日本語のテキスト 🎉🎉‍👩",
    "'S 's 're can't we'll",
    "-" * 777,
    "\n\n\n  \t x \r\n",
    "\x00\x01᠎​",
    SPACE + "a" + SPACE,
]


def random_texts(seed, n):
    rng = random.Random(seed)
    parts = ["a", "b", "the", "er", "in", " ", "ing", "zz", "9", "é", "\n", "-", "Ġ", "tion", "q"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()
    return ODD_TEXTS + random_texts(1, 500) + [r.text for r in rows]


def test_ids_and_text_equal_the_library(texts):
    path = queries.vocabulary(queries.BYTE_BPE_FILE)
    mine, library = ByteBpe(queries.byte_bpe_definition()), Tokenizer.from_file(path)
    for text in texts:
        ids = mine.encode(text or "")
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected, (text or "")[:80]
        assert mine.decode(ids) == library.decode(expected, skip_special_tokens=False)
    broken = [i for i in range(256)] * 3
    assert mine.decode(np.array(broken, dtype=np.uint32)) == library.decode(broken, skip_special_tokens=False)


def test_round_trip_digests(spark, texts):
    library = Tokenizer.from_file(queries.vocabulary(queries.BYTE_BPE_FILE))
    docs = spark.createDataFrame(list(enumerate(texts[:300])), "doc_id long, text string")
    for row in round_trip(docs, queries.byte_bpe_definition()).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_encoded_column_decodes(spark, texts):
    docs = spark.createDataFrame([(t, "x") for t in texts[:100]], "text string, decoded_text string")
    definition = queries.byte_bpe_definition()
    back = decode_documents(encode_documents(docs, definition), definition)
    assert all(r.decoded == (r.text or "") for r in back.collect())
    assert encode_documents(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_counts_equal_the_library(texts, byte_fallback):
    pieces = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_FILE)).pieces
    # Small vocabularies with many ties and unknown characters, and one that joins words.
    few = (("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), (SPACE, -3.0), (SPACE + "a", -4.0), ("zz", -1.0))
    for chosen in (pieces, few, (*few, ("a" + SPACE, -1.0))):
        specials = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)] * byte_fallback
        lowest = min(s for _, s in chosen)
        library = Tokenizer(models.Unigram([*specials, *chosen], 0, byte_fallback))
        mine = TokenCounter(Vocabulary(chosen, byte_fallback))
        assert mine.unknown == lowest - 10
        for text in texts:
            marked = SPACE + (text or "").replace(" ", SPACE)
            assert mine.count(text) == (len(library.encode(marked).ids) if text else 0), (text or "")[:80]


def test_counts_of_odd_documents(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "a b", 5)], "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, Vocabulary(((SPACE + "a", -1.0), (SPACE + "b", -1.0)))).collect()
    assert sorted(r.n_tokens for r in found) == [0, 0, 2]
