"""The piece coder against the sentencepiece library: exact ids and decoded texts."""

import os
import random

import pytest
import sentencepiece

from lakegraph.llm.pieces import PieceCoder, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Texts made up for the test: spaces in runs, control characters, scripts without tokens, long words.
ODD = ["", " ", "   x", "a  b\n\tc", "▁a ▁", "\x00​", "ﬁ Ａ é \U0001f600\U0001f468‍\U0001f469",
       "梦中国 ข", " " * 67 + "end" + " " * 40, "a" * 3000, "abcabcab" * 500, "http://x.y/z?q=1&r=2", "1234567890" * 30]


@pytest.fixture(scope="module")
def both():
    with open(MODEL, "rb") as f:
        return PieceCoder(f.read()), sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_odd_and_random_texts_encode_and_decode_as_the_library_does(both):
    ours, library = both
    rng = random.Random(3)
    letters = "aaeettinos  ▁\n.,THEingéüß01" + "中\U0001f600"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000)]
    texts += ["".join(rng.choices("ab ", k=200)) for _ in range(50)]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert ours.encode(text).tolist() == ids, text
        assert ours.decode(ours.encode(text)) == library.decode(ids), text


def test_documents_keep_their_columns_and_nulls_count_as_empty(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "Hello world", "y"), (None, "Hello world", None)],
                                 "doc_id long, text string, ids string")
    rows = encode_documents(docs, MODEL).collect()
    assert [(r.doc_id, len(r.ids), r.decoded) for r in rows] == [(1, 1, ""), (2, 1, ""), (2, 3, "Hello world"), (None, 3, "Hello world")]
    assert encode_documents(docs.limit(0), MODEL).columns == ["doc_id", "text", "ids", "decoded"]
    assert encode_documents(docs.limit(0), MODEL).count() == 0
