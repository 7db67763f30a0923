"""The agenda encoder against the sentencepiece library. All texts are made up for the tests."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from devpulse.llm.pieces import SHORT, encode_pieces, piece_encoder
from devpulse.llm.tokens import tokenizer_path

PATH = tokenizer_path("piece_bpe_32k.model")
ODD = [
    None, "", " ", "  ", "a ", "\n", "\r\n\r\n x", "a  b\n\tc 　x ﬁ  ", "▁▁ x▁y", "<s> </s> <0x41> <unk>", "a\0b", "日本語 é é 👨‍👩‍👧",
    "a" * 5000, " " * 3000 + "x", "same text", "same text", "tion" * (SHORT // 4), "tion" * (SHORT // 4) + "s",
]


def test_whole_texts_equal_the_library(spark):
    rng = random.Random(5)
    long = " ".join("".join(rng.choices("aeinrst.,é\n", k=rng.randint(1, 12))) for _ in range(30_000))
    rows = [(i, t, "en") for i, t in enumerate([*ODD, long])] + [(None, "no id", "en"), (3, "an id again", "en")]
    found = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), PATH).collect()
    library = SentencePieceProcessor(model_file=PATH)
    expected = [(i, ids := library.encode(t or ""), library.decode(ids)) for i, t, _ in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aehinorst ▁\n.é😀") | st.characters(exclude_categories=["Cs"]), max_size=2 * SHORT), max_size=5))
def test_any_text_equals_the_library(texts):
    encoder = piece_encoder(PATH)
    assert encoder.encode(texts) == [b"".join(i.to_bytes(4, "little") for i in ids) for ids in encoder.library.encode(texts)]
