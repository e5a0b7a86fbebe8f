"""Prefix counts against the tokenizer library, prefix by prefix."""

import random

from sentencepiece import SentencePieceProcessor

from courtline.llm.pieces import load_pieces
from courtline.llm.token_counts import count_tokens, default_model, truncate

ODD = ["", " ", "  a  b\t\r\n c ", "\n", "ﬁ Ⅷ m² é 中文字符", "▁x ▁▁ y", "<s> </s> <unk> <0x0A>", "a" * 300, "😀😀 x", "1234567890" * 9, "don't _stop_ x", "\x00a"]


def test_every_prefix_count_is_the_librarys():
    library, pieces, chance = SentencePieceProcessor(model_file=default_model()), load_pieces(default_model()), random.Random(11)
    texts = ODD + ["".join(chance.choice("abcdeth  in\n▁éß中0.1,'_²") for _ in range(chance.randint(1, 50))) for _ in range(300)]
    for text in texts:
        assert pieces.prefix_counts(text).tolist() == [len(library.encode(text[:n])) for n in range(len(text) + 1)]
        assert pieces.count(text) == len(library.encode(text))


def test_counts_and_truncation_of_a_table(spark):
    library = SentencePieceProcessor(model_file=default_model())
    texts = [*ODD, None, "word " * 6000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    want = {(i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 4096) for i, t in enumerate(texts)}
    assert set(map(tuple, count_tokens(docs, default_model()).collect())) == want
    for row in docs.select("text", truncate(docs["text"], 5, default_model()).alias("cut")).collect():
        assert row.cut is None if row.text is None else row.text.startswith(row.cut) and len(library.encode(row.cut)) <= 5
    assert count_tokens(docs.limit(0), default_model()).count() == 0
