"""Token ids with remembered words equal those of the tokenizer on whole texts."""

import random

import pyarrow as pa

from drivelens.llm import tokens


def test_remembered_words_encode_like_whole_texts(monkeypatch):
    """Texts made up of odd characters; so few words are remembered that most are forgotten between batches."""
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 300)
    tokenizer, draw = tokens.WordTokenizer(tokens.read_tokenizer()), random.Random(4)
    letters = "abZ|.,!$)<> \t\néÜ̈​｜　中9_'\x00\U0001f600"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(900)]
    texts += ["", None, "|", "end. <|endoftext|> it's 3.5%!", "word " * 5000]
    texts[7] = "Not special: <|ENDOFTEXT|>"
    for batch in (pa.array(texts[:500]), pa.array(texts[500:]), pa.array(texts[:200]), pa.array([], pa.string())):
        ids, offsets = tokenizer.encode(batch, 2)
        whole = tokenizer.tokenizer.encode_batch(batch.fill_null("").to_pylist(), add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [[*e.ids, 2] for e in whole]
