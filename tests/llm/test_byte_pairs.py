import random

import tiktoken

from sheetfold.llm.byte_pairs import SPLIT_PATTERN, PieceEncoder, encode_texts, read_ranks
from tests.llm.frames import documents, odd_rows


def reference(tokens):
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={t: i for i, t in enumerate(tokens)})


def test_random_texts_encode_as_tiktoken_does():
    tokens = read_ranks()
    own, other, pick = PieceEncoder(tokens), reference(tokens), random.Random(3)
    alphabet = ["a", "b", " ", "  ", "é", "\n", "\t", "\x1c", "\x85", " ", "7", "漢", "🎉", "'s", "tion", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(pick.choices(alphabet, k=pick.randint(0, 25)))
        assert own.encode(text).tolist() == other.encode_ordinary(text), repr(text)
    text = "ab" * 30000 + " " * 500 + "x" * 9999
    assert own.encode(text).tolist() == other.encode_ordinary(text)


def test_round_trip_over_odd_rows(spark):
    tokens = read_ranks()
    rows = odd_rows()
    docs = documents(spark, rows).coalesce(1)
    other = reference(tokens)
    found = encode_texts(docs, tokens).collect()
    assert len(found) == len(rows)
    for r, (doc_id, text, _) in zip(found, rows):
        assert r.doc_id == doc_id
        assert r.token_ids == other.encode_ordinary(text or "")
        assert bytes(r.decoded) == (text or "").encode()
