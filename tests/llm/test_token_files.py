import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sheetfold.llm.id_coder import BLOCK_IDS, LANE_IDS, decode_ids, encode_ids
from sheetfold.llm.token_files import TextEncoder, read_token_files, read_tokenizer, write_token_files
from tests.llm.frames import documents, odd_rows


def tokenizer():
    found = Tokenizer.from_str(read_tokenizer())
    found.encode_special_tokens = True
    return found


@pytest.mark.parametrize("size", [0, 1, LANE_IDS, LANE_IDS + 1, 40_000])
def test_ids_of_any_kind_come_back(size):
    pick = np.random.default_rng(size)
    for ids in (pick.integers(0, 50_257, size), pick.zipf(1.3, size) % 500_000, np.full(size, 7),
                np.arange(size) % 300, np.full(size, 524_287)):
        assert (decode_ids(encode_ids(ids)) == ids).all()


def test_predictable_ids_take_less_room():
    pick = np.random.default_rng(1)
    follower = pick.permutation(2000)
    ids = [3]
    for jump in pick.random(100_000) < 0.1:
        ids.append(int(pick.integers(2000)) if jump else int(follower[ids[-1]]))
    assert len(encode_ids(np.array(ids))) < 0.5 * len(encode_ids(pick.integers(0, 2000, len(ids))))


def test_damage_is_noticed():
    block = bytearray(encode_ids(np.arange(5000) % 77))
    block[len(block) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(bytes(block))


def test_too_large_blocks_and_ids_are_refused():
    for ids in (np.zeros(BLOCK_IDS + 1, int), np.array([1 << 20])):
        with pytest.raises(ValueError):
            encode_ids(ids)


def test_words_looked_up_one_by_one_give_the_same_ids():
    own, other, pick = TextEncoder(read_tokenizer()), tokenizer(), np.random.default_rng(3)
    alphabet = ["a", "b", " ", " ", "  ", "é", "\n", "\t", "\x1c", "\x85", " ", "7", "漢", "🎉", "'s", "tion", "<|endoftext|>"]
    texts = ["".join(pick.choice(alphabet, pick.integers(0, 25))) for _ in range(5000)]
    ids, lengths = own.encode(pa.array(texts))
    assert len(lengths) == len(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(lengths)[:-1])):
        assert found.tolist() == other.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(i, t, s) for i, t, s in odd_rows() if i is not None]
    path, other = f"{tmp_path}/ids", tokenizer()
    write_token_files(documents(spark, rows).repartition(7), path, read_tokenizer(), end_id=2)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    expected = [other.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in sorted(rows, key=lambda r: r[0])]
    assert [r.doc_id for r in found] == sorted(i for i, _, _ in rows)
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in found] == expected
    assert [r.n_tokens for r in found] == [len(ids) for ids in expected]
    assert [r.start for r in found] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


def test_a_document_may_fill_several_blocks(spark, tmp_path):
    text = " a b" * (BLOCK_IDS // 2 + 10)
    write_token_files(documents(spark, [(1, "x", "a"), (2, text, "a"), (None, "y", "a")]), f"{tmp_path}/ids",
                      read_tokenizer(), end_id=2)
    found = sorted(read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 2), (1, 2, 2), (2, 4, BLOCK_IDS + 21)]
    ids = np.frombuffer(found[2].token_ids, "<u4")
    assert len(set(ids[:-1:2])) == len(set(ids[1:-1:2])) == 1 and ids[-1] == 2
    assert zlib.crc32(ids[:-1]) == zlib.crc32(np.tile(ids[:2], BLOCK_IDS // 2 + 10))


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/ids", read_tokenizer(), end_id=2)
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []
