import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from ledgerly.llm.range_coder import decode, encode
from ledgerly.llm.token_files import PLAIN, TOKENIZER, WordTokens, read_token_files, write_and_read_tokens, write_token_files

ODD = ["", " ", "\n\n", "It's  a\ttest.\r\nYes...", "a\x1cb\x85c\xa0d", "<|endoftext|> x<|startoftext|>y", "É́ é İstanbul ΣΑΣ ς", "¹²³ 12.5 漢字 😀😀", "x" * 3000, "the cat " * 20_000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.mark.parametrize("ids", [[], [5], [7] * 5000, list(range(9000)), [2**32 - 1, 0, 2**31] * 40], ids=["none", "one", "same", "all different", "large"])
def test_round_trip(ids):
    ids = np.array(ids, dtype="<u4")
    for block in (1, 64, 2048):
        assert decode(encode(ids, block)).tolist() == ids.tolist()


def test_round_trip_of_random_ids_and_compression():
    rng = np.random.default_rng(4)
    for n in (2047, 2048, 2049, 50_000):
        ids = (rng.pareto(1, n) * 3).clip(0, 49_000).astype("<u4")
        assert (decode(encode(ids)) == ids).all()
    phrase = np.tile(rng.integers(0, 49_000, 60), 1000).astype("<u4")
    assert len(encode(phrase)) < 0.25 * 2 * len(phrase)


def test_round_trip_of_many_blocks():
    # Short blocks and few ids end in long rows of full words, through which an addition carries.
    rng = np.random.default_rng(8)
    for different in (2, 30, 40_000):
        ids = rng.integers(0, different, 150_000).astype("<u4")
        for block in (7, 300):
            assert (decode(encode(ids, block)) == ids).all()


def test_more_different_ids_than_a_range_can_tell_apart_are_refused():
    with pytest.raises(ValueError, match="different ids"):
        encode(np.arange((1 << 20) + 1, dtype="<u4"))


def test_damage_is_noticed():
    data = bytearray(encode(np.arange(6000, dtype="<u4") % 97))
    data[-40] ^= 1
    with pytest.raises(ValueError, match="block"):
        decode(bytes(data))


def test_words_give_the_ids_of_whole_texts(path):
    whole, words = Tokenizer.from_file(path), WordTokens(path)
    rng = random.Random(6)
    for text in ODD + ["".join(rng.choices("ab É'’s.,-1\n\t t<|>", k=60)) for _ in range(300)]:
        assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_texts_are_put_together_from_known_pieces(path):
    whole, words = Tokenizer.from_file(path), WordTokens(path)
    text = "Größe größe, (GRÖSSE) größe's größe12.\nGröße-größe21 <|endoftext|>größe <|ENDOFTEXT|>"
    assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert set(words.pieces) == {"größe", ",", "(", "grösse", ")", "'s", "1", "2", ".", "-"}
    text = "  (Größe),\n\nGRÖSSE 'St 2 1. -"
    assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(words.pieces) == 12, "only '),' and the t after 's are new"


def test_plain_texts_of_all_signs(path):
    whole, words = Tokenizer.from_file(path), WordTokens(path)
    signs = [chr(c) for c in range(256) if PLAIN.fullmatch(chr(c))]
    rng = random.Random(9)
    for text in ["".join(rng.choices(signs + list("''''  stmdrevl"), k=80)) for _ in range(400)]:
        assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text
    assert not words.words


def test_a_tokenizer_that_tells_case_apart_gets_whole_words(path, tmp_path):
    whole = Tokenizer.from_file(path)
    whole.normalizer = NFC()
    whole.save(str(tmp_path / "case.json"))
    words, text = WordTokens(str(tmp_path / "case.json")), "The Cat, THE cat."
    assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(spark, path, tmp_path):
    rows = [(i * 3 % 101, ODD[i % len(ODD)]) for i in range(101)] + [(None, "no id"), (500, None), (7, "a repeated id")]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, start string, part int")
    whole, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    write_token_files(docs, str(tmp_path / "tokens"), path, segment_ids=5000)
    assert sorted(map(tuple, read_token_files(spark, str(tmp_path / "tokens")).collect()), key=lambda r: r[1]) == expected
    assert write_and_read_tokens(docs.limit(0), path).collect() == []
