import os
import random

import pytest
import tiktoken

from ordertide.llm import byte_bpe

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def texts():
    # made up for the test: odd white space, long runs, several scripts, control characters
    rng = random.Random(5)
    return [
        None, "", " ", "don't  it's\n\n\n  x\u0085q\u001cw᠎", " " * 50 + "x", "a" * 300, "rrrrrrr aaaa",
        "ĀĀ|\0\0", "12345٣ \U0001f389\U0001f389 ¼½ ǅ ー々",
        "".join(chr(rng.randint(1, 0x2FFF)) for _ in range(3000)),
        "".join(rng.choice("abcde") for _ in range(5000)),
        *("".join(rng.choice("aberst") for _ in range(rng.randint(1, 60))) for _ in range(300)),
    ]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    rows = [(i, t, "extra") for i, t in enumerate(texts())] + [(0, None, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    encoded = byte_bpe.encode(docs, ranks, block_bytes=2000)
    out = encoded.select("doc_id", "token_ids", byte_bpe.decode(encoded.token_ids, ranks).alias("bytes")).collect()
    assert len(out) == len(rows)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in out:
        text = rows[row.doc_id][1] or ""
        assert list(row.token_ids) == library.encode_ordinary(text), text[:40]
        assert bytes(row.bytes) == text.encode()


def test_every_character_is_split_as_the_library_does(spark, ranks):
    rows = []
    for start in range(1, 0x110000, 0x1000):
        points = [c for c in range(start, min(start + 0x1000, 0x110000)) if not 0xD800 <= c < 0xE000]
        rows.append((start, "".join(f"a{chr(c)}1{chr(c)} {chr(c)}" for c in points)))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), ranks).collect():
        assert list(row.token_ids) == library.encode_ordinary(dict(rows)[row.doc_id]), hex(row.doc_id)


@pytest.mark.parametrize("most", [0, 3, 1000])
def test_common_words_are_those_of_most_rows(spark, ranks, most):
    words = spark.createDataFrame([(["the", "the", "cat"],), (["the", "cat", "x"],), (["the", "dog"],), (["dog"],), (None,)], "words array<string>")
    found = {w.as_py(): t.as_py() for w, t in zip(*byte_bpe.common_words(words, ranks, most).columns)}
    expected = {"the", "cat", "dog"} if most else set()
    assert found.keys() == expected
    assert all(b"".join(t for i in ids for t, r in ranks.items() if r == i) == word.encode() for word, ids in found.items())


def test_empty_table(spark, ranks):
    assert byte_bpe.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def test_no_plan_describes_the_ranks(spark, ranks, capsys):
    lists = spark.createDataFrame([(["the cat", "x" * 100],)], "words array<string>").crossJoin(byte_bpe.rank_table(spark, ranks))
    lists.select(byte_bpe.merged(lists.words, lists.ranks)).explain("extended")
    assert 0 < len(capsys.readouterr().out) < 50_000
