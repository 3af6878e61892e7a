"""The byte-pair encoder against the tokenizers library; all texts are made up for the tests."""

import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskline.llm.bpe import BytePairEncoder, TokenDecoder, Vocabulary
from riskline.llm.jobs import encoded_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["ing", "th", "er", "a", "aa", "  ", "\n", "'s", "İ", "中文", "<|endoftext|>", "<|endof", "é", "\x00", "1", "²", "_"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def ours():
    with open(PATH, "rb") as file:
        spec = file.read()
    return BytePairEncoder(spec), TokenDecoder(spec)


def test_random_texts_get_the_ids_of_the_library(library, ours):
    encoder, decoder = ours
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(2000)]
    texts += ["".join(draw.choice("abn") for _ in range(draw.randint(0, 60))) for _ in range(2000)]
    texts += [letter * draw.randint(1, 500) for letter in "a-=_ 0é\n" * 20]
    for text in texts:
        ids = encoder.encode(text)
        assert list(ids) == library.encode(text, add_special_tokens=False).ids, text
        assert decoder.decode(ids) == text


def test_ids_that_cut_a_character_decode_as_in_the_library(library, ours):
    encoder, decoder = ours
    ids = encoder.encode("中文 İé")
    for end in range(len(ids)):
        assert decoder.decode(ids[:end]) == library.decode(list(ids[:end]), skip_special_tokens=False)


def test_columns_with_nulls_empty_and_long_texts(spark, library):
    texts = [None, "", "same", "same", "no blank" * 50_000]
    vocabulary = Vocabulary(spark)
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id int, text string, ids string")
    found = rows.select("id", vocabulary.encode(F.col("text")).alias("ids")).select("id", "ids", vocabulary.decode(F.col("ids")).alias("back"))
    for row in found.collect():
        assert row.back == (texts[row.id] or "")
        assert row.ids == library.encode(texts[row.id] or "", add_special_tokens=False).ids
    assert found.limit(0).count() == 0


def test_digests_of_a_table(spark, library, tmp_path):
    texts = {1: None, 2: "", 3: "Some text <|endoftext|>  twice", 4: "Some text <|endoftext|>  twice"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in encoded_documents(spark, str(tmp_path)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  sha256((texts[row.doc_id] or "").encode()).hexdigest())
