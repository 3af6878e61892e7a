"""Token ids of texts that hold the end-of-text marker; all texts are made up for the test."""

import os

from tokenizers import Tokenizer

from riskline.llm.packing import pack_documents


def test_the_end_of_text_marker_is_one_token(spark):
    texts = ["<|endoftext|>", "one  <|endoftext|> two", "it's<|endoftext|><|endoftext|>\n\n x", "<|endoftext| >"]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.id: r.ids[:-1] for r in pieces} == {
        k: whole.encode(t, add_special_tokens=False).ids for k, t in enumerate(texts)}
