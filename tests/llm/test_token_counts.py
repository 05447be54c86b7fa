"""Token counts and packed token ids against the tokenizer library on whole texts."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cyclefloor.llm import packing, pieces
from cyclefloor.llm.queries import tokenizer_file


def test_words_and_the_punctuation_behind_them_are_encoded_apart():
    definition = pieces.read_definition(tokenizer_file("word_bpe_49k.json"))
    encoder, plain = pieces.WordEncoder(Tokenizer.from_str(definition)), Tokenizer.from_str(definition)
    text = "Word$$$ word \u00c9t\u00e9... it's 'S don't' x<|endoftext|>. <|EndOfText|> na\u00efve\u201d. e\u0301, 3.14! ' \u00d7,"
    assert encoder.encode([text.encode(), b""]) == [pieces.token_bytes(plain.encode(text, add_special_tokens=False)), b""]
    assert b"word" in encoder.known and b"$$$" in encoder.known


def test_assignment_balances_cost():
    lengths = [1000] * 8 + [24] * 8
    cost = defaultdict(float)
    for _, _, n, at, _ in packing.assign(lengths, 2048):
        cost[at] += n + n * n / 2048
    assert max(cost.values()) / min(cost.values()) < 1.1


def test_checksum_of_ids_is_that_of_their_bytes(spark):
    ids = np.array([5, 49407], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "b binary").selectExpr("crc32(b)").first()[0] == zlib.crc32(ids)
