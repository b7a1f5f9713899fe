"""Token ids of texts against the tokenizer itself."""

import random

import pyarrow as pa
import pytest

from bazaar.llm import tokens


@pytest.mark.parametrize("remembered", [0, 40, 10**6])
def test_ids_do_not_depend_on_the_pieces_remembered(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED", remembered)
    encoder, chance = tokens.PieceEncoder(tokens.default_tokenizer()), random.Random(5)
    words = ["red", " blue", "été", ".", ",", "\n", "  ", "42", "!!", "\0", "e.g.", " ", "don't"]
    for _ in range(12):
        texts = ["".join(chance.choice(words) + str(chance.randrange(30)) for _ in range(20)) for _ in range(5)] + ["", None]
        ids, counts = encoder.encode(pa.array(texts))
        plain = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == list(map(len, plain))
        assert ids.tolist() == sum(plain, [])
