from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carepanel.llm import pieces
from carepanel.llm.corpus import resolve_tokenizer_path
from carepanel.llm.queries import PACKING_TOKENIZER
from tests.llm.support import generate_text


@pytest.mark.parametrize("remembered", [1, 50, 10_000])
@pytest.mark.parametrize("colliding", [False, True])
def test_token_ids_are_independent_of_cache_size_and_hash_collisions(
    monkeypatch, remembered, colliding
):
    monkeypatch.setattr(pieces, "_REMEMBERED_WORDS", remembered)
    if colliding:
        monkeypatch.setattr(
            pieces,
            "hash_spans",
            lambda data, starts, lengths: lengths.astype(np.uint64),
        )
    tokenizer_json = Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    encoder = pieces.CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        [""],
        [generate_text(0, 200), " \n"],
        [f" It's 12 {generate_text(1, 200)}! ", generate_text(0, 200)],
        [generate_text(1, 300)],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, counts.cumsum()[:-1])
        ] == expected
