import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carepanel.llm.corpus import resolve_tokenizer_path
from carepanel.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from carepanel.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import documents, generate_text
from tests.support import assert_rows_equal, read_rows

FRAGMENTS = [
    *"''  \n\tsdtrevlma1!é中\u00a0\u0085\x1c\u0301²",
    "re",
    "ll",
    "the",
    "😀",
    "<|endoftext|>",
    "<|",
    "-" * 40,
]


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[3, 128])
def counter(request):
    return TokenCounter(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text(),
        chunk_bytes=request.param,
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_counts_match_tokenizers_library_across_chunk_boundaries(
    counter, library_counts, texts
):
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_counts_tokens_in_edge_case_and_very_long_documents(spark, library_counts):
    long_word = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    texts = [
        None,
        "",
        "b" + "a" * 100_001,
        "x" + "=" * 30_000,
        "abc" * 9000,
        " " * 5000,
        long_word,
        generate_text(0, 9000) * 40,
    ]
    rows = [*enumerate(texts), (None, "it's"), (1, "")]
    counts = library_counts(text for _, text in rows)
    expected = [
        (doc_id, len((text or "").encode()), n, n > 1024)
        for (doc_id, text), n in zip(rows, counts)
    ]
    assert_rows_equal(
        count_tokens(
            documents(spark, rows), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ),
        expected,
    )


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_raises(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER))


def test_counts_match_tokenizers_library_on_sample_corpus(
    spark, small_dir, library_counts
):
    rows = read_rows(small_dir, "documents")
    expected = zip(
        (row["doc_id"] for row in rows), library_counts(row["text"] for row in rows)
    )
    assert_rows_equal(
        document_token_counts(spark, small_dir).select("doc_id", "n_tokens"), expected
    )
