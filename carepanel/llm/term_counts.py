"""Term frequencies per language and source, tokenizing each distinct text only once.

A term is a run of lowercased ASCII letters and non-ASCII characters. Web corpora contain some texts
millions of times, so duplicates are first collapsed into one row with a copy count per source.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from carepanel.llm.arrays import (
    ascii_lower,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    expand_ranges,
    split_batches,
    find_spans,
)
from carepanel.llm.exchange import limited_batches, settle
from carepanel.operators.relational import (
    bloom_prefilter,
    bloom_rejected_rows,
    aggregate_by,
    with_columns,
)

GROUP_KEYS = ["lang", "source"]
TERM_WINDOW = "OVER (PARTITION BY term, lang)"

_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "term": pa.binary(),
        "documents": pa.int64(),
        "sources": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),
    }
)
_BATCH_BYTES = 1 << 20
_MAX_BUFFERED_ENTRIES = 1 << 20
_TERMS_PER_BATCH = 1 << 14


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text`` as strings, replacing nulls with the empty string."""
    return docs.select(
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in (*GROUP_KEYS, "text")
        )
    )


def _merge_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Merge duplicate texts by SHA-256. Map-side aggregation means each task shuffles a text at most once."""
    hashed = texts.withColumn("digest", unhex(sha2("text", 256)))
    dedup_keys = ["digest", "lang"]
    copy_counts = aggregate_by(hashed, [*dedup_keys, "source"], copies="count(*)")
    source_lists = aggregate_by(
        copy_counts, dedup_keys, holders="collect_list(struct(source, copies))"
    )
    return (
        aggregate_by(hashed, dedup_keys, text="any_value(text)")
        .join(source_lists, dedup_keys)
        .drop("digest")
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct ``lang`` and ``text``, with ``holders`` listing each ``source`` and its ``copies``.

    Short fingerprints are counted first. A text whose fingerprint occurs once is unique and skips the
    shuffle. Only the remaining texts are shuffled and deduplicated by SHA-256.
    """
    texts = select_text_columns(docs).withColumn(
        "fingerprint", xxhash64("lang", "text")
    )
    duplicate_fingerprints = settle(
        aggregate_by(texts, ["fingerprint"], copies="count(*)").where("copies > 1")
    )
    single_source_expr = "array(struct(source, 1L AS copies)) AS holders"
    unique_texts = bloom_rejected_rows(
        texts, duplicate_fingerprints, "fingerprint"
    ).selectExpr("lang", "text", single_source_expr)
    return unique_texts.unionByName(
        _merge_duplicate_texts(
            bloom_prefilter(texts, duplicate_fingerprints, "fingerprint")
        )
    )


def _iter_weighted_entries(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield tables with one row per text, source and distinct term, weighted by the source's copy count."""
    data, offsets = flatten_bytes(batch["text"])
    data = ascii_lower(data)
    in_term = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    _, lengths, term_offsets = find_spans(in_term, offsets)
    terms = to_binary_array(
        data[in_term], lengths_to_offsets(lengths)
    ).dictionary_encode()
    entries, counts = np.unique(
        lengths_to_parent_indices(np.diff(term_offsets)) << 32
        | terms.indices.to_numpy(),
        return_counts=True,
    )
    entry_offsets = np.searchsorted(entries, np.arange(len(batch) + 1) << 32)

    source_counts = batch["holders"].flatten()
    text_idx = lengths_to_parent_indices(batch["holders"].value_lengths().to_numpy())
    copies = source_counts.field("copies").to_numpy()
    langs = batch["lang"].take(text_idx).dictionary_encode()
    sources = source_counts.field("source").dictionary_encode()
    n_entries = np.diff(entry_offsets)[text_idx]
    for chunk in slice_by_size(n_entries, _MAX_BUFFERED_ENTRIES):
        source_idx = chunk.start + lengths_to_parent_indices(n_entries[chunk])
        entry_idx = expand_ranges(entry_offsets[text_idx[chunk]], n_entries[chunk])
        yield pa.table(
            {
                "lang": langs.take(source_idx),
                "source": sources.take(source_idx),
                "term": pa.DictionaryArray.from_arrays(
                    entries[entry_idx].astype(np.int32), terms.dictionary
                ),
                "documents": copies[source_idx],
                "occurrences": copies[source_idx] * counts[entry_idx],
            }
        )


def _aggregate_table(table: pa.Table, keys: list[str], **aggregates: str) -> pa.Table:
    """Aggregate by ``keys``, first releasing the memory Arrow retains from earlier hash tables, which exceeds the data."""
    pa.default_memory_pool().release_unused()
    return table.group_by(keys, use_threads=False).aggregate(list(aggregates.items()))


def _flush_term_counts(buffer: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Drain ``buffer`` into one row per language and term, so the term string isn't sent once per source."""
    table = pa.concat_tables(buffer).unify_dictionaries()
    buffer.clear()
    table = _aggregate_table(
        table, [*GROUP_KEYS, "term"], documents="sum", occurrences="sum"
    )
    table = table.append_column("name", table["source"].cast(pa.string()))
    table = _aggregate_table(
        table,
        ["lang", "term"],
        documents_sum="sum",
        name="list",
        occurrences_sum="list",
    )
    return (
        batch.cast(_PARTIAL_COUNTS_SCHEMA)
        for batch in table.rename_columns(_PARTIAL_COUNTS_SCHEMA.names).to_batches(
            _TERMS_PER_BATCH
        )
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for entries in chain.from_iterable(
        map(_iter_weighted_entries, split_batches(batches, _BATCH_BYTES))
    ):
        buffer += [entries] if len(entries) else []
        if sum(map(len, buffer)) >= _MAX_BUFFERED_ENTRIES:
            yield from _flush_term_counts(buffer)
    yield from _flush_term_counts(buffer) if buffer else ()
    pa.default_memory_pool().release_unused()


def count_terms(docs: DataFrame) -> DataFrame:
    """Count ``occurrences`` per ``lang``, ``source`` and ``term``, with the term's language-wide ``documents`` count.

    Each task emits one row per term for roughly every million entries, and rows are merged incrementally, so
    even the most frequent term only needs memory for its sources. Partial counts are first written to shared
    storage, which frees the shuffled texts and avoids rereading them if an executor is lost.
    """
    with limited_batches(docs.sparkSession):
        partial_counts = settle(
            deduplicate_texts(docs).mapInArrow(
                _count, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA)
            )
        )
    repartitioned = partial_counts.withColumn(
        "term", col("term").cast("string")
    ).repartition("term", "lang")
    exploded = repartitioned.selectExpr(
        "*", "posexplode(sources) AS (position, source)"
    )
    aggregates = {
        "occurrences": "sum(counts[position])",
        "documents": "sum(if(position = 0, documents, 0))",
    }
    return with_columns(
        aggregate_by(exploded, [*GROUP_KEYS, "term"], **aggregates),
        documents=f"sum(documents) {TERM_WINDOW}",
    )
