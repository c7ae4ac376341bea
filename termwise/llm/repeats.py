"""Substring deduplication with prefix-partitioned, word-level suffix trees.

1. A fingerprint prefilter drops suffixes whose first ``min_words`` words cannot occur in another
   document. These make up most of a corpus and would only be leaves near the root.
2. Prefixes are extended until each matches few suffixes, then hash-partitioned into groups that
   fit in memory.
3. Each group's subtrees are built top-down from the actual words, to a depth of ``min_words``.
   An internal node at that depth is a repeat, and its leaves are the occurrences.
4. Occurrences outside a repeat's first document are merged into maximal repeated passages.

Similar passages are co-located before step 2, and a per-batch tree resolves their repeats locally,
so a passage shared by many documents does not skew any group.
Fingerprints and prefixes are only used for pruning and partitioning; equality is checked on words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, pmod

from termwise.llm.arrays import (
    coverage_mask,
    extend_hash,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    mix64,
    segment_sums,
    split_segments,
)
from termwise.llm.batches import (
    Batches,
    Columns,
    add_computed_columns,
    left_join_columns,
    doc_id,
    map_batches,
    build_struct_lists,
    split_batches,
    text,
)
from termwise.llm.regrouping import run_grouped_steps
from termwise.llm.words import (
    Words,
    from_byte_buffer,
    concat_segments,
    hash_strings,
    to_byte_buffer,
    window_hashes,
    window_starts,
)
from termwise.operators.sequences import shuffle_partitions
from termwise.workspace import materialize, working_tables

MIN_WORDS = 13
GROUP_BYTES = 8 << 20

_MAX_PASSAGE_SUFFIXES = 10_000
_PREFIX_SLOTS = 1 << 22
_PREFIXES_PER_GROUP = 8
_SAMPLES_PER_HOT_PREFIX = 16
_SPANS_SCHEMA = "doc_id long, text_key int, repeats array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove from ``text`` each run of ``min_words`` words also found under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matches are found in
    the original input, not in the text left after removal. Every row is returned with its remaining
    ``text``, original ``n_words``, ``n_removed`` and the removed ``repeats`` as zero-based,
    end-exclusive word ranges. Whitespace in the remaining text is preserved. Each suffix group
    uses about ``group_bytes`` in a task.

    Null text stays null and has no words. Long texts are not truncated. Rows with the same id are
    not deduplicated against each other, so duplicate rows get the same result and repeats within
    a document are kept. Rows with a null id are left intact and do not affect other rows. Other
    columns pass through unless they share a name with an output column. Empty input gives empty
    output.
    """
    repeats = find_repeats(docs, min_words, group_bytes)
    joined = left_join_columns(docs, repeats, doc_id=doc_id(), text_key=_text_key())
    joined = joined.withColumn("repeats", coalesce("repeats", array()))
    schema = "text string, n_words long, n_removed long"
    return add_computed_columns(joined, _remove_spans, schema, text(), col("repeats"))


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return ``repeats`` for each document that has any, keyed by ``doc_id`` and text hash."""
    texts = docs.select(doc_id(), _text_key(), text()).filter(col("doc_id").isNotNull())
    n_groups = 1 + _total_bytes(texts) // group_bytes
    with working_tables(docs.sparkSession) as store:
        # A record's group depends on its batch, so batches must be deterministic across retries.
        candidate_spans = run_grouped_steps(
            texts.sortWithinPartitions("doc_id", "text_key"),
            partial(_emit_fingerprints, min_words, n_groups),
            partial(_filter_shared_windows, n_groups),
            partial(_merge_windows, min_words),
            n_groups=n_groups,
            schema=_SPANS_SCHEMA,
        )
        candidate_docs = texts.join(store(candidate_spans), ["doc_id", "text_key"])
        schema = "doc_id long, text_key int, start int, text string, likeness long"
        passages = store(
            map_batches(candidate_docs, partial(_extract_passages, min_words), schema)
        )

        n_groups = 1 + _total_bytes(passages) * min_words // group_bytes
        hot_prefixes = find_hot_prefixes(
            passages, min_words, group_bytes // _PREFIXES_PER_GROUP
        )
        n_partitions = min(n_groups, shuffle_partitions(docs))
        clustered = passages.repartitionByRange(n_partitions, "likeness", "doc_id")
        repeats = run_grouped_steps(
            clustered.sortWithinPartitions("likeness", "doc_id", "text_key", "start"),
            partial(_emit_suffixes, min_words, n_groups, hot_prefixes),
            partial(_find_repeated_windows, min_words, n_groups),
            partial(_merge_windows, min_words),
            n_groups=n_groups,
            schema=_SPANS_SCHEMA,
        )
        return materialize(repeats)


def find_hot_prefixes(passages: DataFrame, depth: int, max_bytes: int) -> np.ndarray:
    """Return a fixed-size bitset of prefixes whose suffixes total more than about ``max_bytes``.

    Like range partitioner bounds, the bitset is estimated from a sample and never affects results.
    A prefix that collides with a hot prefix is only extended further than necessary.
    """

    def sample_prefixes(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = Words(batch["text"])
            locations, starts = _windows(batch, words, depth)
            window_bytes = words.ends[starts + depth - 1] - words.starts[starts]
            draw = _hash_partition(
                extend_hash(_document_hash(locations), mix64(locations["word"])),
                max_bytes,
            )
            starts = starts[draw < window_bytes * _SAMPLES_PER_HOT_PREFIX]
            word_hashes = words.hashes()
            prefixes = np.zeros(len(starts), np.uint64)
            for level in range(depth - 1):
                prefixes = extend_hash(prefixes, word_hashes[starts + level])
                yield {"prefix": prefixes.view(np.int64)}

    hot_slots = (
        map_batches(passages, sample_prefixes, "prefix long")
        .groupBy("prefix")
        .count()
        .filter(col("count") >= _SAMPLES_PER_HOT_PREFIX)
        .select(pmod("prefix", lit(_PREFIX_SLOTS)).cast("int").alias("slot"))
        .distinct()
    )
    is_hot = np.zeros(_PREFIX_SLOTS, bool)
    is_hot[hot_slots.toArrow()["slot"].to_numpy()] = True
    return np.packbits(is_hot)


def find_deep_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree top-down from ``paths``, which has one row of word codes per suffix.

    At each depth, a node's suffixes are sorted by their next word, and any with a unique next word
    becomes a leaf. Returns the indices of the suffixes under full-depth internal nodes, grouped by
    node, and the offsets of those groups.
    """
    active = np.arange(len(paths))
    sizes = np.array([len(paths)])
    for next_word in paths.T:
        edges = np.repeat(np.arange(len(sizes)) << 32, sizes) | next_word[active]
        order = np.argsort(edges, kind="stable")
        sizes = np.diff(find_run_offsets(edges[order]))
        active = active[order[np.repeat(sizes > 1, sizes)]]
        sizes = sizes[sizes > 1]
    return active, lengths_to_offsets(sizes)


def _text_key() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.hash(text()).alias("text_key")


def _total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def _hash_partition(hashes: np.ndarray, n_groups: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(n_groups)).astype(np.int32)


def _document_hash(locations: Columns) -> np.ndarray:
    return extend_hash(mix64(locations["doc_id"]), mix64(locations["text_key"]))


def _windows(
    batch: pa.RecordBatch, words: Words, depth: int
) -> tuple[dict, np.ndarray]:
    """Return each ``depth``-word window's document location and start index in ``words``."""
    row, starts = window_starts(words.offsets, depth)
    passage_starts = batch["start"].to_numpy() if "start" in batch.column_names else 0
    locations = {name: batch[name].to_numpy()[row] for name in ("doc_id", "text_key")}
    locations["word"] = (starts + (passage_starts - words.offsets[:-1])[row]).astype(
        np.int32
    )
    return locations, starts


def _partition_by_document(
    records: pa.RecordBatch, mask: np.ndarray, n_groups: int
) -> Columns:
    locations = {
        name: records[name].to_numpy()[mask] for name in ("doc_id", "text_key", "word")
    }
    return {"group": _hash_partition(_document_hash(locations), n_groups), **locations}


def _min_max_doc_ids(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each record, return the min and max document id among records with the same key."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    run = np.empty(len(keys), np.int64)
    run[order] = offsets_to_segment_ids(offsets)
    ids = ids[order]
    return (
        np.minimum.reduceat(ids, offsets[:-1])[run],
        np.maximum.reduceat(ids, offsets[:-1])[run],
    )


def _emit_fingerprints(
    depth: int, n_groups: int, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        locations, starts = _windows(batch, words, depth)
        hashes = window_hashes(words.hashes(), starts, depth)
        min_id, max_id = _min_max_doc_ids(hashes, locations["doc_id"])
        # To avoid skew from hot passages, a window is partitioned by its hash only for the smallest
        # doc_id that has it in this batch. Other occurrences are partitioned by document.
        partition_keys = np.where(
            locations["doc_id"] == min_id, hashes, _document_hash(locations)
        )
        yield {
            "group": _hash_partition(partition_keys, n_groups),
            "fingerprint": hashes.astype(np.uint32),
            "shared": min_id != max_id,
            **locations,
        }


def _filter_shared_windows(n_groups: int, records: pa.RecordBatch) -> Columns:
    min_id, max_id = _min_max_doc_ids(
        records["fingerprint"].to_numpy(), records["doc_id"].to_numpy()
    )
    return _partition_by_document(
        records, records["shared"].to_numpy(False) | (min_id != max_id), n_groups
    )


def _merge_windows(depth: int, records: pa.RecordBatch) -> Columns:
    """Merge overlapping or adjacent windows within each document."""
    ids, keys, starts = (
        records[name].to_numpy() for name in ("doc_id", "text_key", "word")
    )
    hashes = _document_hash({"doc_id": ids, "text_key": keys})
    doc_codes = pc.dictionary_encode(hashes).indices.to_numpy().astype(np.int64)
    sort_keys = doc_codes << 32 | starts
    order = np.argsort(sort_keys)
    span_offsets = find_run_offsets(
        np.cumsum(np.diff(sort_keys[order], prepend=0) > depth)
    )
    first = order[span_offsets[:-1]]
    last = order[span_offsets[1:] - 1]
    offsets = find_run_offsets(doc_codes[first])
    return {
        "doc_id": ids[first[offsets[:-1]]],
        "text_key": keys[first[offsets[:-1]]],
        "repeats": build_struct_lists(
            offsets, start=starts[first], end=starts[last] + depth
        ),
    }


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, end = (field.to_numpy() for field in spans.flatten().flatten())
    return lengths_to_offsets(pc.list_value_length(spans).to_numpy()), start, end


def _decode_word_runs(
    vocab: pa.Array, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
):
    """Decode runs of word codes into byte strings, with a space after every word."""
    empty, space = (pa.scalar(value, vocab.type) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(vocab, empty, space)
    return concat_segments(
        padded.take(codes[concat_ranges(starts, lengths)]), lengths_to_offsets(lengths)
    )


def _extract_passages(depth: int, batches: Batches) -> Iterator[Columns]:
    """Extract the words of each candidate span, splitting long spans into overlapping chunks."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        offsets, start, end = _flatten_spans(batch["repeats"])
        row = offsets_to_segment_ids(offsets)
        span_offsets = lengths_to_offsets(end - start)
        vocab, codes = words.encode(
            concat_ranges(words.offsets[row] + start, end - start)
        )
        # Most near duplicates have the same MinHash over word trigrams.
        word_hashes = np.pad(hash_strings(vocab)[codes], (0, 2))
        trigram_hashes = window_hashes(word_hashes, np.arange(len(codes)), 3).view(
            np.int64
        )
        min_hashes = np.minimum.reduceat(trigram_hashes, span_offsets[offsets[:-1]])

        span, chunk_starts, n_suffixes = split_segments(
            end - start - depth + 1, _MAX_PASSAGE_SUFFIXES
        )
        yield {
            "doc_id": batch["doc_id"].take(row[span]),
            "text_key": batch["text_key"].take(row[span]),
            "start": start[span] + chunk_starts,
            "text": _decode_word_runs(
                vocab, codes, span_offsets[span] + chunk_starts, n_suffixes + depth - 1
            ),
            "likeness": min_hashes[row[span]],
        }


def _emit_suffixes(
    depth: int, n_groups: int, crowded_bits: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    is_hot = np.unpackbits(crowded_bits).view(bool)
    for batch in split_batches(batches, size=GROUP_BYTES // depth):
        words = Words(batch["text"])
        vocab, codes = words.encode()
        locations, starts = _windows(batch, words, depth)

        word_hashes = hash_strings(vocab)[codes]
        prefixes = word_hashes[starts]
        active = np.arange(len(starts))
        for level in range(1, depth):
            active = active[is_hot[prefixes[active] % np.uint64(_PREFIX_SLOTS)]]
            prefixes[active] = extend_hash(
                prefixes[active], word_hashes[starts[active] + level]
            )

        # A suffix that matches a smaller doc_id in this batch is a known repeat and needs no path.
        is_repeat = _has_earlier_match(
            codes[starts[:, None] + np.arange(depth)], locations["doc_id"]
        )
        yield {
            "group": _hash_partition(
                np.where(is_repeat, _document_hash(locations), prefixes), n_groups
            ),
            "path": _decode_word_runs(vocab, codes, starts, depth * ~is_repeat).cast(
                pa.binary()
            ),
            **locations,
        }


def _has_earlier_match(paths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Flag suffixes that share a full-depth node with a suffix from a smaller document id."""
    leaves, node_offsets = find_deep_nodes(paths)
    is_repeat = np.zeros(len(paths), bool)
    is_repeat[leaves] = (
        ids[leaves]
        > np.minimum.reduceat(ids[leaves], node_offsets[:-1])[
            offsets_to_segment_ids(node_offsets)
        ]
    )
    return is_repeat


def _find_repeated_windows(
    depth: int, n_groups: int, records: pa.RecordBatch
) -> Columns:
    data, bounds = to_byte_buffer(records["path"])
    words = from_byte_buffer(
        data, np.flatnonzero(np.concatenate([[True], data == ord(" ")]))
    )
    paths = pc.dictionary_encode(words).indices.to_numpy().reshape(-1, depth)
    is_repeat = np.diff(bounds) == 0
    is_repeat[~is_repeat] = _has_earlier_match(
        paths, records["doc_id"].to_numpy()[~is_repeat]
    )
    return _partition_by_document(records, is_repeat, n_groups)


def _remove_spans(texts: pa.Array, repeats: pa.ListArray) -> Columns:
    words = Words(texts)
    offsets, start, end = _flatten_spans(repeats)
    row = offsets_to_segment_ids(offsets)
    first_word = words.offsets[row] + start
    next_word = words.offsets[row] + end
    # Also remove a span's trailing whitespace, plus its leading whitespace if it ends the text.
    ends_text = end == words.counts[row]
    byte_start = np.where(
        ends_text & (start > 0), words.ends[first_word - 1], words.starts[first_word]
    )
    byte_end = np.where(
        ends_text, words.bounds[row + 1], words.starts.take(next_word, mode="clip")
    )
    remaining = words.data[~coverage_mask(byte_start, byte_end, len(words.data))]
    sizes = np.diff(words.bounds) - segment_sums(byte_end - byte_start, offsets)
    return {
        "text": pc.if_else(
            texts.is_null(),
            None,
            from_byte_buffer(remaining, lengths_to_offsets(sizes)),
        ),
        "n_words": words.counts,
        "n_removed": segment_sums(end - start, offsets),
    }
