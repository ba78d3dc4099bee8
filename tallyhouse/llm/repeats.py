"""Find and remove long repeated passages in a corpus using a distributed suffix array.

1. Split each distinct text into phrases (see `phrases`) and discard the phrases that occur only once.
2. Sort the remaining suffixes with the difference-cover algorithm (see `suffix_array`).
3. Compare adjacent suffixes. If all their windows match, mark those windows as repeated.
4. Adjacent suffixes that match only in the core of a window lie at the boundary of a repeat. Fetch and compare
   their remaining bytes to make the result byte-exact.

The suffix array is processed in fixed-size pages, so frequent passages do not cause skew. The boundaries of such
a passage can send entire pages to step 4, which therefore redistributes them in smaller chunks.
Byte ranges are compared using hashes of at least 55 bits, always within a small candidate set.
Word-level matching follows the same steps after replacing each word with a fixed-width code.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RangeHasher,
    columns_to_numpy,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
    run_start_mask,
    mix64,
)
from tallyhouse.llm.corpus import skew_join, text_key, text_or_empty
from tallyhouse.llm.phrases import (
    BUNDLE_SCHEMA,
    CODE_BYTES,
    END_BITS,
    LENGTH_MASK,
    PARSE_SCHEMA,
    PhraseParser,
    word_codes,
)
from tallyhouse.llm.suffix_array import with_suffix_ranks
from tallyhouse.llm.workers import chunk_by_size, distribute_library, chunk_texts
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.sources.files import Scratch, materialize, releasing_shuffles

MIN_BYTES = 400
MIN_WORDS = 51
PAGE_ROWS = 16_384

_PARSE_BATCH_BYTES = 1 << 17
_HASH_BATCH_BYTES = 1 << 19
_PHRASES_PER_BUNDLE = 8_192
_CHUNKS_PER_PAGE = 8
# Smaller chunks do not justify the overhead of a separate Python UDF call.
_MIN_CHUNK_ROWS = 64
# Sentinel id for a block that touches a page boundary and may continue on another page.
_BOUNDARY_BLOCK = 0

_Encoding = Callable[[pa.Array], pa.Array] | None


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Add `repeats`, the maximal repeated byte spans as [`start`, `end`), and `kept_bytes`, the remaining bytes.

    A byte of a UTF-8 encoded text is repeated if it is part of a substring of `min_bytes` that also occurs at
    another position in the same or any other document. All occurrences count, including overlapping ones, but
    none crosses a document boundary. Identical texts and duplicate rows are therefore repeated in full, unless
    they are shorter than `min_bytes`. Empty or null texts have empty `repeats` and `kept_bytes`.
    """
    return _join_repeats(
        docs,
        _search_repeats(_select_candidate_texts(docs, min_bytes), min_bytes, page_rows),
    )


def flag_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    min_words: int = MIN_WORDS,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add the `find_repeats` columns and `has_repeats`, which flags a repeat of at least `min_bytes` or `min_words`.

    A passage of many short words can be shorter than `min_bytes`. It sets the flag, but is not listed in `repeats`
    and its bytes are kept. Words are compared byte for byte, ignoring differences in ASCII whitespace between them.
    """
    byte_repeats = _search_repeats(
        _select_candidate_texts(docs, min_bytes), min_bytes, page_rows
    )
    word_candidates = _select_candidate_texts(docs, 2 * min_words - 1)
    word_repeats = _search_repeats(
        word_candidates,
        min_words * CODE_BYTES,
        page_rows,
        word_codes,
        byte_repeats,
        step=CODE_BYTES,
    )
    repeats = byte_repeats.join(word_repeats.select("key"), "key", "full").withColumn(
        "has_repeats", F.lit(True)
    )
    return _join_repeats(docs, repeats).withColumn(
        "has_repeats", F.col("has_repeats").isNotNull()
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Run `find_repeats` and replace `text` with the kept bytes. Partially removed characters become U+FFFD."""
    kept_text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return (
        find_repeats(docs, min_bytes).withColumn("text", kept_text).drop("kept_bytes")
    )


def _select_candidate_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    return docs.select(
        *alias_columns(key=text_key(), bytes=text_or_empty().cast("binary"))
    ).filter(F.length("bytes") >= min_bytes)


def _join_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    joined = skew_join(docs, text_key(), repeats).withColumn(
        "repeats", F.coalesce("repeats", F.array())
    )
    return joined.withColumn("kept_bytes", _remove_spans(F.col("repeats")))


def _search_repeats(
    texts: DataFrame,
    min_bytes: int,
    page_rows: int,
    encode: _Encoding = None,
    known_repeats: DataFrame | None = None,
    step: int = 1,
) -> DataFrame:
    """Return `key` and `repeats` for each text that has repeats. Offsets refer to the text after `encode`.

    Texts whose key is in `known_repeats` only serve as matches for other texts, so their repeats may be incomplete.
    If the encoding uses codes of `step` bytes, repeat boundaries are exact at code granularity.
    """
    spark = texts.sparkSession
    parser = PhraseParser(min_bytes)
    distribute_library(spark)
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        with Scratch(spark) as sort_scratch:
            parsed = sort_scratch.keep(_parse_distinct_texts(texts, parser, encode))
            text_metadata = scratch.keep(parsed.drop("names", "leads"))
            pages = _build_suffix_array(
                sort_scratch.keep(_build_bundles(parsed, parser, known_repeats)),
                page_rows,
                sort_scratch,
            ).groupBy("page")
            comparisons = scratch.keep(
                pages.applyInArrow(
                    lambda page: _compare_adjacent_suffixes(page, parser),
                    _SUFFIX_COMPARISON_SCHEMA,
                )
            )

        initial_spans = F.when(F.col("copies") > 1, F.array("size")).otherwise(
            F.col("periodic")
        )
        spans = [
            text_metadata.select("text_id", F.explode(initial_spans).alias("span")),
            comparisons.filter("settled").select(
                "text_id", _pack_span("first_window", F.col("last_window") + min_bytes)
            ),
            _resolve_candidate_spans(
                comparisons.filter("in_doubt"),
                text_metadata,
                texts,
                min_bytes,
                encode,
                step,
                scratch,
            ),
        ]
        merge_udf = F.arrow_udf(_merge_spans, "array<struct<start: long, end: long>>")
        repeats_by_text = (
            union_all(spans)
            .groupBy("text_id")
            .agg(merge_udf(F.collect_list("span")).alias("repeats"))
        )
        return materialize(
            repeats_by_text.join(text_metadata, "text_id").select("key", "repeats")
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encode: _Encoding
) -> Iterator[pa.RecordBatch]:
    """Split batches into small chunks and apply `encode`, if given, to the `bytes` column."""
    for batch in batches:
        column_index = batch.schema.get_field_index("bytes")
        for row_slice in chunk_texts(batch["bytes"], _PARSE_BATCH_BYTES):
            rows = batch[row_slice]
            yield (
                rows.set_column(column_index, "bytes", encode(rows["bytes"]))
                if encode
                else rows
            )


def _parse_distinct_texts(
    texts: DataFrame, parser: PhraseParser, encode: _Encoding
) -> DataFrame:
    """Parse texts into phrases and deduplicate by key, adding the number of `copies` and a compact `text_id`."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encode_batches(batches, encode):
            sizes = pc.binary_length(batch["bytes"]).cast(pa.int64())
            rows = batch.append_column("size", sizes).filter(
                pc.greater_equal(sizes, parser.min_bytes)
            )
            if rows.num_rows:
                yield pa.record_batch(
                    {
                        "key": rows["key"],
                        "size": rows["size"],
                        **parser.parse(rows["bytes"]),
                    }
                )

    parsed = texts.mapInArrow(parse_batches, f"key binary, size long, {PARSE_SCHEMA}")
    first_values = (F.first(name).alias(name) for name in parsed.columns[1:])
    distinct_texts = parsed.groupBy("key").agg(
        F.count("*").alias("copies"), *first_values
    )
    return distinct_texts.withColumn("text_id", F.monotonically_increasing_id())


def _build_bundles(
    parsed: DataFrame, parser: PhraseParser, known_repeats: DataFrame | None
) -> DataFrame:
    """Pack runs of repeated phrases into bundles for sorting, skipping phrases found only in `known_repeats` texts."""

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(
                batch["repeated"].value_lengths().to_numpy(), _PHRASES_PER_BUNDLE
            ):
                yield parser.bundle(batch[row_slice])

    if known_repeats is None:
        texts, in_unflagged_text = parsed, F.lit(True)
    else:
        texts = parsed.join(
            known_repeats.select("key", F.lit(True).alias("known")), "key", "left"
        )
        in_unflagged_text = F.count("known") < F.count("*")
    phrases = texts.select("*", F.posexplode("names").alias("index", "name")).filter(
        F.col("name") > LENGTH_MASK
    )
    phrase_flags = phrases.groupBy("name").agg(
        ((F.count("*") > 1) & in_unflagged_text).alias("needed")
    )
    repeated_phrases = phrase_flags.filter("needed").select(
        F.negative("name").alias("negated")
    )
    # Negating the join key forces a separate shuffle on each side, which lets Spark split skewed partitions.
    occurrences = phrases.join(
        repeated_phrases.hint("shuffle_hash"),
        F.col("name") == -F.col("negated"),
        "left_semi",
    )
    repeated_indices = occurrences.groupBy("text_id").agg(
        F.collect_list("index").alias("repeated")
    )
    bundles = (
        parsed.select("text_id", "names", "leads")
        .join(repeated_indices, "text_id")
        .mapInArrow(bundle_batches, BUNDLE_SCHEMA)
    )
    return bundles.filter(F.size("symbols") > 0).withColumn(
        "id", F.monotonically_increasing_id()
    )


def _build_suffix_array(
    bundles: DataFrame, page_rows: int, scratch: Scratch
) -> DataFrame:
    """Return the suffixes that have windows assigned to them, with their `rank`, `page` and `prefix` phrases."""
    max_depth = bundles.agg(F.max(F.array_max("suffixes.depth"))).first()[0] or 1
    suffixes = with_suffix_ranks(bundles, max_depth, scratch).select(
        "symbols", "ranks", F.inline("suffixes")
    )
    position = F.col("position").cast("int")
    rank = F.col("ranks")[position]
    page = F.call_function("div", rank, F.lit(page_rows))
    prefix = F.slice("symbols", position + 1, F.col("depth").cast("int"))
    return suffixes.select(
        "text_id",
        "cut",
        "lead",
        "last_window",
        "core",
        *alias_columns(rank=rank, page=page, prefix=prefix),
    )


def _common_prefix_byte_lengths(prefixes: pa.ListArray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) with the previous row in bytes, counting whole phrases only."""
    phrase_ids, counts = from_list_array(prefixes)
    starts = lengths_to_offsets(counts)[:-1]
    compare_lengths = np.minimum(counts[1:], counts[:-1])
    offsets = lengths_to_offsets(compare_lengths)
    mismatches = np.flatnonzero(
        phrase_ids[expand_ranges(starts[1:], compare_lengths)]
        != phrase_ids[expand_ranges(starts[:-1], compare_lengths)]
    )
    first_mismatch = np.append(mismatches, offsets[-1])[
        np.searchsorted(mismatches, offsets[:-1])
    ]
    lcp_phrases = np.minimum(first_mismatch, offsets[1:]) - offsets[:-1]
    byte_offsets = lengths_to_offsets(phrase_ids & LENGTH_MASK)
    return np.append(
        0, byte_offsets[starts[1:] + lcp_phrases] - byte_offsets[starts[1:]]
    )


_SUFFIX_COMPARISON_SCHEMA = (
    "page long, lot long, text_id long, cut long, last_window long, "
    "first_window long, block long, agreed long, settled boolean, in_doubt boolean"
)


def _compare_adjacent_suffixes(page: pa.Table, parser: PhraseParser) -> pa.Table:
    """Compare adjacent suffixes within a page to find confirmed repeats and candidates for verification.

    Suffixes that match in all their windows are confirmed repeats and marked `settled`. Suffixes that share the
    minimum core form a `block` with a common prefix of `agreed` bytes; windows can only match within a block.
    If a block has unconfirmed suffixes, they and one representative of each fully matching group become candidates
    (`in_doubt`), up to the last window whose core may match an adjacent suffix. Candidates are split into chunks
    of similar size (`lot`), either between blocks or anywhere within a block at a page boundary.
    """
    page = page.sort_by("rank")
    cut, lead, core, last_window = columns_to_numpy(
        page, "cut", "lead", "core", "last_window"
    )
    lcp_bytes = _common_prefix_byte_lengths(page["prefix"].combine_chunks())
    matches_previous = (lcp_bytes >= parser.min_bytes) & ~run_start_mask(lead)
    is_confirmed = matches_previous | np.append(matches_previous[1:], False)

    is_block_start = lcp_bytes < parser.least_core
    block = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    in_boundary_block = (block == 0) | (block == block[-1])
    max_lcp_bytes = np.maximum(lcp_bytes, np.append(lcp_bytes[1:], 0))
    # The first and last suffixes may share a prefix of any length with suffixes on adjacent pages.
    max_lcp_bytes[[0, -1]] = parser.min_bytes
    shares_core = max_lcp_bytes >= core
    in_unresolved_block = np.logical_or.reduceat(
        shares_core & ~is_confirmed, block_starts
    )[block]
    is_candidate = (
        ~matches_previous & shares_core & (in_boundary_block | in_unresolved_block)
    )
    candidate_offsets = lengths_to_offsets(is_candidate)[:-1]
    chunk_rows = max(len(page) // _CHUNKS_PER_PAGE, _MIN_CHUNK_ROWS)
    window_overlap = parser.min_bytes - parser.stride
    block_lcp_bytes = np.minimum.reduceat(
        np.where(is_block_start, window_overlap, lcp_bytes), block_starts
    )[block]

    columns = {name: page[name] for name in ("page", "text_id", "cut")} | {
        "lot": np.where(
            in_boundary_block, candidate_offsets, candidate_offsets[block_starts][block]
        )
        // chunk_rows,
        "last_window": np.minimum(last_window, parser.last_start(cut + max_lcp_bytes)),
        "first_window": cut - (lead & LENGTH_MASK),
        "block": np.where(in_boundary_block, _BOUNDARY_BLOCK, block),
        "agreed": np.where(in_boundary_block, 0, block_lcp_bytes),
        "settled": is_confirmed,
        "in_doubt": is_candidate,
    }
    return pa.table(columns).filter(is_confirmed | is_candidate)


def _resolve_candidate_spans(
    candidates: DataFrame,
    text_metadata: DataFrame,
    texts: DataFrame,
    min_bytes: int,
    encode: _Encoding,
    step: int,
    scratch: Scratch,
) -> DataFrame:
    """Verify candidate suffixes and return the spans of their repeated windows that start at a multiple of `step`.

    For blocks that span multiple chunks, distinct window hashes are shuffled to find matches across chunks.
    """
    fields = ("page", "lot", "block", "cut", "agreed", "first_window", "last_window")
    first_window = F.col("first_window")
    last_window = F.col("last_window")
    bounds = {
        "first_window": first_window + F.pmod(-first_window, step),
        "last_window": last_window - F.pmod(last_window, step),
    }
    aligned = candidates.withColumns(bounds).filter(first_window <= last_window)
    candidates_by_text = aligned.groupBy("text_id").agg(
        F.collect_list(F.struct(*fields)).alias("doubts")
    )
    source_texts = candidates_by_text.join(
        text_metadata.select("text_id", "key"), "text_id"
    ).join(texts.dropDuplicates(["key"]), "key")
    if encode:
        source_texts = source_texts.mapInArrow(
            lambda batches: _encode_batches(batches, encode), source_texts.schema
        )
    left_context = _slice_bytes(F.col("bytes"), F.col("first_window"), F.col("cut"))
    right_context = _slice_bytes(
        F.col("bytes"), F.col("cut") + F.col("agreed"), F.col("last_window") + min_bytes
    )
    suffixes = source_texts.select("text_id", "bytes", F.inline("doubts"))
    contexts = suffixes.select(
        "text_id", *fields, F.concat(left_context, right_context).alias("context")
    ).groupBy("page", "lot")
    schema = "text_id long, span long, border_hash long"
    chunk_spans = scratch.keep(
        contexts.applyInArrow(
            lambda chunk: _find_duplicate_windows(chunk, min_bytes, step), schema
        )
    )
    chunk_count = F.count("*").over(Window.partitionBy("border_hash"))
    cross_chunk_spans = (
        chunk_spans.filter("border_hash IS NOT NULL")
        .withColumn("lots", chunk_count)
        .filter("lots > 1")
    )
    return union_all(
        [chunk_spans.filter("border_hash IS NULL"), cross_chunk_spans]
    ).select("text_id", "span")


def _find_duplicate_windows(chunk: pa.Table, min_bytes: int, step: int) -> pa.Table:
    """Return the spans of windows duplicated within their block, plus each distinct window of a boundary block."""
    block, text_id, first_window, last_window = columns_to_numpy(
        chunk, "block", "text_id", "first_window", "last_window"
    )
    data, sizes = from_binary_array(chunk["context"].combine_chunks())
    max_shift = last_window - first_window
    offsets = lengths_to_offsets(sizes)
    window_counts = max_shift // step + 1
    hashes = []
    for row_slice in chunk_by_size(sizes, _HASH_BATCH_BYTES):
        starts = _strided_ranges(
            offsets[row_slice] - offsets[row_slice.start],
            window_counts[row_slice],
            step,
        )
        ends = starts + np.repeat(
            (sizes - max_shift)[row_slice], window_counts[row_slice]
        )
        hashes.append(
            RangeHasher(data[offsets[row_slice.start] : offsets[row_slice.stop]])(
                starts, ends
            )
        )
    suffix_indices = parent_indices(window_counts)
    window_starts = _strided_ranges(first_window, window_counts, step)
    # Contexts omit the block's common prefix, so matching windows must also have the same block and prefix offset.
    alignment = (
        block[suffix_indices] * (LENGTH_MASK + 1)
        + np.asarray(chunk["cut"])[suffix_indices]
        - window_starts
    )
    keys = (np.concatenate(hashes) ^ mix64(alignment.view(np.uint64))).view(np.int64)

    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    is_repeated = np.ones(len(keys), bool)
    is_repeated[order[is_first & np.append(is_first[1:], True)]] = False
    is_run_start = run_start_mask(is_repeated, suffix_indices)
    first_indices = np.flatnonzero(is_run_start & is_repeated)
    last_indices = np.flatnonzero(np.append(is_run_start[1:], True) & is_repeated)
    distinct_indices = order[is_first]
    boundary_indices = np.sort(
        distinct_indices[block[suffix_indices[distinct_indices]] == _BOUNDARY_BLOCK]
    )

    is_local = np.arange(len(first_indices) + len(boundary_indices)) < len(
        first_indices
    )
    first_indices = np.append(first_indices, boundary_indices)
    last_indices = np.append(last_indices, boundary_indices)
    spans = window_starts[first_indices] << END_BITS | (
        window_starts[last_indices] + min_bytes
    )
    columns = [
        text_id[suffix_indices[first_indices]],
        spans,
        pa.array(keys[first_indices], mask=is_local),
    ]
    return pa.table(columns, names=["text_id", "span", "border_hash"])


def _strided_ranges(starts: np.ndarray, counts: np.ndarray, step: int) -> np.ndarray:
    return np.repeat(starts, counts) + step * expand_ranges(
        np.zeros_like(starts), counts
    )


def _pack_span(start: str, end: Column) -> Column:
    return (F.shiftleft(start, END_BITS) + end).alias("span")


def _merge_spans(packed: pa.Array) -> pa.Array:
    """Merge overlapping and adjacent spans within each text."""
    spans, counts = from_list_array(packed)
    text_indices = parent_indices(counts)
    starts, ends = np.divmod(spans[np.lexsort([spans, text_indices])], 1 << END_BITS)
    running_max_end = np.maximum.accumulate(text_indices << END_BITS | ends)
    (first_indices,) = np.nonzero(
        np.append(True, (text_indices << END_BITS | starts)[1:] > running_max_end[:-1])
    )
    merged_spans = pa.StructArray.from_arrays(
        [starts[first_indices], np.maximum.reduceat(ends, first_indices)],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(
        pa.array(
            lengths_to_offsets(np.bincount(text_indices[first_indices])), pa.int32()
        ),
        merged_spans,
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(spans: Column) -> Column:
    """Return the bytes of the text with the given spans removed."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(data, start, end).cast("string"),
        )

    # The one-element array makes Spark encode the text once, not once per gap.
    return F.array_join(
        F.transform(F.array(text_or_empty().cast("binary")), extract_gaps)[0], ""
    ).cast("binary")
