"""Deduplicate blocks of lines across documents, keeping them in the earliest document."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from courtside.functions.once import let
from courtside.llm import patience
from courtside.llm.tables import document_key, map_rows
from courtside.operators.joins import broadcast_if_small, join_group_summary
from courtside.session import store

_BLANK_LINE_BYTES = 1

# A line's position among the non-blank lines of its document, and its hash.
IndexedLine = tuple[int, int]


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _distinct_structs(structs: Column) -> Column:
    """Deduplicate an array of structs by sorting, since ``array_distinct`` takes quadratic time on structs."""
    return let(
        F.sort_array(structs),
        lambda ordered: F.filter(
            ordered, lambda item, i: ~item.eqNullSafe(F.get(ordered, i - 1))
        ),
    )


def _hash_document_lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Return each distinct ``doc`` with the ``hashes`` and byte ``sizes`` (including newline) of its trimmed lines."""
    trimmed = F.transform(_lines(text), lambda line: F.btrim(line, F.lit(" \t\r")))
    lines = docs.where(F.isnotnull(text)).select(
        document_key(id_column, text).alias("doc"), trimmed.alias("lines")
    )
    hashed_docs = lines.select(
        "doc",
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(
            "lines", lambda line: F.octet_length(line) + _BLANK_LINE_BYTES
        ).alias("sizes"),
    )
    return store(hashed_docs.dropDuplicates(["doc"]), "line-outlines")


def _build_postings(hashed_docs: DataFrame, min_block_bytes: int) -> DataFrame:
    """Build an inverted index from line n-gram ``hash`` to ``doc``, extending each line up to a minimal block.

    ``is_block`` flags removable n-grams: those that reach ``min_block_bytes`` or span the whole document. The first
    document containing a short line may lack the adjacent lines, whereas a match on a block is always removable.
    The minimal block ending at each line is also indexed, since the last lines of a shared passage may be too short
    to start one.
    """

    def build_ngrams(lines: Column, direction: int) -> Column:
        def extend(acc: Column, line: Column) -> Column:
            last = F.element_at(acc, -1)
            ngram_hash = F.xxhash64(last["hashes"], line["hashes"], F.lit(direction))
            size = last["sizes"] + line["sizes"]
            ngram = F.struct(ngram_hash.alias("hashes"), size.alias("sizes"))
            return F.when(
                last["sizes"] < min_block_bytes, F.array_append(acc, ngram)
            ).otherwise(acc)

        def build_ngrams_at(line: Column, pos: Column) -> Column:
            extended = F.aggregate(
                F.slice(lines, pos + 2, min_block_bytes // 2), F.array(line), extend
            )
            return F.when(line["sizes"] < min_block_bytes, extended).otherwise(
                F.array(line)
            )

        return F.flatten(F.transform(lines, build_ngrams_at))

    def build_doc_postings(lines: Column) -> Column:
        def flag_blocks(min_bytes: Column) -> Column:
            return F.transform(
                ngrams,
                lambda ngram: F.struct(
                    ngram["hashes"].alias("hash"),
                    (ngram["sizes"] >= min_bytes).alias("is_block"),
                ),
            )

        reverse_ngrams = let(
            F.reverse(lines), lambda reversed_lines: build_ngrams(reversed_lines, -1)
        )
        ngrams = F.concat(
            build_ngrams(lines, 1),
            F.filter(reverse_ngrams, lambda ngram: ngram["sizes"] >= min_block_bytes),
        )
        total_bytes = F.aggregate(
            lines, F.lit(0), lambda acc, line: acc + line["sizes"]
        )
        return let(F.least(total_bytes, F.lit(min_block_bytes)), flag_blocks)

    non_blank = F.filter(
        F.arrays_zip("hashes", "sizes"), lambda line: line["sizes"] > _BLANK_LINE_BYTES
    )
    return hashed_docs.select(
        "doc", F.inline(_distinct_structs(let(non_blank, build_doc_postings)))
    )


def _find_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each ``doc`` with at most one earlier ``partner`` per block hash: the first document containing it."""
    hash_stats = postings.groupBy("hash").agg(
        F.count("*").alias("holders"),
        F.count_if("is_block").alias("count"),
        F.min("doc").alias("partner"),
    )
    shared = hash_stats.where((F.col("holders") > 1) & (F.col("count") > 0)).drop(
        "holders"
    )
    duplicates = join_group_summary(postings.where("is_block"), shared, ["hash"]).where(
        F.col("doc") != F.col("partner")
    )
    return duplicates.select("doc", "partner").distinct()


def _iter_minimal_blocks(
    lines: Sequence[IndexedLine], size_by_hash: Mapping[int, int], min_block_bytes: int
) -> Iterator[tuple]:
    """Yield (positions, hashes) of the shortest contiguous run from each line that reaches ``min_block_bytes``."""
    for start, (start_pos, _) in enumerate(lines):
        end, size = start, 0
        while end < len(lines) and abs(lines[end][0] - start_pos) == end - start:
            end, size = end + 1, size + size_by_hash[lines[end][1]]
            if size >= min_block_bytes:
                yield tuple(zip(*lines[start:end]))
                break


def _find_moved_blocks(
    doc_lines: Sequence[IndexedLine],
    partner_lines: Sequence[IndexedLine],
    unmatched: set[int],
    size_by_hash: Mapping[int, int],
    min_block_bytes: int,
) -> Iterator[list[int]]:
    """Find runs of positions left ``unmatched`` by alignment that belong to a block present in both documents.

    Minimal blocks scanned in both directions cover every larger block, so the search is exhaustive in linear time.
    """
    moved = set()
    for step in (1, -1):
        partner_blocks = {
            hashes
            for _, hashes in _iter_minimal_blocks(
                partner_lines[::step], size_by_hash, min_block_bytes
            )
        }
        for positions, hashes in _iter_minimal_blocks(
            doc_lines[::step], size_by_hash, min_block_bytes
        ):
            if hashes in partner_blocks:
                moved.update(positions)
    return patience.common_blocks([(pos, pos) for pos in sorted(moved & unmatched)])


def find_shared_lines(
    hashes: Sequence[int],
    sizes: Sequence[int],
    partners: Iterable[tuple[Sequence[int], Sequence[int]]],
    min_block_bytes: int,
) -> list[int]:
    """Return the line numbers of the blocks a document shares with any of its ``partners`` (hashes, sizes)."""
    line_numbers = [
        line_number
        for line_number, size in enumerate(sizes)
        if size > _BLANK_LINE_BYTES
    ]
    positions_by_hash = defaultdict(list)
    size_by_hash = dict(zip(hashes, sizes))
    shared = set()
    for pos, line_number in enumerate(line_numbers):
        positions_by_hash[hashes[line_number]].append(pos)
    min_bytes = min(
        min_block_bytes, sum(sizes[line_number] for line_number in line_numbers)
    )

    def mark_shared(block: Sequence[int]) -> None:
        shared.update(range(line_numbers[block[0]], line_numbers[block[-1]] + 1))

    for partner in partners:
        non_blank = (line for line, size in zip(*partner) if size > _BLANK_LINE_BYTES)
        # Lines present on only one side can't align. Skip them so cost scales with the overlap, not document size.
        partner_lines = [
            (pos, line)
            for pos, line in enumerate(non_blank)
            if line in positions_by_hash
        ]
        doc_lines = sorted(
            (pos, line)
            for line in {line for _, line in partner_lines}
            for pos in positions_by_hash[line]
        )
        aligned = patience.align(
            [line for _, line in doc_lines], [line for _, line in partner_lines]
        )
        for block in patience.common_blocks(
            [(doc_lines[i][0], partner_lines[j][0]) for i, j in aligned]
        ):
            if sum(sizes[line_numbers[pos]] for pos in block) >= min_bytes:
                mark_shared(block)
        if unmatched := {
            pos for pos, _ in doc_lines if line_numbers[pos] not in shared
        }:
            for block in _find_moved_blocks(
                doc_lines, partner_lines, unmatched, size_by_hash, min_bytes
            ):
                mark_shared(block)
    return (
        list(range(len(sizes)))
        if shared and shared.issuperset(line_numbers)
        else sorted(shared)
    )


def _align_documents(rows: Iterator[tuple], min_block_bytes: int) -> Iterator[tuple]:
    """Yield the line numbers to remove from each document, holding one partner in memory at a time.

    ``rows`` must be sorted by document, with each document's own row before those of its partners.
    """
    for doc, group in groupby(rows, itemgetter(0)):
        hashed_docs = (row[1:] for row in group)
        if removed := find_shared_lines(
            *next(hashed_docs), hashed_docs, min_block_bytes
        ):
            yield doc, removed


def remove_shared_blocks(
    docs: DataFrame,
    *,
    min_block_bytes: int = 30,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove blocks of lines that occur in earlier documents, and record their line numbers in ``removed_lines``.

    For each line of at least ``min_block_bytes``, a document is paired with the first document containing that line,
    regardless of its document frequency. A document below that size is paired with the first one containing all its
    lines consecutively. Short lines are looked up together with the following and preceding lines, so a block is
    found no matter where its individual lines first appeared.

    Each pair is aligned with patience diff. Common blocks that reach ``min_block_bytes`` or span the entire later
    document are removed from it, as are all moved or repeated blocks that the alignment leaves unmatched. Lines
    are trimmed and compared by 64-bit hash. Blank lines are ignored when matching and removed along with an
    enclosing block. A fully duplicated document ends up with empty text.

    Documents are ordered by id, nulls last, with ties broken by text hash. Duplicate rows count as one document and
    get the same result. Null and empty texts are unchanged. Each input row produces one output row. Other columns
    pass through, except that an existing ``removed_lines`` column is overwritten.
    """
    hashed_docs = _hash_document_lines(docs, id_column, text)
    pairs = _find_candidate_pairs(_build_postings(hashed_docs, min_block_bytes))
    source_keys = pairs.select(
        "doc", F.explode(F.array("doc", "partner")).alias("source")
    ).distinct()
    sources = source_keys.join(
        hashed_docs.withColumnRenamed("doc", "source").hint("merge"), "source"
    )
    sorted_sources = sources.repartition("doc").sortWithinPartitions(
        "doc", F.col("source") != F.col("doc")
    )
    removals = map_rows(
        sorted_sources.select("doc", "hashes", "sizes"),
        partial(_align_documents, min_block_bytes=min_block_bytes),
        pa.schema(
            {
                "doc": to_arrow_type(hashed_docs.schema["doc"].dataType),
                "removed": pa.list_(pa.int32()),
            }
        ),
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(
            F.transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    row = F.col("row")
    deduped_text = F.when(F.isnull("removed"), row[text]).otherwise(
        let(_lines(row[text]), join_remaining_lines)
    )
    updated_row = row.withField(text, deduped_text).withField(
        "removed_lines", F.coalesce("removed", F.array())
    )
    rows = docs.select(
        document_key(id_column, text).alias("doc"), F.struct("*").alias("row")
    )
    return (
        rows.join(broadcast_if_small(removals), "doc", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )
