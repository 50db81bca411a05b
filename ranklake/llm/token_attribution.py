"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately yields different tokens than a model sees, and counts that don't sum to the total.
Instead, each token's character span is interval-joined with the sections inside the task that reads the document.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    rebatch_by_bytes,
    build_struct_list_array,
)
from ranklake.llm.tables import to_valid_utf8
from ranklake.llm.tokenizer import ByteTokenizer, distribute_tokenizer

AttributionRule = Literal["first", "middle", "last", "proportional"]
# Maps an array of texts to the section spans of each text.
Splitter = Callable[[pa.Array], pa.Array]

_CHUNK_BYTES = 2 << 20
_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    "doc_id bigint, n_tokens bigint, "
    "sections array<struct<name: string, start: bigint, end: bigint, n_tokens: double, n_crossing: bigint>>"
)


def attribute_tokens(
    docs: DataFrame,
    sections: Column | Splitter,
    rule: AttributionRule = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, total ``n_tokens``, and ``sections`` with per-section token counts.

    ``sections`` is an array of ``(name, start, end)`` in code points, end exclusive. Sections may nest or leave gaps.
    It may also be a function that computes them inside the task, such as :func:`split_sentences`.
    Each section gets ``n_tokens`` and ``n_crossing``, the number of tokens that lie only partly inside it.
    ``rule`` assigns such a token to the section containing its ``first``, ``middle`` (the later one on a tie) or
    ``last`` character, or splits it ``proportional`` to character overlap. Under every rule, the counts of sections
    that cover a text without gaps or overlaps sum to its total.

    A null text is treated as empty, and a null array has no sections. A null start or end defaults to that end of
    the text, spans are clipped to the text, and a reversed span is empty. Rows are processed independently without
    a shuffle, so null and duplicate ids pass through, and empty input gives empty output. Texts are never truncated.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"The rule must be one of {get_args(AttributionRule)}, not {rule!r}."
        )
    get_tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    splitter = None if isinstance(sections, Column) else sections

    def attribute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            spans = splitter(batch["text"]) if splitter else batch["sections"]
            yield _attribute_batch(batch, spans, get_tokenizer(), rule)

    section_cols = [] if splitter else [sections.cast(_SECTIONS_TYPE).alias("sections")]
    return docs.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8(), *section_cols
    ).mapInArrow(attribute_partition, _RESULT_SCHEMA)


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Build documents from records: ``doc_id``, the ``fields`` joined as ``text``, and one ``sections`` entry per field.

    Each separator belongs to the preceding field. Null fields are treated as empty.
    """
    parts = [
        F.concat(to_valid_utf8(field), F.lit(separator)) for field in fields[:-1]
    ] + [to_valid_utf8(fields[-1])]
    sections, start = [], F.lit(0)
    for field, part in zip(fields, parts):
        end = start + F.length(part)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return records.select(
        "doc_id", F.concat(*parts).alias("text"), F.array(*sections).alias("sections")
    )


def split_sentences(texts: pa.Array) -> pa.Array:
    """Split each text into contiguous sections, ending after a newline or after ``.``, ``!`` or ``?`` plus a space."""
    data, bounds = Ragged.of(texts)
    is_boundary = np.zeros(len(data) + 2, bool)
    is_boundary[2:-1] = np.isin(data[:-1], list(b".!?")) & (data[1:] == ord(" "))
    # Punctuation at the end of one text must not create a sentence boundary in the next.
    is_boundary[bounds + 1] = False
    is_boundary[1:-1] |= data == ord("\n")
    is_boundary[bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    char_offsets = _byte_to_char_offsets(data)
    list_offsets = np.searchsorted(boundaries, bounds)
    text_starts = np.repeat(char_offsets[bounds[:-1]], np.diff(list_offsets))
    start = char_offsets[boundaries[:-1]] - text_starts
    end = char_offsets[boundaries[1:]] - text_starts
    return build_struct_list_array(
        list_offsets, name=pa.repeat("sentence", len(start)), start=start, end=end
    )


def _byte_to_char_offsets(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte offset, including the end offset, to the number of characters that start before it."""
    return lengths_to_offsets(data & 0xC0 != 0x80)


def _attribute_batch(
    batch: pa.RecordBatch,
    spans: pa.Array,
    tokenizer: ByteTokenizer,
    rule: AttributionRule,
) -> pa.RecordBatch:
    # Character offsets are relative to the start of the batch, so a single search covers all documents.
    texts = Ragged.of(batch["text"])
    token_ids = tokenizer.encode(texts)
    char_offsets = _byte_to_char_offsets(texts.values)
    token_byte_offsets = tokenizer.byte_bounds(token_ids.values)
    # A token containing only part of a multi-byte character spans that whole character.
    token_start = char_offsets[token_byte_offsets[:-1] + 1] - 1
    token_end = char_offsets[token_byte_offsets[1:]]

    section_counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    name, start, end = spans.flatten().flatten()
    text_bounds = char_offsets[texts.bounds]
    text_start = np.repeat(text_bounds[:-1], section_counts)
    text_length = np.repeat(np.diff(text_bounds), section_counts)
    start = text_start + np.clip(start.fill_null(0).to_numpy(), 0, text_length)
    end = text_start + np.clip(
        pc.coalesce(end, text_length).to_numpy(), start - text_start, text_length
    )

    # Tokens crossing a boundary range from the first that ends after it to the last that starts before it.
    n_ended = [
        np.searchsorted(token_end, boundary, "right") for boundary in (start, end)
    ]
    n_started = [np.searchsorted(token_start, boundary) for boundary in (start, end)]
    n_crossing = np.where(
        end > start,
        n_started[1] - n_ended[0] - np.maximum(n_ended[1] - n_started[0], 0),
        0,
    )
    n_before = [
        _count_tokens_before(boundary, token_start, token_end, rule)
        for boundary in (start, end)
    ]
    sections = build_struct_list_array(
        lengths_to_offsets(section_counts),
        name=name,
        start=start - text_start,
        end=end - text_start,
        n_tokens=(n_before[1] - n_before[0]).astype(np.float64),
        n_crossing=n_crossing,
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "n_tokens": token_ids.lengths, "sections": sections}
    )


def _count_tokens_before(
    boundaries: np.ndarray, start: np.ndarray, end: np.ndarray, rule: AttributionRule
) -> np.ndarray:
    """Count the tokens, given by their spans, that ``rule`` places before each of the ``boundaries``."""
    if rule == "first":
        return np.searchsorted(start, boundaries)
    if rule == "middle":
        return np.searchsorted((start + end) // 2, boundaries)
    n_ended = np.searchsorted(end, boundaries, "right")
    if rule == "last" or not len(start):
        return n_ended
    # Token byte ranges don't overlap, so at most one token crosses a boundary.
    crossing_idx = np.minimum(n_ended, len(start) - 1)
    fraction = np.maximum(boundaries - start[crossing_idx], 0) / (
        end[crossing_idx] - start[crossing_idx]
    )
    return n_ended + np.where(n_ended < len(start), fraction, 0)
