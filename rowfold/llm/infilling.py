"""Fill-in-the-middle (FIM) transformation (Bavarian et al.): move a text's middle span to the end, delimited by markers.

Each byte in a batch of texts is classified by whether it starts a character, a word or a line. A wavelet matrix over
those classes counts units by summing the ranks of the classes that start one, and a binary search on that sum finds the
byte offset of each split point. Texts are never decoded or tokenized, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    split_part,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from rowfold.llm.corpus import doc_id, make_passthrough_aliases
from rowfold.llm.tasks import Columns, map_texts
from rowfold.llm.terms import concat_to_bytes, lengths_to_offsets
from rowfold.llm.wavelet import WaveletMatrix

# A byte's class is a bitmask of the units that start at it. UTF-8 continuation bytes have class 0.
CHARACTER, WORD, LINE = 1, 2, 4
CLASS_BITS = 3
UNIT_CLASSES = {
    "character": (
        CHARACTER,
        CHARACTER + WORD,
        CHARACTER + LINE,
        CHARACTER + WORD + LINE,
    ),
    "word": (CHARACTER + WORD, CHARACTER + WORD + LINE),
    "line": (CHARACTER + LINE, CHARACTER + WORD + LINE),
}
PLAIN_FORM = "plain"
PARTS = ("prefix", "middle", "suffix")
PART_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
OUTPUT_COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "text")
SPLIT_SCHEMA = (
    "doc_id BIGINT, form STRING, n BIGINT, prefix_chars BIGINT, middle_chars BIGINT, "
    "prefix STRING, middle STRING, suffix STRING"
)


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for splitting and reordering texts.

    Attributes:
        unit: split granularity: a "character" (code point), a "word" with its trailing ASCII whitespace, or a "line"
            with its line feed. A text's leading whitespace belongs to its first word.
        percent: percentage of texts to transform.
        suffix_first_percent: percentage of transformed texts that are suffix-first ("spm") rather than prefix-first ("psm").
        seed: combined with the document ID to choose the split points and form, so reruns and retries are deterministic.
    """

    unit: str = "character"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_marker: str = "<P>"
    middle_marker: str = "<M>"
    suffix_marker: str = "<S>"

    def __post_init__(self):
        if self.unit not in UNIT_CLASSES:
            raise ValueError(
                f"The unit must be one of {', '.join(UNIT_CLASSES)}, not {self.unit!r}"
            )
        markers = self.markers.values()
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(markers, 2)
        )
        suffixes = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        if has_nested_marker or any(
            marker.startswith(suffix) for marker, suffix in product(markers, suffixes)
        ):
            raise ValueError(
                "Markers that contain or overlap each other could not be found again"
            )

    @property
    def markers(self) -> dict[str, str]:
        return dict(
            zip(PARTS, (self.prefix_marker, self.middle_marker, self.suffix_marker))
        )

    def restored(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from the transformed text and its form."""
        text = when(form == PLAIN_FORM, output)
        for name, order in PART_ORDERS.items():
            parts = {
                part: split_part(output, lit(self.markers[part]), lit(2))
                for part in order
            }
            for part, next_part in zip(order, order[1:]):
                parts[part] = substring_index(parts[part], self.markers[next_part], 1)
            text = text.when(form == name, concat(*map(parts.get, PARTS)))
        return text


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return doc_id, n (unit count), form, prefix_chars and middle_chars (null if plain), and the new ``text`` per row.

    Two split points are sampled uniformly from the n + 1 boundaries; if they coincide, the middle is empty. Null texts
    are treated as empty. Texts that are empty or contain a marker stay plain, and long texts can be split anywhere along
    their full length. Rows with the same ID, or a null ID, use the same random values but each produce an output row.
    Empty input returns an empty result. Columns in ``carry`` are passed through unchanged, and all others are ignored.
    """
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    digest = sha2(
        concat_ws("", lit(f"{config.seed}:"), doc_id().cast("string")), 256
    ).alias("digest")
    draws = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    is_ineligible = col("text") == ""
    for marker in config.markers.values():
        is_ineligible |= col("text").contains(marker)
    form = (
        when((draws[2] % 100 >= config.percent) | is_ineligible, PLAIN_FORM)
        .when(draws[3] % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    aliases = make_passthrough_aliases(carry, OUTPUT_COLUMNS)
    prepared_df = docs.select(
        doc_id(),
        text,
        digest,
        *[col(name).alias(alias) for alias, name in aliases.items()],
    )
    prepared_df = prepared_df.withColumns(
        {"form": form, "draws": array(*draws[:2])}
    ).drop("digest")
    schema = StructType(
        [
            *StructType.fromDDL(SPLIT_SCHEMA),
            *prepared_df.select(*aliases).schema.toNullable(),
        ]
    )
    split_chunk = partial(_cut, unit_classes=UNIT_CLASSES[config.unit], carried=aliases)
    split_df = map_texts(prepared_df, lambda chunks: map(split_chunk, chunks), schema)

    output = when(col("form") == PLAIN_FORM, concat(*PARTS))
    for name, order in PART_ORDERS.items():
        marked_parts = [
            item for part in order for item in (lit(config.markers[part]), part)
        ]
        output = output.when(col("form") == name, concat(*marked_parts))
    length_cols = [
        when(col("form") != PLAIN_FORM, col(name)).alias(name)
        for name in ("prefix_chars", "middle_chars")
    ]
    passthrough_cols = [col(alias).alias(name) for alias, name in aliases.items()]
    return split_df.select(
        "doc_id", "n", "form", *length_cols, output.alias("text"), *passthrough_cols
    )


def _cut(
    chunk: pa.RecordBatch, unit_classes: tuple[int, ...], carried: Collection[str]
) -> Columns:
    content = concat_to_bytes(chunk["text"])
    offsets = lengths_to_offsets(pc.binary_length(chunk["text"]).to_numpy())
    starts, ends = offsets[:-1], offsets[1:]
    class_index = WaveletMatrix(
        _classify_bytes(np.frombuffer(content, np.uint8), starts), CLASS_BITS
    )
    unit_counts = class_index.count(unit_classes, starts, ends)
    split_ranks = np.sort(
        chunk["draws"].flatten().to_numpy().reshape(-1, 2) % (unit_counts[:, None] + 1)
    ).T
    mid_starts, mid_ends = (
        np.where(k > 0, class_index.select(unit_classes, starts, ends, k), starts)
        for k in split_ranks
    )
    bounds = np.r_[
        np.column_stack([starts, mid_starts, mid_ends]).ravel(), len(content)
    ]
    parts = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(content)
    )
    return {
        **{name: chunk[name] for name in ("doc_id", "form", *carried)},
        "n": unit_counts,
        "prefix_chars": class_index.count(
            UNIT_CLASSES["character"], starts, mid_starts
        ),
        "middle_chars": class_index.count(
            UNIT_CLASSES["character"], mid_starts, mid_ends
        ),
        **{
            name: parts.take(np.arange(i, len(parts), len(PARTS)))
            for i, name in enumerate(PARTS)
        },
    }


def _classify_bytes(content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    is_space = (content == ord(" ")) | ((content >= ord("\t")) & (content <= ord("\r")))
    after_space = np.r_[True, is_space]
    after_newline = np.r_[True, content == ord("\n")]
    after_space[text_starts] = after_newline[text_starts] = True
    start_masks = {
        CHARACTER: content & 0b11000000 != 0b10000000,
        WORD: after_space[:-1] & ~is_space,
        LINE: after_newline[:-1],
    }
    return sum(
        mask.view(np.uint8) * np.uint8(unit) for unit, mask in start_masks.items()
    )
