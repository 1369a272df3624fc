"""Render conversations with a chat template using vectorized byte operations."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, permutations, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbline.llm import batches
from curbline.llm.columns import with_struct_fields
from curbline.operators.arrow import numbers

ESCAPE = "\\"
PIECE_SCHEMA = (
    "n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"
)
DIGEST_FIELDS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``opening + role + separator + text + closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each control token. This is reversible and prevents text from injecting a turn.

    Attributes:
        reserved: Additional control tokens that the template does not use but a tokenizer might.
        trained_roles: Roles whose text contributes to the training loss.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or ESCAPE in token or first_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} is too short, has a backslash or can overlap"
                )
        if any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that need escaping."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control tokens in each text."""
        texts = pc.replace_substring(texts, ESCAPE, 2 * ESCAPE)
        for token in self.controls:
            texts = pc.replace_substring(texts, token, token[0] + ESCAPE + token[1:])
        return texts

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape` for a single string."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped ``(role, text)`` of each turn in a formatted string."""
        for turn in formatted.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4_096,
    piece_bytes: int = 2**22,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``formatted`` strings.

    Also returns ``n_turns`` and ``loss_spans``, the code point ranges of the trained roles' texts.
    A typical conversation produces one row. To limit task memory and row size, each range of
    ``part_turns`` turn numbers forms a ``part``, which is split at turn boundaries into a ``piece``
    roughly every ``piece_bytes``. Concatenating the strings in ``(part, piece)`` order gives the
    full conversation.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and then text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Texts are never split or truncated, empty input produces no
    rows, and other columns are ignored.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    normalized = turns.select(
        "conv_id",
        turn.alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ).withColumn("part", F.expr(f"turn div {part_turns}"))
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    size = (
        F.octet_length("role")
        + F.octet_length("text")
        + len("".join(template.controls[:3]))
    )
    byte_offset = (
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    pieces = (
        normalized.withColumn("piece", F.floor(byte_offset / piece_bytes))
        .groupBy("conv_id", "part", "piece")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
    )

    def render_batch(roles: pa.Array, texts: pa.Array) -> pa.Array:
        turn_bytes = numbers(pc.binary_length(texts.flatten())).astype(np.int64) + 64
        sizes = batches.reduce_segments(
            np.add, turn_bytes, numbers(texts.value_lengths())
        )
        slices = batches.slice_by_size(sizes, batches.SLICE_BYTES)
        return pa.concat_arrays(
            [_render_turns(template, roles[rows], texts[rows]) for rows in slices]
        )

    formatted = F.arrow_udf(render_batch, PIECE_SCHEMA)("turns.role", "turns.text")
    return with_struct_fields(pieces, formatted).drop("turns")


def round_trip_digests(
    pieces: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute digests for validation against the source.

    For each ``conv_id``, returns ``n_turns``; ``turns_sha256`` of each turn's newline-terminated
    role and text; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``. Hashing is sequential, so all pieces of a conversation stream through one
    task, which holds only one batch in memory at a time.
    """

    def compute_digest(conv_id: int, conv_pieces: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for piece in conv_pieces:
            formatted_chars += len(piece["formatted"])
            for role, text in template.parse(piece["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in piece["loss_spans"]:
                text = template.unescape(
                    piece["formatted"][span["start"] : span["end"]]
                )
                loss_hash.update(text.encode())
                loss_chars += len(text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(DIGEST_FIELDS.names, values))

    def digest_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_iter = (
            piece
            for batch in record_batches
            for rows in batches.text_slices(batch["formatted"])
            for piece in batch[rows].to_pylist()
        )
        digests = starmap(compute_digest, groupby(piece_iter, itemgetter("conv_id")))
        for digest_batch in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(digest_batch, DIGEST_FIELDS)

    sorted_pieces = pieces.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return sorted_pieces.mapInArrow(digest_partition, from_arrow_schema(DIGEST_FIELDS))


def _render_turns(
    template: ChatTemplate, roles: pa.Array, texts: pa.Array
) -> pa.StructArray:
    """Copy each turn's five segments into one buffer, column by column, and compute loss spans."""
    n_turns = numbers(roles.value_lengths()).astype(np.int64)
    roles, texts = roles.flatten(), texts.flatten()
    opening, separator, closing = (
        pa.repeat(token, len(roles)) for token in template.controls[:3]
    )
    segments = [
        opening,
        template.escape(roles),
        separator,
        template.escape(texts),
        closing,
    ]
    text_column = 3
    first_segment = batches.sizes_to_offsets(n_turns) * len(segments)

    sizes = np.column_stack([numbers(pc.binary_length(column)) for column in segments])
    byte_offsets = batches.sizes_to_offsets(sizes.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for column, starts, lengths in zip(
        segments, byte_offsets[:-1].reshape(sizes.shape).T, sizes.T
    ):
        target[batches.concat_ranges(starts, lengths)] = batches.byte_view(column)[0]

    char_counts = np.column_stack(
        [numbers(pc.utf8_length(column)) for column in segments]
    )
    char_offsets = batches.sizes_to_offsets(char_counts.ravel())
    loss_turns = np.flatnonzero(
        numbers(pc.is_in(roles, pa.array(template.trained_roles, roles.type)))
    )
    row = batches.segment_ids(n_turns)[loss_turns]
    segment = loss_turns * len(segments) + text_column
    start, end = char_offsets[[segment, segment + 1]] - char_offsets[first_segment[row]]
    return batches.struct(
        n_turns=n_turns,
        formatted=batches.byte_strings(buffer, byte_offsets[first_segment]).view(
            pa.string()
        ),
        loss_spans=batches.lists(
            np.bincount(row, minlength=len(n_turns)),
            batches.struct(start=start, end=end),
        ),
    )
