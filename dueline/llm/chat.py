"""Chat formatting from the perspective of every participant.

A dialogue becomes one training example per speaker. That speaker's turns have the role
``assistant`` and contribute to the loss, and all other speakers appear as named users:

    <|im_start|>user name=ada
    Hello.<|im_end|>
    <|im_start|>assistant
    Good morning.<|im_end|>
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dueline.llm.tasks import batch_items_by_size
from dueline.operators.ordered import RunningSum, with_window_measures
from dueline.operators.rows import broadcast_if_small, union_all

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "speaker": pa.string(),
        "n_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_MARKUP_CHARS_PER_TURN = 32
_PARTS_PER_BATCH = 32
_RENDERED_CHARS_PER_BATCH = 2**20
# Much longer whitespace runs overflow the stack of the tokenizer's regex, so they are split.
_MAX_WHITESPACE_RUN = 10_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(\s{{{_MAX_WHITESPACE_RUN}}})")


def render_perspectives(
    turns: DataFrame, ranks_file: str, speaker: str = "role", part_chars: int = 32_768
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Turns are ordered by ``turn`` with nulls last, then by speaker and text, and are deduplicated
    on those columns to drop redeliveries. A null text is treated as empty, a null speaker as the
    participant ``unknown``, and all rows with a null ``conv_id`` as one conversation. The speaker
    ``system`` is not a participant: its turns keep their role in every rendering. A conversation
    with only system turns is rendered once, with a null speaker and no loss spans.

    Args:
        turns: Rows with ``conv_id``, ``turn``, ``text`` and a speaker column.
        ranks_file: A tiktoken rank file. The two turn markers get the next two token IDs after its
            vocabulary. Literal markers inside a text are encoded as ordinary text.
        speaker: The name of the speaker column.
        part_chars: Longer conversations are split at turn boundaries into parts of about this size,
            so that no task holds one in full. Every part is rendered for every participant of the
            whole conversation, including those with no turns in that part.

    Returns:
        One row per ``conv_id``, ``part`` and ``speaker``, with ``n_turns``, the rendered ``text``,
        its ``loss_spans`` (code points, end exclusive), and their tokenized equivalents
        ``input_ids`` and ``loss_mask``. A span is one of the speaker's texts with its end marker.
        A speaker's rows are chunks of one example: concatenated in ``part`` order (the numbering
        may have gaps), they equal the unsplit rendering. Span offsets are relative to their row.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = turns.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or tiktoken.Encoding(
                "chat",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks.value,
                special_tokens={},
            )
            for offset in range(0, batch.num_rows, _PARTS_PER_BATCH):
                parts = batch.slice(offset, _PARTS_PER_BATCH).to_pylist()
                rows = (
                    row
                    for part in parts
                    for row in _render_part_examples(part, tokenizer)
                )
                for chunk in batch_items_by_size(
                    rows, lambda row: len(row["text"]), _RENDERED_CHARS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(chunk, _EXAMPLE_SCHEMA)

    return _split_conversations(turns, speaker, part_chars).mapInArrow(
        render, from_arrow_schema(_EXAMPLE_SCHEMA)
    )


def _split_conversations(turns: DataFrame, speaker: str, part_chars: int) -> DataFrame:
    """Return a row per ``conv_id`` and ``part``, with sorted ``turns`` and all ``participants``."""
    sort_keys = ["is_unnumbered", "turn", "speaker", "text"]
    turns = turns.select(
        # Wrap the ID in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_chars = F.length("text") + _MARKUP_CHARS_PER_TURN
    sorted_turns = F.sort_array(F.collect_set(F.struct(*sort_keys))).alias("turns")
    participants = F.array_remove(F.collect_set("speaker"), SYSTEM)

    # Most conversations fit in one part and are aggregated with a single shuffle.
    sizes = turns.groupBy("key").agg(F.sum(turn_chars).alias("size"))
    long_keys = broadcast_if_small(
        sizes.where(F.col("size") > part_chars).select("key")
    )
    short_df = turns.join(long_keys, "key", "left_anti")
    unsplit_df = short_df.groupBy("key").agg(
        sorted_turns, participants.alias("participants")
    )

    long_df = turns.join(long_keys, "key", "left_semi")
    offsets_df = with_window_measures(
        long_df.distinct(),
        ["key"],
        sort_keys,
        sliced=True,
        chars_so_far=RunningSum(turn_chars),
    )
    part = F.floor((F.col("chars_so_far") - turn_chars) / part_chars).alias("part")
    # Serialize the names to one string so that they count towards the broadcast size threshold.
    names = broadcast_if_small(
        long_df.groupBy("key").agg(F.to_json(participants).alias("names"))
    )
    split_df = offsets_df.groupBy("key", part).agg(sorted_turns).join(names, "key")
    split_df = split_df.withColumn(
        "participants", F.from_json("names", "array<string>")
    )
    parts = union_all(unsplit_df.withColumn("part", F.lit(0)), split_df)
    return parts.select("key.conv_id", "part", "turns", "participants")


@dataclass
class _Example:
    """Accumulates the text, token IDs, loss spans and loss mask of a training example."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    ids: list[int] = field(default_factory=list)
    mask: bytearray = field(default_factory=bytearray)

    def add(self, text: str, token_ids: list[int], is_learned: bool = False) -> None:
        if is_learned:
            self.spans.append((self.length, self.length + len(text)))
        self.pieces.append(text)
        self.length += len(text)
        self.ids += token_ids
        self.mask += bytes([is_learned]) * len(token_ids)


def _render_part_examples(part: dict, tokenizer: tiktoken.Encoding) -> Iterator[dict]:
    def encode(text: str) -> list[int]:
        segments = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) > _MAX_WHITESPACE_RUN
            else [text]
        )
        return list(chain.from_iterable(map(tokenizer.encode_ordinary, segments)))

    start_id = tokenizer.n_vocab
    end_id = tokenizer.n_vocab + 1
    newline_ids = encode("\n")
    turns = [
        (turn["speaker"], turn["text"], encode(turn["text"])) for turn in part["turns"]
    ]
    for assistant in sorted(part["participants"]) or [None]:
        example = _Example()
        for speaker, text, token_ids in turns:
            header = f"{_format_role(speaker, assistant)}\n"
            example.add(TURN_START + header, [start_id, *encode(header)])
            example.add(
                text + TURN_END, [*token_ids, end_id], is_learned=speaker == assistant
            )
            example.add("\n", newline_ids)
        yield {
            "conv_id": part["conv_id"],
            "part": part["part"],
            "speaker": assistant,
            "n_turns": len(turns),
            "text": "".join(example.pieces),
            "loss_spans": example.spans,
            "input_ids": np.array(example.ids, np.int32),
            "loss_mask": np.frombuffer(example.mask, bool),
        }


def _format_role(speaker: str, assistant: str | None) -> str:
    if speaker == assistant:
        return "assistant"
    # Sanitize the name so that it cannot end the header line or inject a turn marker.
    return (
        SYSTEM if speaker == SYSTEM else "user name=" + re.sub(r"[\s<>|]", "_", speaker)
    )
