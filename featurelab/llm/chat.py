"""Formatting conversations for training, with shared beginnings written once.

Conversations that begin with the same turns form a prefix tree. Sorted by their turns, they come in
depth-first order, so a task writes each turn as it first appears. A token's position counts from
the start of its conversation, and every turn lists the stretches of the sequence that its tokens may
attend to: its ancestors'. A tree that outgrows a sequence is continued in the next one, which
repeats the turns that its conversations share with earlier ones.

Turns are marked by control tokens. Control strings inside a text are escaped, so that the formatted
text can be read back exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.storage import partitions

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: Tokens after which a sequence takes no further conversation.
SEQUENCE_TOKENS = 1 << 16
SEQUENCES = (
    "tokens array<int>, positions array<int>, trained array<boolean>, "
    "turns array<struct<start: int, end: int, attends: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: bigint, last_turn: int>>"
)
READ_BACK = "conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, trained array<string>"

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into those that have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


class Template:
    """Token ids of turns, and texts of token ids."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.start = self.tokenizer.get_vocab_size()
        self.end = self.start + 1
        self.encode = lru_cache(maxsize=10_000)(lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids)

    def turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """A turn's tokens and which of them are trained on."""
        head, body, tail = self.encode(_role_line(role)), self.encode(escape(text)), self.encode("\n")
        tokens = [self.start, *head, *body, self.end, *tail]
        return tokens, [False] * (1 + len(head)) + [role == TRAINED_ROLE] * len(body) + [False] * (1 + len(tail))

    def text(self, tokens: list[int]) -> str:
        out, at = [], 0
        for i, token in enumerate([*tokens, self.end]):
            if token >= self.start:
                out.append(self.tokenizer.decode(tokens[at:i], skip_special_tokens=False))
                if i < len(tokens):
                    out.append(START if token == self.start else END)
                at = i + 1
        return "".join(out)


@lru_cache(maxsize=2)
def _template(path: str) -> Template:
    return Template(path)


class _Sequence:
    def __init__(self) -> None:
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.trained: list[bool] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, template: Template, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            tokens, trained = template.turn(*turn)
            above = self.turns[self.path[-1][1]] if self.path else None
            start, first = len(self.tokens), self.positions[above["end"] - 1] + 1 if above else 0
            attends = [dict(a) for a in above["attends"]] if above else []
            if attends and attends[-1]["end"] == above["start"]:
                attends[-1]["end"] = above["end"]
            elif above:
                attends.append({"start": above["start"], "end": above["end"]})
            self.tokens += tokens
            self.trained += trained
            self.positions += range(first, first + len(tokens))
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "end": len(self.tokens), "attends": attends})
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_ARROW_SEQUENCES = pa.schema(
    {
        "tokens": pa.list_(pa.int32()),
        "positions": pa.list_(pa.int32()),
        "trained": pa.list_(pa.bool_()),
        "turns": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", pa.list_(_SPAN))])),
        "conversations": pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])),
    }
)


def _write(path: str, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def row(sequence: _Sequence) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{c: getattr(sequence, c) for c in _ARROW_SEQUENCES.names}], schema=_ARROW_SEQUENCES)

    def run(batches):
        template, sequence = _template(path), _Sequence()
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1), strict=True):
                sequence.add(template, conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()])
                if len(sequence.tokens) >= limit:
                    yield row(sequence)
                    sequence = _Sequence()
        if sequence.conversations:
            yield row(sequence)

    return run


def _tokenizer_file(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def format_conversations(rows: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of tokens for rows ``(conv_id, turn, role, text)``, one row per turn.

    ``tokenizer`` is the path of a byte-level tokenizer file, ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR`` unless given; the two control tokens take the next free ids. Each sequence has
    ``tokens``, ``positions``, ``trained`` (texts of the assistant), ``turns`` with the stretches
    they attend to besides themselves, and ``conversations`` with each one's last turn.

    A conversation is a row, so it must fit into memory. Null texts and roles count as empty. Rows
    with the same turn number follow each other by role and text, and repeated rows are repeated
    turns. Rows without a conversation id form one conversation.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    sorted_ = whole.repartitionByRange(partitions(rows), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return sorted_.select("conv_id", "turns").mapInArrow(_write(_tokenizer_file(tokenizer), sequence_tokens), SEQUENCES)


def _read(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def trained(template: Template, s: dict, start: int, end: int) -> str | None:
        picked = [t for t, used in zip(s["tokens"][start:end], s["trained"][start:end], strict=True) if used]
        return unescape(template.text(picked)) if picked else None

    def run(batches):
        template = _template(path)
        for batch in batches:
            for s in batch.to_pylist():
                texts = [template.text(s["tokens"][t["start"] : t["end"]]) for t in s["turns"]]
                learned = [trained(template, s, t["start"], t["end"]) for t in s["turns"]]
                starts = {t["start"]: i for i, t in enumerate(s["turns"])}
                ids, formatted, turns, used = [], [], [], []
                for c in s["conversations"]:
                    last = s["turns"][c["last_turn"]]
                    path_ = []
                    for span in [*last["attends"], last]:
                        at = span["start"]
                        while at < span["end"]:
                            path_.append(starts[at])
                            at = s["turns"][starts[at]]["end"]
                    ids.append(c["conv_id"])
                    formatted.append("".join(texts[i] for i in path_))
                    turns.append([{"role": _role(r), "text": unescape(t)} for r, t in _TURN.findall(formatted[-1])])
                    used.append([learned[i] for i in path_ if learned[i] is not None])
                kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                columns = [pa.array(ids, pa.int64()), pa.array(formatted), pa.array(turns, kind), pa.array(used, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "turns", "trained"])

    return run


def read_conversations(sequences: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Conversations as the sequences of :func:`format_conversations` hold them.

    ``formatted`` is the whole text with its marks, ``turns`` what it says, ``trained`` the texts under
    the training mask.
    """
    return sequences.mapInArrow(_read(_tokenizer_file(tokenizer)), READ_BACK)


def conversation_digests(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format conversations, read them back from the sequences, and sum up each one."""
    back = read_conversations(format_conversations(rows, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("trained", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
