"""Tests for preference pairs against hand-computed and pure Python results. Chat turns are synthetic."""

from itertools import takewhile
from random import Random

from pyspark.sql import functions as F

from gridledger.llm.preferences import ChatTemplate, format_preferences
from tests.llm.texts import VERY_LONG_TEXT, table

COMPACT_TEMPLATE = ChatTemplate(
    opening="<<", separator=":", closing=">>", gap=" ", trained_role="a"
)


def make_turns_df(spark, rows):
    df = table(spark, rows, "conv_id long, turn long, role string, text string")
    return df.withColumns(
        dict.fromkeys(["chosen", "rejected", "fork", "piece"], F.lit(0))
    )


def collect_formatted_pairs(spark, chosen, rejected, **options):
    pairs = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), **options
    )
    return sorted(pairs.collect())


def get_masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_renders_prompt_once_and_masks_only_replies(spark):
    prompt = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        (1, 3, "assistant", "4 🙂"),
        (1, 4, "user", "Thanks"),
        (1, 5, "assistant", "Sure"),
    ]
    (row,) = collect_formatted_pairs(
        spark, prompt + chosen, [*prompt, (1, 3, "assistant", "5"), chosen[1]]
    )
    assert row.prompt == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row.rejected == (
        "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert row.rejected_mask == [(22, 33)]
    assert get_masked_spans(row, "chosen") == ["4 🙂<|im_end|>", "Sure<|im_end|>"]
    assert (row.piece, row.prompt_turns, row.is_trainable) == (0, 3, True)


def test_concatenated_chunks_match_reference_implementation(spark):
    rng = Random(0)

    def make_messages(max_turns):
        return [
            (rng.choice("ua"), rng.choice("xy"))
            for _ in range(rng.randint(1, max_turns))
        ]

    def render(messages):
        return "".join(f"<<{role}:{text}>> " for role, text in messages)

    prompts = [make_messages(6) for _ in range(60)] + [make_messages(2) * 200]
    pairs = [
        (prompt + make_messages(9), prompt + make_messages(9)) for prompt in prompts
    ]
    chosen, rejected = (
        [
            (n, turn, *message)
            for n, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    rows = collect_formatted_pairs(
        spark, chosen[::-1], rejected, template=COMPACT_TEMPLATE, turns_per_piece=8
    )
    for conv_id, pair in enumerate(pairs):
        conv_rows = [row for row in rows if row.conv_id == conv_id]
        prefix_length = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(*pair)))
        )
        replies = [
            [f"{text}>>" for role, text in side[prefix_length:] if role == "a"]
            for side in pair
        ]
        assert "".join(row.prompt for row in conv_rows) == render(
            pair[0][:prefix_length]
        )
        assert {row.is_trainable for row in conv_rows} == {all(replies)}
        for name, side, expected in zip(("chosen", "rejected"), pair, replies):
            assert "".join(row[name] for row in conv_rows) == render(
                side[prefix_length:]
            )
            assert [
                text for row in conv_rows for text in get_masked_spans(row, name)
            ] == expected


def test_handles_edge_case_turns(spark):
    shared = [
        (1, 0, None, None),
        (1, 1, "a", "x>><<a:y"),
        (None, 0, "u", "z"),
        (1, None, "u", "z"),
    ]
    chosen_only = [(2, 0, "a", VERY_LONG_TEXT)]
    duplicate_turns = [
        (3, 0, "u", "p"),
        (3, 0, "u", "q"),
        (3, 0, "u", "q"),
        (3, 5, "a", ""),
    ]
    rejected = [*shared, (3, 0, "u", "q"), (3, 4, "a", "")]
    rows = collect_formatted_pairs(
        spark,
        shared + chosen_only + duplicate_turns,
        rejected,
        template=COMPACT_TEMPLATE,
    )
    assert [
        (row.prompt, row.chosen, row.rejected, row.is_trainable) for row in rows
    ] == [
        ("<<unknown:>> <<a:x> >< <a:y>> ", "", "", False),
        ("", f"<<a:{VERY_LONG_TEXT}>> ", "", False),
        ("<<u:q>> ", "<<a:>> ", "<<a:>> ", True),
    ]
    assert collect_formatted_pairs(spark, [], []) == []
