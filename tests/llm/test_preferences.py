"""Test preference pair formatting. All chat turns are synthetic."""

import random

import pytest

from paysieve.llm.preferences import ChatTemplate, format_preferences
from tests.llm import corpus

TURN_SCHEMA = "side string, conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(opener="<", separator=">", closer="</>", joiner=" ")


def collect_formatted_pairs(
    spark, chosen, rejected, template=MINIMAL_TEMPLATE, **options
):
    sides = {
        "chosen": chosen,
        "rejected": rejected,
        None: [(-1, 0, "user", "on neither side")],
    }
    turns = corpus.table(
        spark, [(side, *turn) for side in sides for turn in sides[side]], TURN_SCHEMA
    )
    pairs = format_preferences(
        corpus.with_conflicting_columns(turns), template, **options
    )
    return pairs.orderBy("conv_id", "part").collect()


def get_loss_mask_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_shared_prefix_becomes_prompt_and_loss_covers_only_assistant_turns(spark):
    prefix = [(1, 0, "system", "Be kind"), (1, 1, "user", "Hi 😀")]
    chosen = [*prefix, (1, 2, "assistant", "Hé 😀"), (1, 3, "user", "Bye")]
    chosen += [(1, 4, "assistant", "Ciao")]
    rejected = [*prefix, (1, 2, "assistant", "No"), (1, 3, "user", "Bye")]
    (row,) = collect_formatted_pairs(spark, chosen, rejected, ChatTemplate())
    assert (
        row.prompt
        == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n"
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert get_loss_mask_spans(row, "chosen") == ["Hé 😀<|im_end|>", "Ciao<|im_end|>"]
    assert get_loss_mask_spans(row, "rejected") == ["No<|im_end|>"]
    assert (row.part, row.prompt_turns, row.trainable) == (0, 2, True)


def test_handles_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    chosen = [
        (None, 0, "assistant", long_text),
        *[(1, 0, "user", "same")] * 2,
        (2, None, "assistant", None),
        (2, 5, None, "b"),
        (2, 5, None, "a"),
        (3, 0, "user", "text"),
    ]
    rejected = [
        (None, 0, "assistant", ""),
        (1, 7, "user", "same"),
        (3, 0, "assistant", "text"),
    ]
    actual = collect_formatted_pairs(spark, chosen, rejected)
    assert [
        (r.conv_id, r.prompt, r.chosen, r.rejected, r.trainable) for r in actual
    ] == [
        (None, "", f"<assistant>{long_text}</> ", "<assistant></> ", True),
        (1, "<user>same</> ", "", "", False),
        (2, "", "<unknown>a</> <unknown>b</> <assistant></> ", "", False),
        (3, "", "<user>text</> ", "<assistant>text</> ", False),
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_random_pairs_match_reference(spark, as_if_large, turns_per_row):
    rng = random.Random(7)

    def generate_turns(max_turns):
        roles = rng.choices(["user", "assistant"], k=rng.randint(0, max_turns))
        return [(role, rng.choice("ab")) for role in roles]

    def render(turns):
        return "".join(f"<{role}>{text}</> " for role, text in turns)

    prefixes = [[("user", "go"), *generate_turns(8)] for _ in range(150)]
    pairs = [
        {"chosen": prefix + generate_turns(7), "rejected": prefix + generate_turns(7)}
        for prefix in prefixes
    ]
    rows_per_side = (
        [
            (i, 10 * n, *turn)
            for i, pair in enumerate(pairs)
            for n, turn in enumerate(pair[side])
        ]
        for side in ("chosen", "rejected")
    )
    actual = collect_formatted_pairs(spark, *rows_per_side, turns_per_row=turns_per_row)
    for i, pair in enumerate(pairs):
        parts = [row for row in actual if row.conv_id == i]
        prefix_len = [*(a == b for a, b in zip(*pair.values())), False].index(False)
        assert len(parts) == -(-max(map(len, pair.values())) // turns_per_row)
        assert "".join(row.prompt for row in parts) == render(
            pair["chosen"][:prefix_len]
        )
        for side, turns in pair.items():
            responses = [
                f"{text}</>" for role, text in turns[prefix_len:] if role == "assistant"
            ]
            assert "".join(row[side] for row in parts) == render(turns[prefix_len:])
            assert [
                text for row in parts for text in get_loss_mask_spans(row, side)
            ] == responses


def test_handles_empty_input(spark):
    assert format_preferences(corpus.table(spark, [], TURN_SCHEMA)).collect() == []
