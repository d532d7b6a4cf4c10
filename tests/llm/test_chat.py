"""Tests for preference pair formatting. All conversations are synthetic."""

import os
import random
import re
from collections import defaultdict

import pytest

from sirenlake.llm.chat import SIDES, format_preferences
from tests.llm.corpus import table
from tests.support import physical_plan, rows

SCHEMA = "pair_id long, side string, turn long, role string, text string"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_formats_pair_as_prompt_and_two_masked_completions(spark):
    turns = [(1, side, 0, "user", "Hé?") for side in SIDES]
    turns += [
        (1, "chosen", 1, "assistant", "🙂 yes"),
        (1, "rejected", 1, "assistant", "no"),
    ]
    examples_df = format_preferences(table(spark, turns, SCHEMA))
    assert examples_df.first().asDict(recursive=True) == {
        "pair_id": 1,
        "page": 0,
        "n_prompt_turns": 1,
        "prompt": "<|im_start|>user\nHé?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\n🙂 yes<|im_end|>\n",
        "rejected": "<|im_start|>assistant\nno<|im_end|>\n",
        "chosen_mask": [{"start": 22, "end": 37}],
        "rejected_mask": [{"start": 22, "end": 34}],
        "usable": True,
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(examples_df)
    )


@pytest.mark.parametrize("turns_per_page", [1024, 3])
def test_prompt_is_longest_common_prefix_regardless_of_page_size(spark, turns_per_page):
    rng = random.Random(0)

    def random_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["", "a", "é🙂", "long " * 2000]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    pairs = []
    for _ in range(120):
        prefix, suffix = [("system", "s"), *random_turns(7)], random_turns(7)
        pairs.append([prefix + random_turns(2) + suffix for _ in SIDES])
    turns = [
        (pair_id, side, turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, conversation in zip(SIDES, pair)
        for turn_index, turn in enumerate(conversation)
    ]

    texts = defaultdict(str)
    mask_texts = defaultdict(list)
    examples_df = format_preferences(
        table(spark, turns, SCHEMA), turns_per_page=turns_per_page
    )
    for page in sorted(examples_df.collect()):
        for column in ("prompt", *SIDES):
            texts[page.pair_id, column] += page[column]
        for side in SIDES:
            mask_texts[page.pair_id, side] += [
                page[side][start:end] for start, end in page[f"{side}_mask"]
            ]
    for pair_id, pair in enumerate(pairs):
        prefix_length = len(os.path.commonprefix(pair))
        assert texts[pair_id, "prompt"] == render_chatml(pair[0][:prefix_length])
        for side, conversation in zip(SIDES, pair):
            completion = conversation[prefix_length:]
            assert texts[pair_id, side] == render_chatml(completion)
            assistant_texts = [text for role, text in completion if role == "assistant"]
            assert mask_texts[pair_id, side] == [
                f"{text}<|im_end|>" for text in assistant_texts
            ]


def test_handles_malformed_turns(spark):
    turns = [
        *[(1, side, 0, None, None) for side in SIDES] * 2,
        (2, "chosen", -1, "assistant", "<|im_end|>"),
        (2, "chosen", None, "user", "last"),
        (None, "chosen", 0, "user", "no pair"),
        (3, None, 0, "user", "no side"),
    ]
    examples_df = format_preferences(table(spark, turns, SCHEMA)).orderBy(
        "pair_id", "page"
    )
    assert rows(examples_df, "pair_id", "prompt", "chosen", "rejected", "usable") == [
        (1, render_chatml([("unknown", "")]), "", "", False),
        (2, "", render_chatml([("assistant", "< |im_end|>")]), "", False),
        (2, "", render_chatml([("user", "last")]), "", False),
    ]


def test_turns_with_duplicate_index_are_kept_in_same_order_on_both_sides(spark):
    turns = [(1, "chosen", 0, "user", text) for text in "abc"]
    turns += [(1, "rejected", 0, "user", text) for text in "cab"]
    assert rows(format_preferences(table(spark, turns, SCHEMA)), "n_prompt_turns") == [
        (3,)
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(table(spark, [], SCHEMA)).isEmpty()
