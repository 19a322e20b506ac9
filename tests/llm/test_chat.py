"""Tests that reply tree paths match a brute-force traversal and that the chat template round-trips exactly.

All messages are synthetic.
"""

import hashlib
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df
from voxarch.llm import chat_template, queries
from voxarch.llm.__main__ import main
from voxarch.llm.chat_template import format_conversations, parse, parse_conversations
from voxarch.llm.reply_trees import (
    select_top_paths,
    build_reply_edges,
    join_message_texts,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_branch_paths(rows) -> dict[tuple[int, int], list[int]]:
    paths = {}
    for row in sorted(rows, key=lambda row: row.position):
        path = paths.setdefault((row.conv_id, row.branch), [])
        assert row.position == len(path)
        path.append(row.message_id)
    return paths


def test_top_paths_match_brute_force_traversal(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = {}
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (17, 1), (60, 4), (200, 200)]
    ):
        parents = [
            None,
            *(
                int(rng.integers(max(0, n - max_parent_offset), n))
                for n in range(1, size)
            ),
        ]
        scores = rng.integers(0, 3, size).astype(float).tolist()
        rows += [
            (conv_id, n, parents[n], "user", f"message {n}", scores[n])
            for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[n] for n in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, branch): path for branch, path in enumerate(paths[:3], 1)
        }
    assert (
        get_branch_paths(
            select_top_paths(
                build_reply_edges(make_df(spark, MESSAGES_SCHEMA, rows)), top_k=3
            ).collect()
        )
        == expected
    )


def test_top_paths_handle_orphans_cycles_duplicates_and_missing_scores(spark):
    edges = [
        (1, 99, None),
        (2, 1, math.nan),
        (2, 1, math.nan),
        (3, 1, -1.0),
        (4, 5, 9.0),
        (5, 4, 9.0),
        (6, 5, 9.0),
    ]
    rows = [
        (1, message_id, parent_id, None, None, score)
        for message_id, parent_id, score in [*edges, (7, 7, 9.0), (None, 2, 9.0)]
    ]
    rows.append((None, 1, None, "user", "nobody's", 0.0))
    paths_df = select_top_paths(
        build_reply_edges(make_df(spark, MESSAGES_SCHEMA, rows)), top_k=9
    )
    assert get_branch_paths(paths_df.collect()) == {(1, 1): [1, 2], (1, 2): [1, 3]}


def test_highest_scoring_reply_is_formatted_with_loss_spans(spark):
    rows = [
        (1, 1, None, "user", "Hi </s>", 0.0),
        (1, 2, 1, "assistant", "No.", 0.0),
        (1, 3, 1, "assistant", "🙂\\", 1.0),
    ]
    (row,) = format_conversations(make_df(spark, MESSAGES_SCHEMA, rows)).collect()
    assert row.formatted == "<s>[INST]Hi <\\/s>[/INST][ASST]🙂\\\\</s>"
    assert (row.branch_score, row.loss_spans) == (0.5, [(30, 33)])


def test_message_text_is_shuffled_once(spark):
    rows = [(1, 1, None, "user", "Hi", 0.0), (1, 2, 1, "assistant", "Hello", 0.0)]
    plan = get_physical_plan(
        format_conversations(make_df(spark, MESSAGES_SCHEMA, rows))
    )
    shuffles = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        sum(
            bool(re.search(r"\b(said|text|body|buf)#", columns)) for columns in shuffles
        )
        == 1
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_pruning_oversized_tree_preserves_paths(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    replies = [
        (1, n, 0, "assistant", f"answer {n % 20}", float(n)) for n in range(1, 50)
    ]
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [
            (1, 0, None, "user", None, 0.0),
            *replies * 2,
            (2, 0, None, "user", "alone", 0.0),
        ],
    )
    joined_df = join_message_texts(
        select_top_paths(build_reply_edges(messages_df), top_k=2),
        messages_df,
        tree_rows=10,
    )
    expected = [
        (1, 1, 0, ""),
        (1, 1, 1, "answer 9"),
        (1, 2, 0, ""),
        (1, 2, 1, "answer 8"),
        (2, 1, 0, "alone"),
    ]
    assert_rows_equal(
        joined_df.select("conv_id", "branch", "position", "text"), expected
    )


def test_text_and_roles_cannot_inject_control_strings(spark):
    rng = np.random.default_rng(0)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        "\\",
        "[",
        "<",
        "]",
        "INST]",
        "/s>",
        "\n",
        "$0",
        "é",
    ]
    adversarial_texts = [
        "".join(rng.choice(fragments, rng.integers(6))) for _ in range(200)
    ]
    texts = [*adversarial_texts, *EDGE_CASE_TEXTS]
    expected = {
        conv_id: [
            (adversarial_texts[conv_id % 200], text or ""),
            ("assistant", text or ""),
            ("system", ""),
            ("assistant", "!"),
        ]
        for conv_id, text in enumerate(texts)
    }
    rows = [
        (conv_id, i, i - 1, *turn, 0.0)
        for conv_id, turns in expected.items()
        for i, turn in enumerate(turns)
    ]
    parsed_rows = parse_conversations(
        format_conversations(make_df(spark, MESSAGES_SCHEMA, rows))
    ).collect()
    assert {row.conv_id: row.turns for row in parsed_rows} == expected
    assert all(row.loss_text == f"{texts[row.conv_id] or ''}!" for row in parsed_rows)


@pytest.mark.parametrize(
    "formatted",
    ["", "x<s>", "<s>[INST]a", "<s>[INST]a</s>", "<s>[ASST]a</s>b", "<s>[ROLE]a"],
)
def test_parse_rejects_malformed_text(formatted):
    with pytest.raises(ValueError):
        parse(formatted)


def test_conversation_digests_handle_nulls_ties_and_duplicates(spark):
    rows = [
        (7, None, "user", "z"),
        (7, 5, "assistant", "é"),
        (7, 5, "assistant", "é"),
        (7, 0, None, None),
    ]
    (row,) = queries.conversation_digests(make_df(spark, TURNS_SCHEMA, rows)).collect()
    transcript = "\n\nassistant\né\nassistant\né\nuser\nz\n"
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "éé")]
    assert row == (7, 4, digests[0], 2, digests[1], 3 + 19 + 11 + 11 + 14)


def test_conversation_digests_are_empty_for_empty_input(spark):
    assert (
        queries.conversation_digests(make_df(spark, TURNS_SCHEMA, [])).collect() == []
    )


def test_cli_writes_every_conversation_as_training_text(
    spark, sample_archive, tmp_path
):
    main(["chat_transcripts", sample_archive, str(tmp_path)])
    expected = {}
    for row in (
        pq.read_table(f"{sample_archive}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    output_rows = pq.read_table(tmp_path / "result").to_pylist()
    assert {row["conv_id"]: parse(row["formatted"]) for row in output_rows} == expected
