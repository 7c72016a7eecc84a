"""Tests for chat rendering. All conversations are synthetic."""

from adyield.llm.chat import ChatTemplate, rotate_perspectives
from tests.llm.support import get_physical_plan, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(
    system="S:", assistant="A:", user="%s:", end="$", separator=" "
)


def get_masked_texts(row):
    return [row.text[span.start : span.end] for span in row.mask]


def test_each_participant_is_the_assistant_once(spark):
    rows = [
        (1, 3, "kit", "Bye 😀"),
        (1, 0, "system", "Be brief"),
        (1, 2, "ren", "Hello"),
        (1, 1, "kit", "Hi"),
        (1, 4, "sol", "Wait"),
    ]
    turns_df = with_conflicting_columns(table(spark, rows, TURNS_SCHEMA))
    actual = {
        row.participant: row
        for row in rotate_perspectives(turns_df, SHORT_TEMPLATE).collect()
    }
    assert {name: row.text for name, row in actual.items()} == {
        "kit": "S:Be brief$ A:Hi$ ren:Hello$ A:Bye 😀$ sol:Wait$ ",
        "ren": "S:Be brief$ kit:Hi$ A:Hello$ kit:Bye 😀$ sol:Wait$ ",
        "sol": "S:Be brief$ kit:Hi$ ren:Hello$ kit:Bye 😀$ A:Wait$ ",
    }
    assert get_masked_texts(actual["kit"]) == ["Hi$", "Bye 😀$"] and get_masked_texts(
        actual["sol"]
    ) == ["Wait$"]
    assert (actual["kit"].n_turns, actual["kit"].n_trained) == (5, 9)


def test_nulls_ties_and_duplicates_render_deterministically(spark):
    rows = [
        (None, 1, "b", "x"),
        (None, 1, "b", "x"),
        (None, 1, " ", "z" * 100_000),
        (None, None, None, None),
        (0, 0, "system", "alone"),
        (2, 0, "two\nlines", "y"),
    ]
    actual = rotate_perspectives(
        table(spark, rows, TURNS_SCHEMA), SHORT_TEMPLATE
    ).collect()
    assert {(row.conv_id, row.participant): row.text for row in actual} == {
        (None, "b"): f"unknown:$ A:x$ A:x$ unknown:{'z' * 100_000}$ ",
        (None, "unknown"): f"A:$ b:x$ b:x$ A:{'z' * 100_000}$ ",
        (2, "two lines"): "A:y$ ",
    }


def test_long_conversation_splits_losslessly_into_bounded_parts(
    spark, like_a_large_input
):
    rows = [(7, turn, "ab"[turn % 2], f"t{turn}") for turn in range(90)]
    rows += [(7, 5, "a", "again")] * 40 + [
        (7, 1_000, "late", "end"),
        (8, 0, "a", "short"),
    ]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    parts = sorted(rotate_perspectives(turns_df, turns_per_part=16).collect())
    assert max(part.n_turns for part in parts) == 16
    unsplit_rows = rotate_perspectives(turns_df).collect()
    assert len(unsplit_rows) == 4
    for unsplit in unsplit_rows:
        matching_parts = [part for part in parts if part[:2] == unsplit[:2]]
        assert "".join(part.text for part in matching_parts) == unsplit.text
        assert [
            text for part in matching_parts for text in get_masked_texts(part)
        ] == get_masked_texts(unsplit)


def test_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(
        rotate_perspectives(table(spark, [(1, 0, "a", "x")], TURNS_SCHEMA))
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
