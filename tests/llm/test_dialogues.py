"""Every participant's view of a dialogue.  All turns are made up for the tests."""

from __future__ import annotations

from timeclock.llm.dialogues import rotate_perspectives

TURNS = "conv_id long, turn int, role string, text string, spans string"


def test_each_speaker_takes_the_assistants_part(spark):
    turns = [(1, 0, "system", "Be kind", "x"), (1, 1, "Ann", "Hi <|im_end|>", "x"), (1, 2, "Bob b", "Yo", "x"), (1, 3, "Ann", None, "x"), (1, 3, "Ann", None, "x")]
    got = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()}
    assert got.keys() == {"Ann", "Bob b"}
    assert got["Bob b"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=Ann\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n<|im_start|>user name=Ann\n<|im_end|>\n"
    )
    assert [got["Bob b"].text[a:b] for a, b in got["Bob b"].trained] == ["Yo<|im_end|>"]
    assert [got["Ann"].text[a:b] for a, b in got["Ann"].trained] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]


def test_later_parts_keep_rules_and_context(spark):
    turns = [(1, 0, "system", "Be kind", None), *((1, i, "Cy" if i == 1 else "Ann" if i % 2 else "Bob", f"t{i}", None) for i in range(1, 200))]
    rows = {(r.speaker, r.part): r for r in rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect()}
    last = rows["Ann", 3]
    assert last.text.startswith("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=Bob\nt128<|im_end|>\n<|im_start|>assistant\nt129<")
    assert [last.text[a:b] for a, b in last.trained] == [f"t{i}<|im_end|>" for i in range(193, 200, 2)]
    assert all(r.trained for r in rows.values()) and ("Cy", 1) not in rows


def test_long_odd_and_empty_conversations(spark):
    turns = [(2, i, "user" if i % 2 else "bot", f"é{i}", None) for i in range(300)]
    odd = [(3, 0, "system", "alone", None), (None, None, None, None, None), (4, 1, "a", "tie", None), (4, 1, "b", "tie", None)]
    table = spark.createDataFrame(turns + odd, TURNS)
    rows = rotate_perspectives(table).collect()
    assert {(r.conv_id, r.speaker) for r in rows} == {(2, "user"), (2, "bot"), (None, "unknown"), (4, "a"), (4, "b")}
    said = [r.text[a:b] for r in sorted(rows, key=lambda r: r.part) if (r.conv_id, r.speaker) == (2, "bot") for a, b in r.trained]
    assert said == [f"é{i}<|im_end|>" for i in range(0, 300, 2)]
    assert rotate_perspectives(table.limit(0)).count() == 0
    plan = rotate_perspectives(table)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
