"""Conversations rebuilt from quotes in short messages made up for these tests."""

from tidepool.llm import quotes

MESSAGES = [
    (10, "Shall we meet\non Monday?", "x"),
    (11, "Other topic", "x"),
    (12, "> Shall we  meet on\n> monday?\n\nYes, at ten.", "x"),
    (13, "Fine.\n\n> Yes, at ten.\n>> Shall we meet\n> > on Monday?", "x"),
    (14, "> never written\nHm", "x"),
    (15, ">> Other topic\nlate answer\n\nwith two paragraphs", "x"),
    (16, None, "x"), (17, "", "x"), (18, "> Fine.", "x"), (18, "> Fine.", "x"),
    (None, "> Fine.\nno id", "x"), (19, "Other topic", "x"), (20, "> Other topic\n" + "long line\n" * 5000, "x"),
]


def test_replies_and_texts(spark):
    frame = spark.createDataFrame(MESSAGES, "message_id long, text string, level string")
    got = quotes.conversations(frame).collect()
    assert [(r.conversation, r.message_id) for r in got] == sorted(((r.conversation, r.message_id) for r in got), key=lambda x: (x[0] or -1, x[1] or -1))
    by = {r.message_id: tuple(r) for r in got}
    assert len(got) == len(MESSAGES)
    assert by[12] == (10, 12, 10, "Yes, at ten.", 1, 1)
    assert by[13] == (10, 13, 12, "Fine.", 2, 2)
    assert by[14] == (14, 14, None, "Hm", 1, 0)
    assert by[15] == (11, 15, 11, "late answer\n\nwith two paragraphs", 1, 1)
    assert by[16] == (16, 16, None, None, 0, 0) and by[17] == (17, 17, None, "", 0, 0)
    assert by[18] == (10, 18, 13, "", 1, 1)
    assert by[None][:4] == (None, None, None, "no id")
    assert by[19][:3] == (19, 19, None) and by[20][:3] == (19, 20, 19)


def test_parts_of_a_message_are_enough_for_a_link(spark):
    # Mail made up for this test.
    letter = "Dear all,\n\nThe boat leaves at nine. Bring a warm coat. Lunch is on board.\n\n- two ropes\n- one lamp\n\nAnn\nHarbour office"
    rows = [
        (1, letter), (2, "Yes."),
        (3, "> The boat leaves at nine. Bring a warm coat. Lunch is on board.\nThe paragraph"),
        (4, "> Bring a warm coat.\nThe sentence"),
        (5, "> - one lamp\nThe line"),
        (6, "> Dear all,\n>\n> The boat leaves at nine. Bring a\n> warm coat. Lunch is on board.\n>\n> - two ropes\n> - one lamp\nWrapped anew, no signature"),
        (7, "> A letter from elsewhere that this table does not hold. Yes.\nUnknown"),
        (8, "> Lunch is\n> on board.\nNew break"),
    ]
    got = {r.message_id: r for r in quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {k: r.reply_to for k, r in got.items()} == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 1, 7: None, 8: 1}
    assert all(r.linked == r.quotes == 1 and r.conversation == 1 for k, r in got.items() if k in (3, 4, 5, 6, 8))


def test_repeated_phrases_stay_in_their_conversations(spark, monkeypatch):
    # Mail made up for this test: two talks at the same time, and "Thanks" from an older one.
    rows = [
        (1, "Thanks"), (2, "Is the shop open?"), (3, "Where is the key?"),
        (4, "> Is the shop open?\nYes"), (5, "> Where is the key?\nThanks"), (6, "> Where is the key?\nYes"),
        (7, "> Yes\n>> Is the shop open?\nGood"), (8, "> Thanks\n>> Where is the key?\nWelcome"),
        (9, "Thanks"), (10, "> Thanks\nNo other quote"), (11, "> Thanks\n>> Where is the key?\nLate"),
    ]
    for rows_per_range in (quotes.ROWS_PER_RANGE, 2):
        monkeypatch.setattr(quotes, "ROWS_PER_RANGE", rows_per_range)
        got = {r.message_id: (r.reply_to, r.conversation) for r in quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
        assert got == {1: (None, 1), 2: (None, 2), 3: (None, 3), 4: (2, 2), 5: (3, 3), 6: (3, 3), 7: (4, 2), 8: (5, 3), 9: (None, 9), 10: (9, 9), 11: (5, 3)}


def test_no_python_in_the_plan_and_empty_table(spark):
    frame = spark.createDataFrame([], "message_id long, text string")
    out = quotes.conversations(frame)
    assert out.collect() == []
    assert not any(x in out._jdf.queryExecution().toString() for x in ("Python", "Pandas", "Arrow"))
