"""Leaks of made-up questions, copied and with other values."""

from wxlake.llm import decontamination as D

QUESTION = ("A train leaves the station with Alice Miller on board at 9 and drives 120 km before it stops for lunch. "
            "How long does it take if Alice Miller paid 45 dollars for the trip?")
OTHER = ("A train leaves the station with Bob on board at 7 and drives 300 miles before it stops for lunch. "
         "How long does it take if Bob paid 12 euros for the trip?")


def test_copies_and_other_values(spark):
    filler = "the weather was mild and nobody had anything to say about it today. " * 6
    docs = spark.createDataFrame([
        (1, filler + "\n" + QUESTION + "\n" + filler, "a"), (2, filler + OTHER, "b"), (3, filler, "c"), (4, None, "d"), (5, "", "e"),
        (6, " ".join(QUESTION.split()[:12]), "f"), (1, filler + "\n" + QUESTION + "\n" + filler, "a"), (None, filler, "g")],
        "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(10, QUESTION), (11, "too short"), (12, None), (10, QUESTION), (13, "1 2 3 4 5 6 7 8")], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): (r.verbatim, r.matched_windows == r.item_windows) for r in D.find_leaks(docs, items).collect()}
    assert rows == {(1, 10): (True, True), (2, 10): (False, True)}
    clean = D.drop_leaking(docs, items)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == ["3", "4", "5", "6", "None"]
    assert D.find_leaks(docs.limit(0), items).collect() == [] and D.find_leaks(docs, items.limit(0)).collect() == []


def test_a_question_asked_twice_with_other_values(spark):
    """A made-up worksheet: pooled over both copies, the likeliest values would be 20 and 9."""
    ask = "Add {} to {} and say what you get.".format
    docs = spark.createDataFrame([(1, f"{ask(15, 9)} {ask(20, 3)}")], "doc_id long, text string")
    items = spark.createDataFrame([(10, ask(12, 7))], "item_id long, text string")
    found = D.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.verbatim, r.matched_windows == r.item_windows) for r in found] == [(1, 10, False, True)]


def test_short_items_and_items_of_numbers_are_found_as_they_are(spark):
    docs = spark.createDataFrame([(1, "He asked: who wrote Hamlet?\nNobody knew."), (2, "Go on: 2 3 5 7 11 13 17, and so on."),
                                  (3, "who wrote to Hamlet? 2 3 5 7 11 14 17"), (4, ""), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, "Who wrote Hamlet ?"), (11, "2 3 5 7 11 13 17"), (12, "?"), (13, QUESTION)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in D.find_leaks(docs, items).collect()} == {(1, 10, True), (2, 11, True)}


def test_values_must_be_replaced_alike():
    same = [{"item_place": i, "asked": ["alice"], "slots": ["bob"]} for i in range(4)]
    assert D.agreement(same) == (4, False)
    assert D.agreement(same + [{"item_place": 9, "asked": ["alice"], "slots": ["carol"]}]) == (4, False)
    assert D.agreement([{"item_place": 0, "asked": [], "slots": []}]) == (1, True)
