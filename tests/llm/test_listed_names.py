from sitecensus.llm.personal_data import candidates, personal_spans

# All people here are made up for the test.


def test_names_without_a_title_are_found(spark):
    texts = ["John Smith, born 1980", "Yesterday Anna M. Weber called", "Dr. John Smith", "New York is large", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in personal_spans(docs).collect()}
    assert got == {0: ["John Smith"], 1: ["Anna M. Weber"], 2: ["Dr. John Smith"], 3: [], 4: []}


def test_listed_names_vote_on_what_stands_near_them():
    votes = [[features.split(" ")[1][-1] for (kind, *_), features in candidates(t) if kind == "email"] for t in ("John Smith a@b.example", "Write to a@b.example")]
    assert votes == [["1"], ["-"]]
