from sitecensus.llm.licenses import scan_licenses


def test_key_phrases_count_whatever_other_words_the_corpus_has(spark):
    texts = ["Available under a Creative Commons Attribution 4.0 licence", "Apache License, Version 2.0"]
    for others in ([], ["licensed under a"] * 5):
        docs = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
        got = {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()}
        assert (got[0], got[1]) == ("creative-commons", "apache,apache-2.0")
