from shelfrank.operators import reformulation as rf

# Replies made up for the test, and the expansion that each should give.
REPLIES = {
    "red shoes": ("Sure.\nexpanded_query: red running shoes  \nAnything else?", "red running shoes"),
    "lamp": ("EXPANDED_QUERY:\tdesk lamp led\r\nexpanded_query: second", "desk lamp led"),
    "tea": ("I cannot help with that.", ""),
}


def test_expansion_follows_the_marker(spark):
    topics = spark.createDataFrame([(str(i), q) for i, q in enumerate(REPLIES)], "qid string, query string")
    replies = {query: reply for query, (reply, _) in REPLIES.items()}
    got = rf.llm_expand_queries(topics, lambda: lambda messages: replies[messages[-1]["content"]]).collect()
    assert {r.qid: r.expansion for r in got} == {str(i): want for i, (_, want) in enumerate(REPLIES.values())}


def test_reformulation_appends_the_expansion(spark):
    topics = spark.createDataFrame([("1", "lamp"), ("2", "tea")], "qid string, query string")
    expansions = spark.createDataFrame([("1", "desk led")], "qid string, expansion string")
    got = {r.qid: r.reformulated for r in rf.reformulate_with_expansions(topics, expansions).collect()}
    assert got == {"1": "lamp desk led", "2": "tea "}
