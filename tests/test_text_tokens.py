from pyspark.sql import functions as F

from tessera.functions.text import ascii_tokens
from tessera.operators.text import each_token, tokens_of, with_tokens


def test_tokens_of_batches_are_those_of_the_pattern(spark):
    # made-up texts with odd characters
    texts = ["don't  stop", "", None, " \t a_b\x0bc\x0c", "café été", "!?", "a\x00b 1-2", "日本 x", "x"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, text string").repartition(2)
    for row in docs.select("text", tokens_of("text").alias("a"), ascii_tokens("text").alias("b")).collect():
        assert row.a == row.b


def test_texts_are_tokenized_once_for_rows_of_tokens(spark):
    docs = with_tokens(spark.createDataFrame([(1, "x y"), (2, "")], "line_id long, text string"))
    rows = each_token(docs, "line_id")
    assert rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(map(tuple, rows.collect())) == [(1, "x"), (1, "y")]
    assert rows.where(F.col("word").isNull()).count() == 0
