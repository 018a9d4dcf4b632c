from pyspark.sql import functions as F

from tessera.functions.text import ascii_tokens, fixed6, hash_bucket, java_string_hash, sig12


def test_tokens_delete_non_word_characters(spark):
    df = spark.createDataFrame([("Don't  stop -- café a_b 42!",), ("",), ("  \t ",)], "text string")
    got = [r[0] for r in df.select(ascii_tokens("text")).collect()]
    assert got == [["Dont", "stop", "caf", "a_b", "42"], [], []]


def test_java_hash_and_buckets(spark):
    words = ["hello", "Aa", "BB", "polygenelubricants"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select("w", java_string_hash("w").alias("h"), hash_bucket("w", 1_000_000).alias("b")).collect()
    got = {r["w"]: (r["h"], r["b"]) for r in rows}
    assert got["hello"] == (99162322, 162322)
    assert got["Aa"] == (2112, 2112) and got["BB"] == (2112, 2112)
    assert got["polygenelubricants"] == (-2147483648, 516352)


def test_number_formats(spark):
    vals = [62.401028, 1.5e-05, 100.0, -25.573766, 0.0, 123456789012345.0, 33.36088855129999]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(sig12("x")).collect()]
    assert got == ["%.12g" % v for v in vals]
    six = [r[0] for r in df.select(fixed6(F.lit(-123.4567894))).collect()][:1]
    assert six == ["-123.456789"]
