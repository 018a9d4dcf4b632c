import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, `my-col` int, `a.b` string, score string"


def _prose(seed, words=60):
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefgh", k=5)) for _ in range(words))


def test_each_stage_takes_effect_and_keeps_all_columns(spark, tmp_path):
    # Made-up texts: an insult marks the toxic ones, and stray signs the poor ones.
    clean = {k: _prose(k) for k in range(200)}
    toxic = {k: f"{_prose(k, 20)} blockhead {_prose(-k, 20)}" for k in range(200, 260)}
    poor = {k: _prose(k).replace(" ", " $$ ") for k in range(300, 360)}
    item = _prose(999, 30)
    more = {400: f"{clean[3]} more", 401: f"{_prose(401)} {item} {_prose(402)}", 402: "", 403: None}
    texts = clean | toxic | poor | more
    rows = [(k, text, "en", k, f"row {k}", None) for k, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k not in poor), int(k in toxic)) for k in [*clean, *toxic, *poor] if k % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "my-col", "a.b", "score"], name
        docs.write.parquet(f"{tmp_path}/{len(kept)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(kept)}")
        found = docs.collect()
        assert all(row["a.b"] == f"row {row.doc_id}" and row["text"] == texts[row.doc_id] for row in found)
        kept.append({row.doc_id for row in found})
    assert kept[0] == texts.keys() - toxic.keys()
    assert clean.keys() | {400, 401} <= kept[1] and not kept[1] & poor.keys()
    assert kept[1] - kept[2] == {400}
    assert kept[2] - kept[3] == {401}
    name, pack = corpus_pipeline.STAGES[-1]
    assert {row.doc_id for row in pack(spark, docs, str(tmp_path)).collect()} >= set(clean)
