"""The corpus pipeline on a small corpus with one case for each stage."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choice("bcdfglmnrst") + rng.choice("aeiou") for _ in range(3)) for _ in range(60))
    texts = {i: text() for i in range(120)}
    for i in range(0, 60, 2):
        texts[i] = texts[i].replace(" ", " vile ", 3)  # a made-up insult
    texts[101], passage = texts[100], text()
    texts[103] += f" {passage}"
    texts[104] = f"{passage} {texts[104]} write to someone@mail.example.com"  # a made-up address
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(200, None, None, None, None), (201, "", "en", "s", 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60 and i % 2 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), COLUMNS)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["toxicity"]) == {i for i in [*texts, 200, 201] if i >= 60 or i % 2}
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {101, 201}
    assert kept["repeated_passages"][103] == texts[103] and passage[5:-5] not in kept["repeated_passages"][104]
    assert "[email]" in kept["personal_data"][104] and "@" not in kept["personal_data"][104]
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(kept["personal_data"])


def test_one_row_of_each_near_duplicate_group_stays(spark, tmp_path):
    same, unnamed, other = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(None, same, "a"), (4, same, "b"), (3, same, "c"), (3, same, "d"), (None, unnamed, "e"), (None, unnamed, "f"), (None, other, "g"), (3, "words of its own here", "h")]
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], COLUMNS).coalesce(1)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r["source"] for r in kept.collect()) == ["c", "e", "g", "h"]


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
