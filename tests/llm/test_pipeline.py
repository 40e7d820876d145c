"""The corpus pipeline from raw documents to packed sequences."""

import random

import corpus_pipeline
from keelson.llm import packing

# Made-up prose: common words in random order.
WORDS = ("the of and to in that was with for his they this have from one had word but not what all were "
         "when your can said there use each which she how their will other about out many then them these "
         "some her would make like him into time has look two more write see number way could people").split()


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) * (rng.random() < 0.3) for _ in range(n))


def write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    texts = {i: prose(i) for i in range(40)}
    passage = prose(900, 70)
    texts |= {50: texts[3], 51: texts[4] + " end", 52: prose(52) + "\n" + passage, 53: prose(53) + "\n" + passage,
              54: None, 55: "", 56: "too short", 57: "12345 678 " * 60, 58: "again and again " * 60}
    rows = [(i, t, "en" if i % 7 else None, "host" if i % 5 else None, len(t or "")) for i, t in texts.items()]
    packed = corpus_pipeline.run(spark, write(spark, tmp_path / "in", rows + rows[:3])).collect()
    kept = {r["doc_id"] for r in packed}
    assert kept == {*range(40), 52, 53}
    lengths = {r["doc_id"]: r["length"] for r in packed}
    count = lambda text: len(packing.tokenizer(None).encode(text)) // 4 + 1
    cut = {i for i in (52, 53) if lengths[i] == count(prose(i))}
    assert len(cut) == 1 and all(lengths[i] == count(texts[i]) for i in kept - cut)
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "language", "quality", "line dedup", "near dedup", "packing"]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "in", [])).count() == 0
