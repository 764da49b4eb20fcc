"""End-to-end test of the corpus pipeline. The corpus, including its toxic words, is synthetic."""

import random

import corpus_pipeline
from tests.llm.support import documents, random_text
from tests.support.rows import from_spark, to_spark

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    rng = random.Random(1)
    texts = {n: random_text(rng, 100, 300) for n in range(100)}
    toxic_ids = range(0, 100, 8)
    texts |= {n: f"{texts[n]} grobnik snarvel" for n in toxic_ids}
    footer = "\nabout us\ncontact\nimprint"
    texts |= {100: texts[1], 101: f"{texts[2]} more", 102: None, 103: ""}
    expected = {n: texts[n] for n in range(100) if n not in toxic_ids} | {
        3: texts[3] + footer
    }
    texts |= {n: texts[n] + footer for n in (3, 4, 5)}
    rows = [(n, text, None, None, None) for n, text in [*texts.items(), (6, texts[6])]]
    labels = [(n, int(n in toxic_ids)) for n in range(90)]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    to_spark(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    result = from_spark(corpus_pipeline.run(spark, str(tmp_path)))
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in result
    )
    result.sort(key=lambda row: row["n_tokens"])
    decoded = [(row["doc_id"], library.decode(row["token_ids"])) for row in result]
    assert dict(decoded) == expected
    word_count = sum(len(text.split()) for text in expected.values())
    assert sum(len(text.split()) for _, text in decoded) == int(1.5 * word_count)
