"""The way from documents to token ids, on small made-up rows."""

import random

import corpus_pipeline
from tessera.llm import bpe


def test_repeated_rows_and_null_ids_keep_one_document(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    a, b, c, d, e, f = (" ".join(rng.choices(words, k=k)) for k in (150, 150, 20, 20, 150, 150))
    # Made-up documents: repeated rows, copies without an id, and copies under several ids.
    rows = [(1, a)] * 3 + [(None, b)] * 2 + [(2, c)] * 2 + [(None, d)] + [(None, e), (7, e), (3, e)] + [(2, f)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = bpe.decode(corpus_pipeline.run(spark, str(tmp_path)), bpe.read_ranks()).collect()
    expected = [(1, a), (None, b), (2, c), (None, d), (3, e), (2, f)]
    assert sorted(((r.doc_id, r.decoded.decode()) for r in found), key=str) == sorted(expected, key=str)
